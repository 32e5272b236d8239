"""Change-data-capture envelopes (the Canal JSON layout) in and out.

An envelope carries ``data`` (rows), ``old`` (per row, the changed fields with their previous
values), ``type`` and positions (``es`` execution time in ms, ``id``). Rows arrive as text
maps, so a field that was null (present with JSON null in ``old``) stays apart from a field
that did not change (absent from ``old``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from eddyline.sources.topics import Decoded, decode_json_objects

ROW_MAPS = ArrayType(MapType(StringType(), StringType()))

# Only the envelope fields the decoder uses are parsed; the JSON reader skips the others. Rows are
# first read as text, so one of another shape is null by itself and leaves the envelope whole.
ENVELOPE_TEXT = (
    StructType()
    .add("data", StringType())
    .add("old", StringType())
    .add("type", StringType())
    .add("es", StringType())
    .add("id", StringType())
)

# The typed columns of shop.orders and how each text value converts.
ORDER_FIELD_TYPES = {
    "id": "bigint",
    "user_id": "bigint",
    "status": "string",
    "amount": "decimal(12,2)",
    "remark": "string",
    "update_time": "timestamp",
}

SQL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _convert(text: Column, type_name: str, time_format: str) -> Column:
    if type_name == "string":
        return text
    if type_name == "timestamp":
        return F.try_to_timestamp(text, F.lit(time_format))
    return text.try_cast(type_name)


def decode_canal(
    messages: DataFrame,
    topic: str,
    field_types: dict[str, str] = ORDER_FIELD_TYPES,
    time_format: str = SQL_TIME_FORMAT,
) -> Decoded:
    """Change rows from Canal envelopes: ``partition, offset, element, _op, canal_id, es`` and
    the typed row.

    ``INSERT`` gives ``+I`` per element, ``DELETE`` ``-D``, ``UPDATE`` a ``-U`` before image
    (the element overlaid with ``old[i]``) and a ``+U`` after image. Other types (DDL) and
    null ``data`` give nothing. Envelopes that are not JSON objects go to the quarantine;
    counting it gives the number of skipped envelopes. Values that do not convert are null.
    """
    ok, bad = decode_json_objects(messages, topic, ENVELOPE_TEXT)
    env = ok.select(
        "partition",
        "offset",
        F.col("j.type").alias("_type"),
        F.col("j.id").try_cast("bigint").alias("canal_id"),
        F.col("j.es").try_cast("bigint").alias("es"),
        F.from_json("j.data", ROW_MAPS).alias("_data"),
        F.from_json("j.old", ROW_MAPS).alias("_old"),
    ).where(F.col("_type").isin("INSERT", "UPDATE", "DELETE"))
    elems = env.select(
        "*", F.posexplode(F.col("_data")).alias("element", "_after")
    ).withColumn("_prev", F.try_element_at(F.col("_old"), F.col("element") + 1))

    def image(src: Column, overlay: Column | None) -> list[Column]:
        cols = []
        for name, type_name in field_types.items():
            text = F.try_element_at(src, F.lit(name))
            if overlay is not None:
                text = F.when(
                    F.coalesce(F.map_contains_key(overlay, F.lit(name)), F.lit(False)),
                    F.try_element_at(overlay, F.lit(name)),
                ).otherwise(text)
            cols.append(_convert(text, type_name, time_format).alias(name))
        return cols

    def change(op: str, src: Column, overlay: Column | None = None) -> Column:
        return F.struct(F.lit(op).alias("_op"), *image(src, overlay))

    per_type = (
        F.when(F.col("_type") == "INSERT", F.array(change("+I", F.col("_after"))))
        .when(F.col("_type") == "DELETE", F.array(change("-D", F.col("_after"))))
        .otherwise(
            F.array(
                change("-U", F.col("_after"), F.col("_prev")),
                change("+U", F.col("_after")),
            )
        )
    )
    rows = elems.select(
        "partition",
        "offset",
        F.col("element").cast("int").alias("element"),
        "canal_id",
        "es",
        F.explode(per_type).alias("_c"),
    ).select(
        "partition", "offset", "element", F.col("_c._op").alias("_op"), "canal_id", "es",
        *[F.col(f"_c.{n}").alias(n) for n in field_types],
    )
    return Decoded(rows, bad)


def canal_type(op: Column) -> Column:
    """Envelope type for a change kind: withdrawals become DELETE, the rest INSERT."""
    return F.when(op.isin("-U", "-D"), F.lit("DELETE")).otherwise(F.lit("INSERT"))


def encode_canal(
    changes: DataFrame,
    row_columns: Sequence[str],
    op_col: str = "_op",
    time_format: str = SQL_TIME_FORMAT,
) -> DataFrame:
    """Add ``type`` and ``value``: one Canal envelope per change row.

    ``data`` holds the single row (nulls written as JSON null), ``old`` is null, and ``type``
    is DELETE for ``-U``/``-D`` and INSERT otherwise. A round trip keeps the table, not the
    change kinds.
    """
    row = F.struct(*[F.col(c) for c in row_columns])
    envelope = F.struct(
        F.array(row).alias("data"),
        F.lit(None).cast(ArrayType(row_struct_type(changes, row_columns))).alias("old"),
        canal_type(F.col(op_col)).alias("type"),
    )
    return changes.withColumn("type", canal_type(F.col(op_col))).withColumn(
        "value",
        F.to_json(envelope, {"ignoreNullFields": "false", "timestampFormat": time_format}),
    )


def row_struct_type(df: DataFrame, cols: Sequence[str]) -> StructType:
    """The struct type of the given columns of ``df``."""
    return StructType([df.schema[c] for c in cols])
