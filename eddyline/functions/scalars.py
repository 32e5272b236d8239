"""Scalar functions: time conversion, partition strings, keys, the scaled product and the
word split. All are native Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eddyline.schemas import MAX_EPOCH_SECOND

# Patterns of the click log's reach_time: a space or a 'T' between date and time.
CLICK_TIME_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")
CLICK_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
PAY_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
PAY_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# The factor of the scaled product.
SCALE_FACTOR = 2020


def to_bigint(text: Column) -> Column:
    """Text (or a number read as text) to BIGINT; null when it is not an integer."""
    return _try_cast(text, "bigint")


def to_int(text: Column) -> Column:
    """Text to INT; null when it is not an integer that fits."""
    return _try_cast(text, "int")


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a UTC timestamp, without guessing units.

    Values past 9999-12-31 23:59:59 UTC (typically milliseconds sent by mistake) give null.
    """
    return F.when(
        seconds.between(-62135596800, MAX_EPOCH_SECOND), F.timestamp_seconds(seconds)
    )


def parse_text_time(text: Column, patterns=CLICK_TIME_PATTERNS, shape: str = CLICK_TIME_SHAPE) -> Column:
    """Text in one of the given patterns to a UTC timestamp; any other text gives null."""
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in patterns])
    return F.when(text.rlike(shape), parsed)


def click_time(reach_time: Column) -> Column:
    """Event time of a click: ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` in UTC."""
    return parse_text_time(reach_time)


def pay_time(paytime: Column) -> Column:
    """Time of a purchase: ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return parse_text_time(paytime, (PAY_TIME_PATTERN,), PAY_TIME_SHAPE)


def date_parts(ts: Column) -> dict[str, Column]:
    """Zero-padded day, hour and minute strings of a timestamp: the landing partitions."""
    return {
        "dt": F.date_format(ts, "yyyy-MM-dd"),
        "hr": F.date_format(ts, "HH"),
        "mi": F.date_format(ts, "mm"),
    }


def shift_seconds(ts: Column, seconds: int) -> Column:
    """A timestamp moved by a whole number of seconds (interval arithmetic)."""
    return ts + F.make_dt_interval(secs=F.lit(seconds))


def concat_key(separator: str, *cols: Column) -> Column:
    """A row key from several columns as text. Nulls are skipped, as CONCAT_WS does.

    Prefer grouping on the real columns: with an empty separator (1, 23) and (12, 3) collide.
    """
    return F.concat_ws(separator, *[c.cast("string") for c in cols])


def processing_time() -> Column:
    """The wall clock of the current query or micro-batch."""
    return F.current_timestamp()


def _checked_multiply(a: Column, b: Column) -> Column:
    product = F.try_multiply(a, b)
    return F.when(
        a.isNotNull() & b.isNotNull() & product.isNull(),
        F.raise_error(F.lit("BIGINT overflow in scaled product")),
    ).otherwise(product)


def scaled_product(*cols: Column, factor: int = SCALE_FACTOR) -> Column:
    """``factor`` times the product of the arguments, in BIGINT; no arguments give ``factor``.

    Overflow raises an error whatever the session's ANSI setting: a wrapped product is never
    returned.
    """
    acc: Column = F.lit(factor).cast("bigint")
    for c in cols:
        acc = _checked_multiply(acc, c.cast("bigint"))
    return acc


def scaled_product_of_array(values: Column, factor: int = SCALE_FACTOR) -> Column:
    """The scaled product over all elements of an array; null if any element is null."""
    return F.aggregate(
        values,
        F.lit(factor).cast("bigint"),
        lambda acc, x: _checked_multiply(acc, x.cast("bigint")),
    )


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units, as Java strings count it (a non-BMP character is 2)."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def split_pieces(text: Column, separator: str = ",") -> Column:
    """Split text on a regular expression into ``array<struct<word, length>>``.

    Follows Java's ``String.split``: trailing empty pieces are removed (so ``","`` gives no
    piece and ``"a,,b,,"`` gives ``a``, empty, ``b``) while leading ones stay. Null or empty
    text gives the single piece ``(null, 0)``. ``length`` counts UTF-16 code units.
    """
    parts = F.split(text, separator, -1)
    last_non_empty = F.array_max(
        F.transform(parts, lambda w, i: F.when(w != F.lit(""), i + 1).otherwise(F.lit(0)))
    )
    kept = F.slice(parts, 1, last_non_empty)
    pieces = F.transform(
        kept, lambda w: F.struct(w.alias("word"), utf16_length(w).alias("length"))
    )
    empty_piece = F.array(
        F.struct(F.lit(None).cast("string").alias("word"), F.lit(0).alias("length"))
    )
    return F.when(text.isNull() | (text == F.lit("")), empty_piece).otherwise(pieces)
