"""Change-capture decoding checked against a plain-Python reading of the same envelopes."""

import datetime as dt
import decimal
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from eddyline.plans import orders_cdc
from tests.compare import rows_of_spark
from tests.conftest import data_root

FIELDS = ["id", "user_id", "status", "amount", "remark", "update_time"]
INT = re.compile(r"^\s*[+-]?\d+\s*$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def _typed(row):
    out = []
    for f in FIELDS:
        v = _text(row.get(f))
        if v is None:
            out.append(None)
        elif f in ("id", "user_id"):
            out.append(int(v) if INT.match(v) else None)
        elif f == "amount":
            try:
                d = decimal.Decimal(v.strip()).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
                out.append(float(d) if abs(d) < 10**10 else None)
            except decimal.InvalidOperation:
                out.append(None)
        elif f == "update_time":
            out.append(dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if TIME.match(v) else None)
        else:
            out.append(v)
    return out


def expected_changes(path):
    rows = []
    for m in pq.read_table(path).to_pylist():
        if m["topic"] != "canal_orders":
            continue
        try:
            env = json.loads(m["value"].decode("utf-8"))
        except ValueError:
            continue
        if not isinstance(env, dict):
            continue
        data, kind = env.get("data"), env.get("type")
        if kind not in ("INSERT", "UPDATE", "DELETE") or not isinstance(data, list):
            continue
        old = env.get("old") if isinstance(env.get("old"), list) else []
        head = [m["partition"], m["offset"]]
        ids = [_int(env.get("id")), _int(env.get("es"))]
        for i, el in enumerate(data):
            if kind == "UPDATE":
                before = dict(el)
                if i < len(old) and isinstance(old[i], dict):
                    before.update(old[i])
                rows.append(tuple(head + [i, "-U"] + ids + _typed(before)))
                rows.append(tuple(head + [i, "+U"] + ids + _typed(el)))
            else:
                rows.append(tuple(head + [i, "+I" if kind == "INSERT" else "-D"] + ids + _typed(el)))
    return Counter(rows)


def _int(v):
    v = _text(v)
    return int(v) if v is not None and INT.match(v) else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_canal_decode_matches_plain_python(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = rows_of_spark(orders_cdc.canal_decode(spark, data_dir))
    want = expected_changes(os.path.join(data_dir, "topic_log.parquet"))
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mirror_and_amounts_match_plain_python(spark, folder, scratch_dir):
    data_dir = os.path.join(data_root(), folder)
    changes = list(expected_changes(os.path.join(data_dir, "topic_log.parquet")).elements())
    rank = {"-U": 0, "+U": 1, "+I": 1, "-D": 2}
    latest = {}
    for c in changes:
        _, _, element, op, canal_id, es, *row = c
        if row[0] is None:
            continue
        key = ((es is not None, es or 0), (canal_id is not None, canal_id or 0), element, rank[op])
        if row[0] not in latest or key >= latest[row[0]][0]:
            latest[row[0]] = (key, op, tuple(row))
    mirror = Counter(r for _, op, r in latest.values() if op in ("+I", "+U"))
    assert rows_of_spark(orders_cdc.orders_mirror_upsert(spark, data_dir, scratch_dir)) == mirror

    seen, cents = set(), Counter()
    users = set()
    for c in changes:
        _, _, element, op, canal_id, es, *row = c
        users.add(row[1])
        ident = (canal_id, element, op) if canal_id is not None else (c[0], c[1], element, op)
        if canal_id is not None and ident in seen:
            continue
        seen.add(ident)
        sign = 1 if op in ("+I", "+U") else -1
        cents[row[1]] += sign * (round(row[3] * 100) if row[3] is not None else 0)
    want = Counter((u, cents[u]) for u in users)
    assert rows_of_spark(orders_cdc.order_amount_per_user(spark, data_dir)) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_encode_then_decode_keeps_the_table(spark, folder):
    from pyspark.sql import functions as F

    from eddyline.operators.cdc import decode_canal
    from eddyline.operators.changelog import apply_keyed, op_rank

    data_dir = os.path.join(data_root(), folder)
    order = ["es", "canal_id", "element"]
    source = orders_cdc.order_changes(spark, data_dir).rows.where("id IS NOT NULL")
    before = apply_keyed(source.select("id", *order, "_op", *FIELDS[1:]), ["id"], order).select(*FIELDS)

    # Each envelope is published as its own message; the message keeps its source change's
    # place (partition, offset, element, withdrawal first) so the fold runs in source order.
    place = F.col("offset") * 100000 + F.col("element") * 2 + op_rank(F.col("op"))
    msgs = orders_cdc.canal_encode(spark, data_dir).select(
        F.col("value").cast("binary").alias("value"), F.lit("canal_orders").alias("topic"), "partition", place.alias("offset")
    )
    src_place = source.select("partition", place_of_source(F).alias("offset"), *order)
    again = decode_canal(msgs, "canal_orders").rows.drop(*order).join(src_place, ["partition", "offset"])
    after = apply_keyed(
        again.select("id", *order, F.col("offset").alias("place"), "_op", *FIELDS[1:]), ["id"], [*order, "place"]
    ).select(*FIELDS)
    assert rows_of_spark(before) == rows_of_spark(after)


def place_of_source(F):
    from eddyline.operators.changelog import op_rank

    return F.col("offset") * 100000 + F.col("element") * 2 + op_rank(F.col("_op"))
