"""Topic decoders and the jobs on them checked against plain-Python readings of the messages."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from eddyline.plans import topics
from tests.compare import rows_of_spark
from tests.conftest import data_root

INT = re.compile(r"^\s*[+-]?\d+\s*$")


def _messages(data_dir, topic):
    for m in pq.read_table(os.path.join(data_dir, "topic_log.parquet")).to_pylist():
        if m["topic"] == topic:
            yield m


def _obj(m):
    try:
        v = json.loads(m["value"].decode("utf-8"))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _int(v, bits=64):
    t = _text(v)
    if t is None or not INT.match(t):
        return None
    n = int(t)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def _ts(v):
    t = _text(v)
    if t is None:
        return None
    try:
        d = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if d.tzinfo is not None:
        d = d.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return d


def _bool(v):
    if isinstance(v, bool):
        return v
    t = _text(v)
    if t is None:
        return None
    return {"true": True, "false": False, "t": True, "f": False, "1": True, "0": False}.get(t.strip().lower())


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_behavior_topic_ingest(spark, folder, scratch_dir):
    data_dir = os.path.join(data_root(), folder)
    want = Counter()
    for m in _messages(data_dir, "user_behavior"):
        o = _obj(m)
        if o is None:
            continue
        want[(m["partition"], m["offset"], _int(o.get("user_id")), _int(o.get("item_id")),
              _text(o.get("behavior")), _int(o.get("category_id")), _ts(o.get("ts")))] += 1
    assert rows_of_spark(topics.behavior_topic_ingest(spark, data_dir, scratch_dir)) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nested_change_jobs(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    wide = {r["rowkey"]: r["f1"] for r in pq.read_table(os.path.join(data_dir, "wide_rows.parquet")).to_pylist()}
    parsed, scaled, looked = Counter(), Counter(), Counter()
    for m in _messages(data_dir, "table_change"):
        o = _obj(m)
        if o is None:
            continue
        params = _get(o, "afterColumns", "parameter")
        params = [_int(x, 32) for x in params] if isinstance(params, list) else None
        created = _text(_get(o, "afterColumns", "created"))
        row = (m["partition"], m["offset"], created, _bool(_get(o, "afterColumns", "extra", "canGiving")),
               tuple(params) if params is not None else None, _text(o.get("beforeColumns")),
               _text(_get(o, "tableVersion", "binlogFile")), _int(_get(o, "tableVersion", "binlogPosition"), 32),
               _int(_get(o, "tableVersion", "version"), 32), _int(o.get("touchTime")))
        parsed[row] += 1
        first = params[0] if params else None
        total = None
        if params is not None and all(p is not None for p in params):
            total = 2020
            for p in params:
                total *= p
        scaled[(m["partition"], m["offset"], 2020, 2020 * first if first is not None else None, total)] += 1
        f1 = wide.get(created) if created is not None else None
        hit = created is not None and created in wide
        looked[(m["partition"], m["offset"], created, row[3], row[4], row[9], created if hit else None,
                tuple(f1.values()) if f1 else None)] += 1
    assert rows_of_spark(topics.nested_change_parse(spark, data_dir)) == parsed
    assert rows_of_spark(topics.parameter_scaled_product(spark, data_dir)) == scaled
    assert rows_of_spark(topics.nested_change_wide_lookup(spark, data_dir)) == looked


def _java_split(text):
    """Pieces of ``text`` split on ',' as Java does, with UTF-16 lengths."""
    if text is None or text == "":
        return [(None, 0)]
    parts = re.split(",", text)
    while parts and parts[-1] == "":
        parts.pop()
    return [(p, len(p.encode("utf-16-be")) // 2) for p in parts]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_jobs(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    inner, left = Counter(), Counter()
    for m in _messages(data_dir, "order_item_csv"):
        pieces = _java_split(m["value"].decode("utf-8"))
        for pos, (w, n) in enumerate(pieces):
            inner[(m["partition"], m["offset"], pos, w, n)] += 1
            left[(m["partition"], m["offset"], pos, w, n)] += 1
        if not pieces:
            left[(m["partition"], m["offset"], None, None, None)] += 1
    assert rows_of_spark(topics.split_order_item_fields(spark, data_dir)) == inner
    assert rows_of_spark(topics.split_order_item_fields_left(spark, data_dir)) == left
