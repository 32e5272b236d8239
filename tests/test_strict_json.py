"""Messages that look like JSON objects but are not go to the quarantine. The values are made up."""

import pytest
from pyspark.sql import functions as F

from eddyline.plans.orders_cdc import canal_decode, skipped_envelopes
from eddyline.plans.topics import undecodable
from eddyline.sources.topics import decode_behavior_json, decode_nested_change

GOOD = [b'{"user_id":1}', b' {"user_id":"2","x":{"a":[1]}}\n', b"{}", '{"behavior":"é"}'.encode()]
BAD = [
    b'{"user_id":1}{"user_id":2}',
    b'{"user_id":1} x }',
    b'{"user_id":NaN}',
    b'{"x":NaN}',
    b'{"user_id":1}]',
    b'{"user_id":1}],[{}',
    b'{"user_id":1},{}',
    b'{"user_id":1',
    b"{'user_id':1}",
    b'{"behavior":"\xff"}',
    b'"{a"',
    b"[1]",
    b"null",
    b"5",
    b"",
]


def messages(spark, topic):
    rows = [(None, v, topic, 0, i, None, 0) for i, v in enumerate([*GOOD, *BAD])]
    kinds = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    return spark.createDataFrame([(*r[:1], bytearray(r[1]), *r[2:]) for r in rows], kinds)


@pytest.mark.parametrize("decode, topic", [(decode_behavior_json, "user_behavior"), (decode_nested_change, "table_change")])
def test_decoders_and_audit_agree(spark, decode, topic):
    log = messages(spark, topic)
    decoded = decode(log, topic)
    good, bad = set(range(len(GOOD))), set(range(len(GOOD), len(GOOD) + len(BAD)))
    assert {r["offset"] for r in decoded.rows.collect()} == good
    assert {r["offset"] for r in decoded.quarantine.collect()} == bad
    assert {r["offset"] for r in log.where(undecodable(F.col("topic"), F.col("value"))).collect()} == bad


def test_skipped_envelopes_are_counted(spark, scratch_dir):
    messages(spark, "canal_orders").write.parquet(f"{scratch_dir}/data/topic_log.parquet")
    for _ in range(2):  # a second run finds nothing new
        assert canal_decode(spark, f"{scratch_dir}/data", f"{scratch_dir}/out").collect() == []
    assert [tuple(r) for r in skipped_envelopes(spark, f"{scratch_dir}/out").collect()] == [("canal_orders", 0, len(BAD))]
