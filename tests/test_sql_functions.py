"""The library's functions called by name in SQL text give what the jobs built on columns give."""

import os

from eddyline.functions.sql import register_functions
from eddyline.plans import topics
from eddyline.plans.common import register_feed_views
from tests.compare import rows_of_spark
from tests.conftest import data_root

SPLIT_ITEMS = """
SELECT m.`partition`, m.`offset`, piece.pos, piece.word, piece.length
FROM topic_log AS m, LATERAL split_words(CAST(m.value AS STRING), ',') AS piece
WHERE m.topic = 'order_item_csv'
"""


def test_split_in_sql_equals_the_job(spark):
    folder = os.path.join(data_root(), "odd")
    register_feed_views(spark, folder)
    register_functions(spark)
    assert rows_of_spark(spark.sql(SPLIT_ITEMS)) == rows_of_spark(topics.split_order_item_fields(spark, folder))


def test_odd_texts_and_numbers(spark):
    register_functions(spark)
    pieces = "SELECT t, p.word, p.length FROM VALUES (NULL), (''), (','), ('a,,b,,'), (',é🙂') AS v(t), LATERAL split_words(t, ',') AS p"
    got = sorted((tuple(r) for r in spark.sql(pieces).collect()), key=repr)
    assert got == sorted([(None, None, 0), ("", None, 0), ("a,,b,,", "a", 1), ("a,,b,,", "", 0), ("a,,b,,", "b", 1), (",é🙂", "", 0), (",é🙂", "é🙂", 3)], key=repr)
    products = "SELECT scaled_product(array()), scaled_product(array(2, 3)), scaled_product(array(2, NULL))"
    assert tuple(spark.sql(products).first()) == (2020, 12120, None)
