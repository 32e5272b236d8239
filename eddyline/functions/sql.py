"""The library's functions by name, for jobs written as SQL text."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPLIT_WORDS = """
CREATE OR REPLACE TEMPORARY FUNCTION split_words(text STRING, separator STRING)
RETURNS TABLE (pos INT, word STRING, length INT)
COMMENT 'The pieces of a text between separators (a regular expression) with their places from 0 and lengths in UTF-16 units. Empty pieces at the end are dropped; a null or empty text is one piece without a word.'
RETURN
SELECT at AS pos, piece AS word, CAST(coalesce(octet_length(encode(piece, 'UTF-16BE')) / 2, 0) AS INT) AS length
FROM posexplode(
    CASE WHEN text IS NULL OR text = '' THEN array(CAST(NULL AS STRING))
         ELSE slice(split(text, separator, -1), 1, array_max(transform(split(text, separator, -1), (w, i) -> if(w <> '', i + 1, 0)))) END
) AS pieces(at, piece)
"""

SCALED_PRODUCT = """
CREATE OR REPLACE TEMPORARY FUNCTION scaled_product(numbers ARRAY<INT>)
RETURNS BIGINT
COMMENT '2020 times the product of all numbers; null if one of them is null.'
RETURN aggregate(numbers, 2020L, (product, x) -> product * x)
"""


def register_functions(spark: SparkSession) -> None:
    """Make ``split_words`` (a table function, called with LATERAL) and ``scaled_product`` known to the session."""
    for statement in (SPLIT_WORDS, SCALED_PRODUCT):
        spark.sql(statement)
