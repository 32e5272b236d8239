"""Hand a stored feed to streams the way it arrived: part by part, in its own order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arrive_in_parts(feed: DataFrame, order: str, path: str, take_in: Callable[[], object], parts: int = 3) -> None:
    """Write ``feed`` to the folder ``path`` in ``parts`` ranges of the column ``order``, and call ``take_in``
    after each, so that a stream on the folder starts anew with every part that arrives.

    Rows of equal ``order`` arrive together, nulls with the first ones. Ranges are about equal in size. A feed
    of ordered files is filtered by their statistics, so a part reads its own files only.
    """
    shares = [i / parts for i in range(1, parts)]
    edges = feed.select(F.percentile_approx(F.col(order), shares, 10_000).alias("edges")).first()["edges"] or []
    for after, upto in zip([None, *edges], [*edges, None]):
        feed.where(between(F.col(order), after, upto)).write.mode("append").parquet(path)
        take_in()


def between(column: Column, after: object, upto: object) -> Column:
    """Values above ``after`` up to ``upto``; without ``after`` there is no lower end and nulls belong to it."""
    inside = F.lit(True) if upto is None else column <= F.lit(upto)
    return inside & (column > F.lit(after)) if after is not None else F.coalesce(inside, F.lit(True))


def arrived(feed: DataFrame, path: str) -> DataFrame:
    """The parts that have arrived under ``path``, as a stream with the columns of ``feed``."""
    return feed.sparkSession.readStream.schema(feed.schema).parquet(path)
