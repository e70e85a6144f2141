"""Choosing the rows of a table of counts that are few enough to travel with every task."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, column: str, limit: int) -> Column:
    """Holds for the rows with the highest counts, ``limit`` of them at most.

    The limit is a power of two between counts, found from a histogram with one row per power, so no
    task and no driver ever sorts the table.
    """
    level = F.floor(F.log2(F.col(column) + 1))
    sizes = {r["level"]: r["count"] for r in counts.groupBy(level.alias("level")).count().collect()}
    levels = sorted(sizes, reverse=True)
    return level >= min((k for k, n in zip(levels, accumulate(sizes[k] for k in levels)) if n <= limit), default=64)
