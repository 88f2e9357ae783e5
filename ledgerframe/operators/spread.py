"""Deal rows out by key into partitions of bounded size, before they are grouped or sorted.

Spark combines the rows of each input split before it shuffles them.  That
pays when keys repeat often; when nearly every row has a key of its own, it
only holds a whole split's keys in one task's memory.  Rows dealt out first are
grouped where they arrive, a bounded number at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task groups or sorts.
ROWS_PER_TASK = 500_000


def tasks_for(spark, rows: int) -> int:
    """Partitions that hold at most about ``ROWS_PER_TASK`` of ``rows`` each and keep every core busy."""
    return max(-(-rows // ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``df``, all rows of one combination of ``keys`` in the same partition; more rows make more partitions."""
    return df.repartition(tasks_for(df.sparkSession, df.count()), *keys)
