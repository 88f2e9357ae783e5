"""Join helpers whose broadcast decisions rest on a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table, in bytes, that is shipped whole to every executor.
DEFAULT_BROADCAST_BYTES = 64 << 20
_FIELD_BYTES = 16


def measured_bytes(df: DataFrame) -> int:
    """Bytes the rows take in memory: the length of every text and a fixed part for every field."""
    width = F.lit(_FIELD_BYTES * len(df.columns)).cast("long")
    for name, kind in df.dtypes:
        if kind == "string":
            width = width + F.coalesce(F.octet_length(name), F.lit(0))
    return df.agg(F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()["bytes"]


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES, otherwise: str | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its rows take at most ``max_bytes``.

    Beyond the bound the join stays a shuffle join, and adaptive execution
    splits partitions of hot keys.  ``otherwise`` names the join strategy for
    that case: ``shuffle_hash`` suits a table of unique keys, as the rows that
    look them up then pass by without being sorted.
    """
    if measured_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df.hint(otherwise) if otherwise else df
