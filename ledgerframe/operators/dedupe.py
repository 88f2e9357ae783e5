"""Keep one row per key, chosen by a total order, as an aggregate.

Keys are taken to repeat seldom, so rows are dealt out by key before
``min(struct(order..., rest...))`` picks one: a task sorts a bounded number of
rows, not those of a whole input split, and never holds a key's copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.spread import spread


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the smallest in ``order``, then in the remaining columns, ascending, NULLs first."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = spread(df, *keys).groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("__lf_first"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"__lf_first.{c}").alias(c) for c in [*order, *rest]]) \
        .select(*df.columns)
