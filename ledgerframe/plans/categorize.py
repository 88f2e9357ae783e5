"""Categories for transactions that came without one, learned from those that have one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.text import normalized
from ledgerframe.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from ledgerframe.session import stored

# What a suggestion rests on, from the most telling to the least.
EVIDENCE = [["merchant", "digits"], ["spelling", "digits"], ["spelling"], ["digits"]]


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which a missing key equals a missing key."""
    renamed = right.withColumnsRenamed({key: f"__{key}" for key in keys})
    same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"__{key}")) for key in keys])
    return left.join(renamed, same, "left").drop(*[f"__{key}" for key in keys])


def categorize_transactions(raw_transactions: DataFrame, catalogue: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every transaction without a category, with the most likely one of the catalogue's categories.

    That is the most frequent one among transactions of the same merchant and
    size of amount (its digits before the decimal point).  Where there are none,
    the merchant's other spellings decide, then the merchant alone, the size
    alone, and last the most frequent category of all.  Ties go to the category
    last in the alphabet.

    Transactions shrink to counts per merchant, size and category first, so what
    is learned grows with the spellings of merchants, not with transactions.
    """
    first = catalogue.agg(F.min("category")).first()[0]
    if first is None:
        raise ValueError("the catalogue has no categories to suggest")
    sized = raw_transactions.withColumn("digits", F.length(F.floor(F.abs("amount")).cast("string")))
    listed = broadcast_if_small(catalogue.select("category").na.drop().distinct(), broadcast_bytes)
    pairs = sized.groupBy("merchant", "digits", "category").agg(F.count(F.lit(1)).alias("n"))
    pairs = stored(pairs.withColumn("spelling", normalized("merchant")))
    known = pairs.join(listed, "category", "left_semi")

    def most_frequent(keys: list[str]) -> DataFrame:
        return known.groupBy(*keys, "category").agg(F.sum("n").alias("n")).groupBy(*keys).agg(F.max_by("category", F.struct("n", "category")).alias("likely"))

    overall = most_frequent([]).first()["likely"] or first
    suggestions = pairs.where(F.col("category").isNull()).select("merchant", "digits", "spelling")
    for at, keys in enumerate(EVIDENCE):
        suggestions = _join_null_safe(suggestions, most_frequent(keys).withColumnRenamed("likely", f"likely_{at}"), keys)
    likely = F.coalesce(*[F.col(f"likely_{at}") for at in range(len(EVIDENCE))], F.lit(overall))
    suggestions = stored(suggestions.select("merchant", "digits", likely.alias("suggested_category")))
    asked = sized.where(F.col("category").isNull()).select("txn_id", "account_id", "merchant", "amount", "txn_date", "digits")
    return _join_null_safe(asked, broadcast_if_small(suggestions, broadcast_bytes), ["merchant", "digits"]).drop("digits")
