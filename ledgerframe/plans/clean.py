"""The clean transaction layer: one row per transaction, with merchants and categories as the catalogue writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.text import normalized
from ledgerframe.operators.dedupe import first_per_key
from ledgerframe.operators.joins import broadcast_if_small
from ledgerframe.operators.spread import spread
from ledgerframe.plans.audits import conform_merchants
from ledgerframe.plans.warehouse import Warehouse, in_span
from ledgerframe.session import stored
from ledgerframe.sources import published

CLEAN, REJECTED = "clean_transactions", "rejected_transactions"


def listed_accounts(accounts: DataFrame) -> DataFrame:
    """Every account id once; few are listed twice, so they are dealt out before copies are dropped."""
    return spread(accounts.select("account_id").na.drop(), "account_id").distinct()


def split_transactions(wh: Warehouse, catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean transactions, and rejected ones with their ``reasons``.

    The first delivery of a transaction decides for it, whatever later ones
    say.  It is rejected when its account is not listed, its merchant or
    category is missing or its date lies outside the span.  Spellings are
    matched once each, not once per transaction.
    """
    listed = broadcast_if_small(listed_accounts(wh.raw_accounts).withColumn("listed", F.lit(True)), wh.broadcast_bytes, "shuffle_hash")
    first = first_per_key(wh.raw_transactions, ["txn_id"], ["loaded_at", "source_file"])
    dated = F.col("txn_date").isNotNull() & in_span(F.col("txn_date"), wh.start, wh.end)
    reasons = F.array_compact(F.array(
        F.when(F.col("listed").isNull(), "unknown account"), F.when(F.col("merchant").isNull(), "no merchant"),
        F.when(F.col("category").isNull(), "no category"), F.when(~dated, "no date in the span")))
    judged = stored(first.join(listed, "account_id", "left").withColumn("reasons", reasons).drop("listed"))

    kept = judged.where(F.size("reasons") == 0)
    spellings = conform_merchants(kept, catalogue).select(
        "merchant", "category", F.coalesce("catalogue_merchant", normalized("merchant")).alias("merchant_name"),
        F.coalesce("catalogue_category", normalized("category")).alias("conformed"))
    clean = kept.join(broadcast_if_small(spellings, wh.broadcast_bytes, "shuffle_hash"), ["merchant", "category"]).select(
        "txn_id", "account_id", "merchant_name", F.col("conformed").alias("category"), "txn_date", "amount")
    return clean, judged.where(F.size("reasons") > 0).select(*wh.raw_transactions.columns, "reasons")


def build_clean_transactions(wh: Warehouse, catalogue: DataFrame, root: str) -> DataFrame:
    """Store clean and rejected transactions together as one version under ``root``; returns the clean ones as stored."""
    version = published.new_version()
    for name, table in zip((CLEAN, REJECTED), split_transactions(wh, catalogue)):
        table.write.parquet(published.version_path(root, version, name))
    published.commit(wh.spark, root, version, [CLEAN, REJECTED])
    return published.read_current(wh.spark, root, CLEAN)
