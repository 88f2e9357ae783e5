"""A copy of the transactions that can be given to others."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import calendar as cal
from ledgerframe.functions.money import round_whole
from ledgerframe.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from ledgerframe.session import stored
from ledgerframe.sources import published

SHARED = "shared_transactions"
_BLOCK = 64  # bytes that SHA-256 takes in at a time


def keyed_code(value: Column, key: bytes) -> Column:
    """HMAC-SHA256 of the value's text, in hexadecimal: NULL only for NULL, and not to be worked out without the key."""
    padded = (sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in padded)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def shareable_transactions(raw_transactions: DataFrame, key: bytes, min_accounts: int = 5, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every transaction with a code for its account, its month and whole dollars.

    Categories, and merchants within a category, that fewer than ``min_accounts``
    accounts use are left out, because they could tell who an account is.
    """
    if not key:
        raise ValueError("account codes need a key")
    enough = F.count_distinct("account_id") >= min_accounts
    pairs = raw_transactions.where(F.col("merchant").isNotNull()).groupBy(F.col("merchant").alias("known_merchant"), F.col("category").alias("its_category")) \
        .agg(enough.alias("common")).where("common").withColumnRenamed("common", "merchant_is_common")
    categories = raw_transactions.where(F.col("category").isNotNull()).groupBy("category") \
        .agg(enough.alias("category_is_common")).where("category_is_common")
    same_pair = (F.col("merchant") == F.col("known_merchant")) & F.col("category").eqNullSafe(F.col("its_category"))
    joined = raw_transactions.join(broadcast_if_small(stored(categories), broadcast_bytes), "category", "left") \
        .join(broadcast_if_small(stored(pairs), broadcast_bytes), same_pair, "left")
    return joined.select(
        keyed_code(F.col("account_id"), key).alias("account_code"), cal.month_start(F.col("txn_date")).alias("month"),
        F.when(F.col("category_is_common"), F.col("category")).alias("category"),
        F.when(F.col("merchant_is_common"), F.col("merchant")).alias("merchant"), round_whole("amount").cast("decimal(17,0)").alias("amount"))


def publish_shareable_transactions(raw_transactions: DataFrame, key: bytes, root: str, min_accounts: int = 5) -> DataFrame:
    """Store the shareable copy under ``root`` in place of the earlier one; returns it as stored.

    The key is not stored, but Spark's query plans hold it, so share the stored
    files and not the event log.
    """
    spark, version = raw_transactions.sparkSession, published.new_version()
    shareable_transactions(raw_transactions, key, min_accounts).write.parquet(published.version_path(root, version, SHARED))
    published.commit(spark, root, version, [SHARED])
    return published.read_current(spark, root, SHARED)
