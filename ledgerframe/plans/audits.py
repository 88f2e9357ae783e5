"""Data-quality audits of the raw inputs.

The raw tables arrive dirty: repeated deliveries, accounts listed twice,
merchant names spelled several ways, rows pointing at unknown accounts.
These jobs measure that before it reaches the reports.  All are aggregates
with map-side combining; none gathers a key's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.text import normalized
from ledgerframe.operators.dedupe import first_per_key
from ledgerframe.operators.joins import broadcast_if_small
from ledgerframe.operators.spread import spread



def dedupe_transactions(raw_transactions: DataFrame) -> DataFrame:
    """One row per txn_id: the first delivery (earliest loaded_at, then smallest source_file, then the other columns)."""
    return first_per_key(raw_transactions, ["txn_id"], ["loaded_at", "source_file"])


def profile_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and distinct non-null values.

    One aggregate per column, each reading only its column from the scan;
    a single pass with eight distinct counts would multiply every row eight
    times through the shuffle.
    """
    out = None
    for c in raw_transactions.columns:
        one = raw_transactions.select(c).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(c).isNull()).alias("null_count"),
            F.count_distinct(F.col(c)).alias("distinct_count"))
        one = one.select(F.lit(c).alias("column_name"), *[F.col(k).cast("long").alias(k)
                                                          for k in ["row_count", "null_count", "distinct_count"]])
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_account_keys(raw_accounts: DataFrame) -> DataFrame:
    """Account ids on more than one row: copies, distinct non-null types, and whether the copies disagree."""
    per = raw_accounts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("account_type").alias("distinct_types"),
        F.count_distinct(F.struct("account_name", "account_type")).alias("__variants"))
    return per.where(F.col("copies") > 1).select(
        "account_id", F.col("copies").cast("long"), F.col("distinct_types").cast("long"),
        (F.col("__variants") > 1).alias("conflicting")).orderBy("account_id")


def merchant_category_conflicts(raw_transactions: DataFrame) -> DataFrame:
    """Merchant names seen under two or more distinct category texts, with those categories and the row count."""
    t = raw_transactions.where(F.col("merchant").isNotNull() & F.col("category").isNotNull())
    pairs = t.groupBy("merchant", "category").agg(F.count(F.lit(1)).alias("__n"))
    per = pairs.groupBy("merchant").agg(F.sort_array(F.collect_list("category")).alias("categories"),
                                        F.sum("__n").alias("txn_count"))
    return per.where(F.size("categories") >= 2).select("merchant", "categories", F.col("txn_count").cast("long")) \
        .orderBy("merchant")


def unknown_merchants(raw_transactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(merchant, category) pairs in the transactions that the catalogue does not list, compared exactly."""
    t = raw_transactions.where(F.col("merchant").isNotNull() & F.col("category").isNotNull())
    pairs = t.groupBy("merchant", "category").agg(F.count(F.lit(1)).alias("txn_count"),
                                                  F.sum("amount").alias("total_amount"))
    known = broadcast_if_small(catalogue.select(F.col("merchant_name").alias("merchant"), "category").distinct())
    return pairs.join(known, ["merchant", "category"], "left_anti").orderBy("merchant", "category")


def conform_merchants(raw_transactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Map every exact (merchant, category) spelling to the catalogue row with the same normal forms.

    Normal form: NFKC, case folding, trimmed, inner white space collapsed.  The
    pairs are aggregated first, so the normalizing UDF sees each spelling once.
    Several catalogue rows with one normal form resolve to the smallest by category, then name.
    """
    t = raw_transactions.where(F.col("merchant").isNotNull() & F.col("category").isNotNull())
    pairs = t.groupBy("merchant", "category").agg(F.count(F.lit(1)).alias("txn_count"))
    keyed = pairs.withColumn("__m", normalized("merchant")).withColumn("__c", normalized("category"))
    cat = catalogue.select(F.col("merchant_name").alias("catalogue_merchant"),
                           F.col("category").alias("catalogue_category"))
    cat = cat.withColumn("__m", normalized("catalogue_merchant")).withColumn("__c", normalized("catalogue_category"))
    best = cat.groupBy("__m", "__c").agg(F.min(F.struct("catalogue_category", "catalogue_merchant")).alias("__best"))
    best = broadcast_if_small(best)
    joined = keyed.join(best, ["__m", "__c"], "left")
    return joined.select("merchant", "category", F.col("__best.catalogue_merchant").alias("catalogue_merchant"),
                         F.col("__best.catalogue_category").alias("catalogue_category"),
                         F.col("txn_count").cast("long")).orderBy("merchant", "category")


def dormant_accounts(raw_transactions: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Distinct account ids that no raw transaction names."""
    ids = raw_accounts.select("account_id").distinct()
    used = raw_transactions.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    return ids.join(used, "account_id", "left_anti").orderBy("account_id")


def source_file_audit(raw_transactions: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct txn_ids, load-time range, purchase-date range and amount total.

    A file hardly repeats an id, so rows are dealt out by file and id before they are counted.
    """
    return spread(raw_transactions, "source_file", "txn_id").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("txn_id").alias("distinct_txns"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        F.min("txn_date").alias("min_txn_date"), F.max("txn_date").alias("max_txn_date"),
        F.sum("amount").alias("total_amount")).orderBy("source_file")


# Canonical account types, and other spellings (after normal form) that mean one of them.
CANONICAL_ACCOUNT_TYPES = ["checking", "savings", "credit"]
ACCOUNT_TYPE_SYNONYMS = {"chequing": "checking"}


def account_type_conformance(raw_accounts: DataFrame) -> DataFrame:
    """Each account_type spelling with its canonical type (NULL when it maps to none) and its row count.

    The normal form (NFKC, case folding, trimmed, inner spaces collapsed) is
    computed once per distinct spelling; spellings such as 'Checking',
    ' credit' or 'SAVINGS' map to their canonical type.
    """
    per = raw_accounts.groupBy("account_type").agg(F.count(F.lit(1)).alias("accounts"))
    form = normalized("account_type")
    known = F.create_map(*[F.lit(x) for pair in
                           [(t, t) for t in CANONICAL_ACCOUNT_TYPES] + list(ACCOUNT_TYPE_SYNONYMS.items())
                           for x in pair])
    return per.select("account_type", F.element_at(known, form).alias("canonical_type"),
                      F.col("accounts").cast("long")).orderBy("account_type")
