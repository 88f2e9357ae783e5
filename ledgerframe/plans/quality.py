"""Integrity checks of the built warehouse.

Each check returns a small DataFrame so that it can be stored, compared and
scheduled like any report.  The NULL-key check can never fail on a fact built
with inner joins; the row-count, orphan and dimension checks are the ones that
catch lost or multiplied rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe import schemas
from ledgerframe.operators.joins import broadcast_if_small
from ledgerframe.plans.warehouse import Warehouse, in_span

# Buckets of transaction ids whose minima narrow the search for the smallest ids.
_ID_BUCKETS = 1024


def count_rows(wh: Warehouse) -> DataFrame:
    """One row of counts: raw rows, fact rows, fact rows with a NULL key and raw rows that miss each dimension.

    Transactions and accounts are each read once and counted per account id
    before they meet, so an account with very many transactions is one row of
    the join.  A transaction counts once for every listing of its account.
    """
    no_merchant = F.col("merchant").isNull() | F.col("category").isNull()
    no_date = F.col("txn_date").isNull() | ~in_span(F.col("txn_date"), wh.start, wh.end)
    kept = ~(no_merchant | no_date)
    rows = wh.raw_transactions.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(no_merchant).alias("no_merchant"), F.count_if(no_date).alias("no_date"),
        F.count_if(kept).alias("kept"), F.count_if(kept & no_merchant).alias("kept_no_merchant"),
        F.count_if(kept & F.col("txn_date").isNull()).alias("kept_no_date"))
    listed = wh.raw_accounts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("listed"))

    def total(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0)).cast("long")

    in_fact = F.col("kept") * F.col("listed")
    return rows.join(listed, "account_id", "left").agg(
        total(F.col("raw")).alias("raw_count"), total(in_fact).alias("fct_count"),
        total(F.when(F.col("account_id").isNull(), in_fact)).alias("null_accounts"),
        total(F.col("kept_no_merchant") * F.col("listed")).alias("null_merchants"),
        total(F.col("kept_no_date") * F.col("listed")).alias("null_dates"),
        total(F.when(F.col("listed").isNull(), F.col("raw"))).alias("orphan_accounts"),
        total(F.col("no_merchant")).alias("orphan_merchants"), total(F.col("no_date")).alias("orphan_dates"))


def check_row_count(wh: Warehouse) -> DataFrame:
    """fct_count, raw_count and whether they match (a lost and a doubled row cancel out)."""
    return count_rows(wh).select("fct_count", "raw_count", (F.col("fct_count") == F.col("raw_count")).alias("counts_match"))


def check_null_keys(wh: Warehouse) -> DataFrame:
    """Rows of the fact as built that have a NULL account, merchant or date key."""
    return wh.fact().agg(
        F.count_if(F.col("account_id").isNull()).alias("null_accounts"),
        F.count_if(F.col("merchant_id").isNull()).alias("null_merchants"),
        F.count_if(F.col("date_id").isNull()).alias("null_dates"))


def check_stored_fact(wh: Warehouse, fact: DataFrame) -> None:
    """Raise an error when a stored fact lost or gained rows against the raw tables, or has a NULL key."""
    expected = count_rows(wh).first()["fct_count"]
    found = fact.agg(F.count(F.lit(1)).alias("rows"), *(
        F.count_if(F.col(key).isNull()).alias(key) for key in ("account_id", "merchant_id", "date_id"))).first().asDict()
    rows = found.pop("rows")
    if rows != expected or any(found.values()):
        raise ValueError(f"the stored fact has {rows} rows where the raw tables make {expected}, and NULL keys: {found}")


def orphan_flags(wh: Warehouse) -> DataFrame:
    """Every raw row with three flags: no matching account, no merchant pair, date missing or outside the span."""
    ids = wh.raw_accounts.where(F.col("account_id").isNotNull()).select("account_id").distinct() \
        .withColumn("__lf_known", F.lit(True))
    ids = broadcast_if_small(ids, wh.broadcast_bytes)
    flagged = wh.raw_transactions.join(ids, "account_id", "left")
    return flagged.select(
        *wh.raw_transactions.columns,
        F.col("__lf_known").isNull().alias("missing_account"),
        (F.col("merchant").isNull() | F.col("category").isNull()).alias("missing_merchant"),
        (F.col("txn_date").isNull() | ~in_span(F.col("txn_date"), wh.start, wh.end)).alias("missing_date"))


def check_orphans(wh: Warehouse) -> DataFrame:
    """Raw rows that cannot reach the fact, counted per missing dimension (a row can count several times)."""
    return count_rows(wh).select("orphan_accounts", "orphan_merchants", "orphan_dates")


def list_orphan_transactions(wh: Warehouse) -> DataFrame:
    """The raw rows the fact drops, each with the dimensions it misses."""
    f = orphan_flags(wh)
    return f.where(F.col("missing_account") | F.col("missing_merchant") | F.col("missing_date"))


def spot_check(wh: Warehouse, n: int = 5) -> DataFrame:
    """The fact rows of the ``n`` smallest fact txn_ids joined back to all three dimensions."""
    facts = wh.fact_rows()
    # The smallest ids of many buckets are distinct ids, so the n-th of them bounds the ids to
    # look at: only those few rows are sorted, not every fact row.
    lowest = facts.groupBy(F.pmod(F.xxhash64("txn_id"), F.lit(_ID_BUCKETS))).agg(F.min("txn_id").alias("txn_id"))
    bound = lowest.orderBy("txn_id").limit(n).agg(F.count("txn_id").alias("ids"), F.max("txn_id").alias("last")).first()
    if bound["ids"] == n:
        facts = facts.where(F.col("txn_id") <= bound["last"])
    picked = facts.withColumn("__lf_r", F.dense_rank().over(Window.orderBy("txn_id"))) \
        .where(F.col("__lf_r") <= n).drop("__lf_r")
    accounts = wh.dim_account().select("account_id", "account_name", "account_type")
    dates = wh.dim_date().select("date_id", "full_date", "month_name", "quarter", "is_weekend")
    # A fact row's merchant pair is its row of the merchant dimension, whose number is not reported.
    joined = (picked.join(accounts, "account_id").withColumnRenamed("merchant", "merchant_name").join(F.broadcast(dates), F.col("txn_date") == F.col("full_date")))
    return joined.select("txn_id", "amount", "account_name", "account_type", "merchant_name", "category",
                         "full_date", "month_name", "quarter", "is_weekend").orderBy("txn_id")


_CHECK_DIMENSION = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("distinct_keys", T.LongType()),
    T.StructField("missing_columns", T.ArrayType(T.StringType())),
    T.StructField("passed", T.BooleanType()),
])


def check_dimension(df: DataFrame, name: str, key: str, required: list[str], expected_rows: int | None = None) -> DataFrame:
    """One row: row count, distinct non-null keys, required columns absent (sorted) and the verdict."""
    missing = sorted(c for c in required if c not in df.columns)
    if key in df.columns:
        stats = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys"))
    else:
        stats = df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(0).cast("long").alias("distinct_keys"))
    ok = (F.lit(not missing) & (F.col("row_count") == F.col("distinct_keys")))
    if expected_rows is not None:
        ok = ok & (F.col("row_count") == F.lit(expected_rows))
    return stats.select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"),
                        F.col("distinct_keys").cast("long"),
                        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
                        ok.alias("passed"))


def check_dimensions(wh: Warehouse) -> DataFrame:
    """:func:`check_dimension` for the date, merchant and account dimensions as built."""
    days = (wh.end - wh.start).days + 1
    parts = [
        check_dimension(wh.dim_date(), "dim_date", "date_id", schemas.columns("dim_date"), days),
        check_dimension(wh.dim_merchant(), "dim_merchant", "merchant_id", schemas.columns("dim_merchant")),
        check_dimension(wh.dim_account(), "dim_account", "account_id", schemas.columns("dim_account")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_warehouse(wh: Warehouse) -> DataFrame:
    """Run every integrity check; one row per check with its value and verdict.

    None stops the others: a failing check is reported as ``passed = false``.
    The transactions are read once to build the merchant dimension and once
    for all counts, whose single row is then unfolded into checks.
    """
    zero = ["null_accounts", "null_merchants", "null_dates", "orphan_accounts", "orphan_merchants", "orphan_dates"]
    checks = [("fct_count", F.col("fct_count") == F.col("raw_count")), *((name, F.col(name) == 0) for name in zero)]
    counts = count_rows(wh).select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("check_name"), F.col(name).alias("value"), passed.alias("passed")) for name, passed in checks))))
    repeated = F.col("row_count") - F.col("distinct_keys")
    out = counts.unionByName(check_dimensions(wh).select(
        F.concat(F.lit("duplicate_"), F.regexp_replace("table_name", "^dim_", ""), F.lit("_keys")).alias("check_name"),
        repeated.alias("value"), (repeated == 0).alias("passed")))
    return out
