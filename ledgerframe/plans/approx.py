"""Approximate reports for very large inputs.

Distinct counts use HyperLogLog++ sketches and medians use the mergeable
quantile summary behind ``percentile_approx``; both are partial aggregates,
so a hot account or merchant costs no more than any other.  Row counts that
sit beside the estimates stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import calendar as cal
from ledgerframe.operators.numbering import ntile_bucket, with_row_number
from ledgerframe.plans.reports import account_totals
from ledgerframe.plans.warehouse import Warehouse
from ledgerframe.session import stored

# Relative standard deviation of the distinct-count sketch: about 1% error.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_accounts_per_merchant(wh: Warehouse) -> DataFrame:
    """Per (merchant, category): exact row count and estimated distinct accounts."""
    return wh.fact_rows().groupBy(F.col("merchant").alias("merchant_name"), "category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.approx_count_distinct("account_id", DISTINCT_RSD).alias("approx_accounts")).orderBy("merchant_name", "category")


def approx_monthly_active_accounts(wh: Warehouse) -> DataFrame:
    """Per month: exact row count and estimated distinct active accounts."""
    return wh.fact_rows().groupBy(cal.month_start(F.col("txn_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.approx_count_distinct("account_id", DISTINCT_RSD).alias("active_accounts")).orderBy("month")


def approx_median_amount_by_category(wh: Warehouse) -> DataFrame:
    """Per category: exact count of non-null amounts and an approximate median that is one of them."""
    f = wh.fact_rows().where(F.col("amount").isNotNull())
    return f.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_amounts"),
        F.percentile_approx("amount", 0.5, QUANTILE_ACCURACY).alias("approx_median")).orderBy("category")


def approx_top_percentile_accounts(wh: Warehouse, buckets: int = 100, keep: int = 20,
                                   relative_error: float = 0.001) -> DataFrame:
    """Accounts in the top ``keep`` of ``buckets`` spend buckets, with buckets placed by approximate quantiles.

    Instead of sorting every account, the spend at each bucket boundary is
    read from a quantile sketch (``approxQuantile``; ``keep`` numbers reach the
    driver), and each account's bucket is the first boundary its spend reaches.
    Boundaries follow the exact cut (the first ``N % buckets`` buckets one
    larger), so the estimate is off only by the sketch's rank error.  Accounts
    whose total equals a boundary are placed exactly, by account id, however
    many tie on it.
    """
    totals = stored(account_totals(wh).select("account_id", "total_spend"))
    n = totals.count()
    if n == 0:
        return totals.withColumn("percentile", F.lit(None).cast("int"))
    q, rem = divmod(n, buckets)
    ends = [k * q + min(k, rem) for k in range(1, keep + 1)]
    valued = totals.where(F.col("total_spend").isNotNull())
    n_valued = valued.count()
    probs = [min(e / n_valued, 1.0) if n_valued else 1.0 for e in ends]
    key = (-F.col("total_spend")).cast("double")
    cuts = valued.select(key.alias("k")).approxQuantile("k", probs, relative_error) if n_valued else []
    beyond = sum((key > F.lit(c)).cast("int") for c in cuts) if cuts else F.lit(keep)
    on_cut = key.isin(cuts) if cuts else F.lit(False)
    out = valued.where(~on_cut).withColumn("percentile", (beyond + 1).cast("int")).where(F.col("percentile") <= keep)
    if cuts:
        out = out.unionByName(_placed_ties(valued.where(on_cut), valued, key, sorted(set(cuts)), n, buckets)
                              .where(F.col("percentile") <= keep))
    if n_valued < ends[-1]:
        # Accounts without a total rank last, by account id; their positions are exact.
        unvalued = with_row_number(totals.where(F.col("total_spend").isNull()), [F.col("account_id").asc()], "__pos")
        placed = unvalued.withColumn(
            "percentile", ntile_bucket(F.col("__pos") + F.lit(n_valued), F.lit(n).cast("long"), buckets))
        out = out.unionByName(placed.where(F.col("percentile") <= keep).drop("__pos"))
    return out.orderBy(F.col("total_spend").desc_nulls_last(), "account_id")


def _placed_ties(tied: DataFrame, valued: DataFrame, key: Column, cuts: list[float], n: int, buckets: int) -> DataFrame:
    """Accounts on a boundary with their exact bucket: those with more spend come before them, ties go by account id."""
    before = valued.agg(*(F.count_if(key < cut) for cut in cuts), *(F.count_if((key < cut) & key.isin(cuts)) for cut in cuts)).first()
    skipped = F.coalesce(*(F.when(key == cut, F.lit(before[i] - before[len(cuts) + i])) for i, cut in enumerate(cuts)))
    numbered = with_row_number(tied, [F.col("total_spend").desc(), F.col("account_id").asc()], "__pos")
    return numbered.withColumn("percentile", ntile_bucket(F.col("__pos") + skipped, F.lit(n).cast("long"), buckets)).drop("__pos")


def late_load_percentiles(wh: Warehouse, probabilities: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Per source folder: rows, the worst delay, and approximate delay percentiles (days from purchase to load).

    The folder is the source file's path without its file name; delays use
    the UTC load day.  Rows without a purchase date are left out.  Tells how
    long each feed's records keep arriving, which is what a stream must keep
    state for.
    """
    t = wh.raw_transactions.where(F.col("txn_date").isNotNull())
    folder = F.regexp_extract(F.col("source_file"), r"^(.*)/[^/]*$", 1)
    delay = F.datediff(cal.utc_date(F.col("loaded_at")), F.col("txn_date"))
    per = t.groupBy(folder.alias("source_folder")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(delay).alias("max_days_late"),
        F.percentile_approx(delay, list(probabilities), QUANTILE_ACCURACY).alias("__p"))
    names = [f"p{int(round(p * 100))}_days_late" for p in probabilities]
    return per.select("source_folder", "rows", F.col("max_days_late").cast("int"),
                      *[F.col("__p")[i].cast("int").alias(n) for i, n in enumerate(names)]).orderBy("source_folder")
