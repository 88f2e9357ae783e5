"""Spending reports over the warehouse.

Every report takes a :class:`~ledgerframe.plans.warehouse.Warehouse` and
returns a lazy DataFrame.  Conventions shared by all of them:

* ``total_spend`` is the sum of amounts rounded to whole dollars, halves away
  from zero, unless a report says it is unrounded; sums ignore NULL amounts
  and a group of only NULL amounts has a NULL total.
* Rankings by spend put NULL totals last.  Where a report ranks *rounded*
  totals, two groups equal after rounding tie; where it ranks *unrounded*
  sums they do not.
* Groups are keyed by exact text: 'Groceries' and 'groceries' are different
  categories.
* Ratios are computed exactly and rounded once (see ``functions.money``).

Scale notes: aggregate reports start from
:meth:`~ledgerframe.plans.warehouse.Warehouse.fact_partials`, which meets the
accounts either map-side (small account tables) or only after summing rows per
account (large ones).  Aggregation happens before any window, so windows
partitioned by account see at most one row per month or category; rankings
over every account or every row use the distributed numbering operators; top-k
per group is a rank filter, which Spark executes with a partial per-partition
limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions import calendar as cal
from ledgerframe.functions.money import exact_mean, exact_ratio, round_whole, safe_pct
from ledgerframe.operators.numbering import (ntile_bucket, with_dense_rank, with_previous_in_groups,
                                             with_row_number, with_row_number_in_groups)
from ledgerframe.operators.spread import tasks_for
from ledgerframe.plans.warehouse import Warehouse, amounts, largest, rows, total
from ledgerframe.session import stored

def _amount() -> Column:
    return F.col("amount")


def _spend(col: Column | None = None) -> Column:
    return round_whole(F.sum(_amount() if col is None else col))


# -- reports over the raw transactions ---------------------------------------------------------

def top_merchants_in_quarter(wh: Warehouse, quarter: str = "Q3", n: int = 3, year: int | None = 2024) -> DataFrame:
    """Top ``n`` (merchant, category) pairs by rounded spend in one quarter, over raw transactions.

    Accounts are not checked.  Ties are broken by merchant name, then category.
    """
    t = wh.raw_transactions.where(F.col("merchant").isNotNull() & F.col("category").isNotNull()
                                  & cal.in_quarter(F.col("txn_date"), quarter, year))
    totals = t.groupBy(F.col("merchant").alias("merchant_name"), "category").agg(_spend().alias("total_spend"))
    return totals.orderBy(F.col("total_spend").desc_nulls_last(), "merchant_name", "category").limit(n)


def account_summary(wh: Warehouse) -> DataFrame:
    """Per account id over every raw row (NULL id is its own group): total, exact mean, largest, count, latest date."""
    per = wh.raw_transactions.groupBy("account_id").agg(
        F.sum(_amount()).alias("total_spend"),
        F.count(_amount()).alias("__n_amounts"),
        F.max(_amount()).alias("largest_single_transaction"),
        F.count(F.lit(1)).alias("number_of_transactions"),
        F.max("txn_date").alias("most_recent_transaction_date"),
    )
    return per.select(
        "account_id", "total_spend",
        exact_mean(F.col("total_spend"), F.col("__n_amounts"), 6).cast("decimal(22,6)").alias("average_transaction_amount"),
        "largest_single_transaction", "number_of_transactions", "most_recent_transaction_date",
    ).orderBy(F.col("total_spend").desc_nulls_last(), "account_id")


# -- reports over the fact -------------------------------------------------------------------

def spend_by_account_type_quarter(wh: Warehouse, year: int | None = 2024) -> DataFrame:
    """Rounded spend per (account type, quarter) of one year; each fact row carries its own account row's type."""
    p = wh.fact_partials([cal.quarter_label(F.col("txn_date")).alias("quarter")], "account_type",
                         where=cal.in_year(F.col("txn_date"), year))
    return (p.groupBy("account_type", "quarter").agg(round_whole(total()).alias("total_spend"))
            .orderBy("quarter", F.col("total_spend").desc_nulls_last(), "account_type"))


def merchant_totals(wh: Warehouse) -> DataFrame:
    """Per (merchant, category) over fact rows: count, unrounded sum and count of non-null amounts."""
    p = wh.fact_partials([F.col("merchant").alias("merchant_name"), "category"])
    return p.groupBy("merchant_name", "category").agg(
        rows().alias("txn_count"), total().alias("total"), amounts().alias("n_amounts"))


def _with_merchant_id(df: DataFrame, wh: Warehouse) -> DataFrame:
    ids = wh.dim_merchant()
    return df.join(ids, ["merchant_name", "category"])


def top_merchants_per_category(wh: Warehouse, n: int = 2) -> DataFrame:
    """Merchants ranked within category by rounded spend (ties share a rank, gaps follow); ranks 1..n."""
    per = merchant_totals(wh).select(
        "merchant_name", "category", F.col("txn_count").alias("no_of_transactions"),
        round_whole(F.col("total")).alias("total_spend"),
        exact_mean(F.col("total"), F.col("n_amounts"), 0).cast("decimal(27,0)").alias("avg_spend"))
    ranked = per.withColumn("rnk", F.rank().over(
        Window.partitionBy("category").orderBy(F.col("total_spend").desc_nulls_last())))
    top = ranked.where(F.col("rnk") <= n)
    return (_with_merchant_id(top, wh)
            .select("merchant_id", "merchant_name", "category", "no_of_transactions", "total_spend", "avg_spend",
                    F.col("rnk").cast("int"))
            .orderBy("category", "rnk", "merchant_id"))


def month_name_trend(wh: Warehouse, year: int | None = 2024) -> DataFrame:
    """Rounded spend per month of a year, the previous present month's total and the % change (1 decimal).

    A previous total of exactly zero raises a division error, as the plain
    division of the original report does.
    """
    p = wh.fact_partials([F.month("txn_date").alias("month_number"), cal.month_name(F.col("txn_date")).alias("month_name")],
                         where=cal.in_year(F.col("txn_date"), year))
    monthly = p.groupBy("month_number", "month_name").agg(round_whole(total()).alias("total_spend"))
    withprev = monthly.withColumn("prev_month_spend", F.lag("total_spend").over(Window.orderBy("month_number")))
    pct = exact_ratio(F.col("total_spend") - F.col("prev_month_spend"), F.col("prev_month_spend"), 1, factor=100)
    return withprev.orderBy("month_number").select(
        "month_name", "total_spend", "prev_month_spend", pct.cast("decimal(34,1)").alias("pct_change"))


def rank_transactions(wh: Warehouse) -> DataFrame:
    """Every fact row numbered within its account by amount, largest first (NULL last), then txn_id."""
    f = wh.fact_rows().select("account_id", "txn_id", "amount")
    ranked = with_row_number_in_groups(f, ["account_id"], [F.col("amount").desc_nulls_last(), F.col("txn_id").asc()], "rnk")
    return ranked.select("account_id", "txn_id", "amount", F.col("rnk").cast("int"))


def top_transaction_per_account(wh: Warehouse) -> DataFrame:
    """Each account's fact rows whose amount equals its largest amount (all of them when every amount is NULL).

    Spark drops rows below an account's largest amount inside each partition,
    so only the maxima are shuffled and the fact is read once.
    """
    f = wh.fact_rows().select("account_id", "txn_id", "amount")
    ranked = f.withColumn("rnk", F.rank().over(Window.partitionBy("account_id").orderBy(F.col("amount").desc_nulls_last())))
    return ranked.where(F.col("rnk") == 1).select("account_id", "txn_id", "amount", F.lit(1).alias("rnk"))


def transaction_deltas(wh: Warehouse) -> DataFrame:
    """Each fact row's rounded amount and its difference from the account's previous row by date, then txn_id.

    Rows tied on date and txn_id (copies) are further ordered by amount, NULL
    last, so repeated runs agree.  A hot account is spread over many tasks, and
    the fact is never joined with itself.
    """
    f = wh.fact_rows().select("account_id", "txn_id", "txn_date", "amount")
    order = [F.col("txn_date").asc(), F.col("txn_id").asc(), F.col("amount").asc_nulls_last()]
    withprev = with_previous_in_groups(f, ["account_id"], order, "amount", "__prev_amount")
    previous = F.coalesce(F.col("__prev_amount"), F.lit(0))
    return withprev.select(
        "account_id", F.col("txn_date").alias("full_date"),
        round_whole(F.col("amount")).alias("amount"),
        round_whole(F.col("amount") - previous).alias("diff"))


def _monthly(wh: Warehouse) -> DataFrame:
    p = wh.fact_partials([cal.month_start(F.col("txn_date")).alias("month")])
    return p.groupBy("month").agg(round_whole(total()).alias("total_spend"))


def monthly_spend(wh: Warehouse) -> DataFrame:
    """Rounded fact spend per calendar month (first day of month); months without fact rows are absent."""
    return _monthly(wh).orderBy("month")


def spend_by_weekday(wh: Warehouse) -> DataFrame:
    """Rounded fact spend per weekday, numbered Sunday = 1 ... Saturday = 7."""
    d = F.col("txn_date")
    p = wh.fact_partials([cal.weekday_sunday1(d).alias("day_of_week"), cal.day_name(d).alias("day_name")])
    return p.groupBy("day_of_week", "day_name").agg(round_whole(total()).alias("total_spend")).orderBy("day_of_week")


def _merchant_name_ranking(wh: Warehouse, count_name: str) -> DataFrame:
    per = wh.fact_partials([F.col("merchant").alias("merchant_name")]).groupBy("merchant_name").agg(
        total().alias("__sum"), rows().alias(count_name))
    ranked = with_dense_rank(per, "__sum", "dense_rnk")
    return ranked.select("merchant_name", round_whole(F.col("__sum")).alias("total_spend"), count_name,
                         F.col("dense_rnk").cast("int"))


def merchant_ranking(wh: Warehouse) -> DataFrame:
    """Merchant names (categories pooled), densely ranked by unrounded total spend."""
    return _merchant_name_ranking(wh, "txn_count").orderBy("dense_rnk", "merchant_name")


def merchant_ranking_subquery(wh: Warehouse) -> DataFrame:
    """The merchant ranking as a derived table, with the count named ``total_txns`` and no outer order."""
    return _merchant_name_ranking(wh, "total_txns")


def _change_columns(totals: DataFrame, order: list[str], partition: list[str] | None, prev_name: str,
                    change_name: str, zero_first: bool) -> DataFrame:
    prev = F.lag("total_spend").over(Window.partitionBy(*(partition or [])).orderBy(*order))
    if zero_first:
        prev = F.coalesce(prev, F.lit(0).cast("decimal(27,0)"))
    out = totals.withColumn(prev_name, prev.cast("decimal(27,0)"))
    out = out.withColumn(change_name, (F.col("total_spend") - F.col(prev_name)).cast("decimal(28,0)"))
    return out.withColumn("pct_change", safe_pct(F.col(change_name), F.col(prev_name), 2).cast("decimal(35,2)"))


def month_over_month(wh: Warehouse) -> DataFrame:
    """Rounded monthly spend, previous present month (0 for the first), change, and safe % change (2 decimals)."""
    out = _change_columns(_monthly(wh), ["month"], None, "prev_month_spend", "mom_change", zero_first=True)
    return out.select("month", "total_spend", "prev_month_spend", "mom_change", "pct_change").orderBy("month")


def account_totals(wh: Warehouse) -> DataFrame:
    """Per account over fact rows: rounded total spend and the unrounded sum."""
    return wh.fact_partials(["account_id"]).groupBy("account_id").agg(total().alias("__sum")) \
        .withColumn("total_spend", round_whole(F.col("__sum")))


def top_percentile_accounts(wh: Warehouse, buckets: int = 100, keep: int = 20) -> DataFrame:
    """Accounts in the top ``keep`` of ``buckets`` equal-count buckets by rounded lifetime spend.

    The same cut as ``NTILE(buckets)`` over spend descending (NULL last), then
    account id; bucket 1 spends most.  The position of every account comes
    from the distributed row numbering, so the sort never sits on one task.
    """
    totals = account_totals(wh).select("account_id", "total_spend")
    numbered = with_row_number(totals, [F.col("total_spend").desc_nulls_last(), F.col("account_id").asc()],
                               "__pos", total_name="__n")
    bucketed = numbered.withColumn("percentile", ntile_bucket(F.col("__pos"), F.col("__n"), buckets))
    return (bucketed.where(F.col("percentile") <= keep)
            .select("account_id", "total_spend", "percentile")
            .orderBy(F.col("total_spend").desc_nulls_last(), "account_id"))


def category_summary(wh: Warehouse) -> DataFrame:
    """Rounded total and rounded exact mean of fact spend per exact category text."""
    per = wh.fact_partials(["category"]).groupBy("category").agg(total().alias("__sum"), amounts().alias("__n"))
    return per.select("category", round_whole(F.col("__sum")).alias("total_spend"),
                      exact_mean(F.col("__sum"), F.col("__n"), 0).cast("decimal(27,0)").alias("avg_txn_amount")) \
        .orderBy(F.col("total_spend").desc_nulls_last(), "category")


def active_accounts(wh: Warehouse, more_than: int = 50) -> DataFrame:
    """Accounts with more than ``more_than`` fact rows, with the count and rounded spend."""
    per = wh.fact_partials(["account_id"]).groupBy("account_id").agg(
        rows().alias("total_count"), round_whole(total()).alias("total_spend"))
    return per.where(F.col("total_count") > more_than).orderBy(F.col("total_spend").desc_nulls_last(), "account_id")


def top_accounts_per_category(wh: Warehouse, n: int = 3) -> DataFrame:
    """Per category, the accounts in the top ``n`` dense-rank levels of rounded spend, ties kept."""
    per = wh.fact_partials(["account_id", "category"]).groupBy("account_id", "category").agg(
        round_whole(total()).alias("total_spend"))
    ranked = per.withColumn("rnk", F.dense_rank().over(
        Window.partitionBy("category").orderBy(F.col("total_spend").desc_nulls_last())))
    return ranked.where(F.col("rnk") <= n).select("account_id", "category", "total_spend", F.col("rnk").cast("int")) \
        .orderBy("category", "rnk", "account_id")


def _account_months(wh: Warehouse):
    p = wh.fact_partials(["account_id", "month"])
    return p.groupBy("account_id", "month")


def peak_month_per_account(wh: Warehouse) -> DataFrame:
    """Each account's months whose rounded total is its largest (every month if all totals are NULL)."""
    per = _account_months(wh).agg(round_whole(total()).alias("total_spend"))
    ranked = per.withColumn("rnk", F.dense_rank().over(
        Window.partitionBy("account_id").orderBy(F.col("total_spend").desc_nulls_last())))
    return ranked.where(F.col("rnk") == 1).select("account_id", "month", "total_spend", F.col("rnk").cast("int")) \
        .orderBy("account_id", "month")


def _tier(total: Column, high: int, medium: int) -> Column:
    return (F.when(total > F.lit(high), F.lit("high"))
            .when(total >= F.lit(medium), F.lit("medium"))
            .otherwise(F.lit("low")))


def spending_tiers(wh: Warehouse, high: int = 10000, medium: int = 3000) -> DataFrame:
    """Each account's tier by unrounded lifetime spend, with its rounded spend per category.

    The lifetime sum is a window over the account's per-category totals (a
    handful of rows per account), so the fact is read once.
    """
    per = wh.fact_partials(["account_id", "category"]).groupBy("account_id", "category").agg(total().alias("__cat"))
    lifetime = F.sum("__cat").over(Window.partitionBy("account_id"))
    return (per.withColumn("spending_level", _tier(lifetime, high, medium))
            .select("account_id", "spending_level", "category", round_whole(F.col("__cat")).alias("category_total"))
            .orderBy("account_id", F.col("category_total").desc_nulls_last(), "category"))


def running_monthly_spend(wh: Warehouse) -> DataFrame:
    """Each account's rounded monthly spend and a cumulative total of those rounded totals."""
    per = _account_months(wh).agg(round_whole(total()).alias("total_spend"))
    w = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("running_total", F.sum("total_spend").over(w)).orderBy("account_id", "month")


def peak_day_per_account_type(wh: Warehouse, year: int | None = 2024) -> DataFrame:
    """For each account type, the day(s) of a year with the largest unrounded spend, with total and count."""
    p = wh.fact_partials([F.col("txn_date").alias("full_date")], "account_type",
                         where=cal.in_year(F.col("txn_date"), year))
    per = p.groupBy("account_type", "full_date").agg(total().alias("total_spend"), rows().alias("txn_count"))
    ranked = per.withColumn("__r", F.rank().over(
        Window.partitionBy("account_type").orderBy(F.col("total_spend").desc_nulls_last())))
    return ranked.where(F.col("__r") == 1).drop("__r").orderBy("account_type", "full_date")


# -- further spending reports ----------------------------------------------------------------

def daily_spend(wh: Warehouse) -> DataFrame:
    """Unrounded fact spend and row count per purchase day."""
    p = wh.fact_partials([F.col("txn_date").alias("full_date")])
    return p.groupBy("full_date").agg(total().alias("total_spend"), rows().alias("txn_count")).orderBy("full_date")


def monthly_category_spend(wh: Warehouse) -> DataFrame:
    """Rounded spend and row count per (month, category)."""
    p = wh.fact_partials([cal.month_start(F.col("txn_date")).alias("month"), "category"])
    return (p.groupBy("month", "category").agg(round_whole(total()).alias("total_spend"), rows().alias("txn_count"))
            .orderBy("month", "category"))


def category_month_over_month(wh: Warehouse) -> DataFrame:
    """Within each category: rounded monthly spend, previous present month (0 first), change and safe % change."""
    p = wh.fact_partials(["category", cal.month_start(F.col("txn_date")).alias("month")])
    per = p.groupBy("category", "month").agg(round_whole(total()).alias("total_spend"))
    out = _change_columns(per, ["month"], ["category"], "prev_month_spend", "mom_change", zero_first=True)
    return out.select("category", "month", "total_spend", "prev_month_spend", "mom_change", "pct_change") \
        .orderBy("category", "month")


def account_monthly_statement(wh: Warehouse) -> DataFrame:
    """Per (account, month): count, unrounded spend, largest amount, and the unrounded running total."""
    per = _account_months(wh).agg(rows().alias("txn_count"), total().alias("total_spend"),
                                  largest().alias("largest_amount"))
    w = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("running_total", F.sum("total_spend").over(w)).orderBy("account_id", "month")


def quarter_over_quarter(wh: Warehouse) -> DataFrame:
    """Rounded spend per (year, quarter), previous present quarter (NULL first), change and safe % change."""
    d = F.col("txn_date")
    p = wh.fact_partials([F.year(d).alias("year"), cal.quarter_label(d).alias("quarter")])
    per = p.groupBy("year", "quarter").agg(round_whole(total()).alias("total_spend"))
    out = _change_columns(per, ["year", "quarter"], None, "prev_quarter_spend", "qoq_change", zero_first=False)
    return out.select("year", "quarter", "total_spend", "prev_quarter_spend", "qoq_change", "pct_change") \
        .orderBy("year", "quarter")


def year_over_year_monthly(wh: Warehouse) -> DataFrame:
    """Rounded monthly spend against the same month a year earlier (NULL if that month has no fact rows)."""
    monthly = stored(_monthly(wh))
    earlier = monthly.select(F.add_months(F.col("month"), 12).alias("month"),
                             F.col("total_spend").alias("prev_year_spend"))
    joined = monthly.join(earlier, "month", "left")
    return joined.select("month", "total_spend", "prev_year_spend",
                         safe_pct(F.col("total_spend") - F.col("prev_year_spend"), F.col("prev_year_spend"), 2)
                         .cast("decimal(35,2)").alias("yoy_pct")).orderBy("month")


def weekend_weekday_spend(wh: Warehouse) -> DataFrame:
    """Per (year, weekend flag): rows, rounded spend, calendar days of that kind, and unrounded spend per day."""
    d = F.col("txn_date")
    p = wh.fact_partials([F.year(d).alias("year"), cal.is_weekend(d).alias("is_weekend")])
    per = p.groupBy("year", "is_weekend").agg(rows().alias("txn_count"), total().alias("__sum"))
    days = wh.dim_date().groupBy("year", "is_weekend").agg(F.count(F.lit(1)).alias("calendar_days"))
    joined = per.join(F.broadcast(days), ["year", "is_weekend"])
    return joined.select(
        "year", "is_weekend", "txn_count", round_whole(F.col("__sum")).alias("total_spend"), "calendar_days",
        exact_ratio(F.col("__sum"), F.col("calendar_days"), 2, numerator_scale=2).cast("decimal(38,2)")
        .alias("spend_per_day")).orderBy("year", "is_weekend")


def account_category_share(wh: Warehouse) -> DataFrame:
    """Each account's unrounded spend per category and its % share of the account's total (2 decimals)."""
    per = wh.fact_partials(["account_id", "category"]).groupBy("account_id", "category").agg(
        total().alias("category_total"))
    whole = F.sum("category_total").over(Window.partitionBy("account_id"))
    return per.withColumn("__whole", whole).select(
        "account_id", "category", "category_total",
        safe_pct(F.col("category_total"), F.col("__whole"), 2, scale=2).cast("decimal(38,2)").alias("share_pct")) \
        .orderBy("account_id", "category")


def merchant_share_of_category(wh: Warehouse) -> DataFrame:
    """Each merchant's unrounded spend and % share of its category's spend (2 decimals)."""
    per = merchant_totals(wh).select("merchant_name", "category", F.col("total").alias("merchant_total"))
    whole = F.sum("merchant_total").over(Window.partitionBy("category"))
    shared = per.withColumn("share_pct", safe_pct(F.col("merchant_total"), whole, 2, scale=2).cast("decimal(38,2)"))
    return _with_merchant_id(shared, wh).select("merchant_id", "merchant_name", "category", "merchant_total",
                                                 "share_pct").orderBy("merchant_id")


def spending_tier_counts(wh: Warehouse, high: int = 10000, medium: int = 3000) -> DataFrame:
    """How many accounts fall in each spending tier, and their combined spend rounded."""
    per = account_totals(wh).withColumn("spending_level", _tier(F.col("__sum"), high, medium))
    return per.groupBy("spending_level").agg(F.count(F.lit(1)).alias("accounts"),
                                             round_whole(F.sum("__sum")).cast("decimal(27,0)").alias("total_spend")).orderBy("spending_level")


def account_activity_span(wh: Warehouse) -> DataFrame:
    """Each account's first and last purchase dates, distinct active days and row count.

    Most accounts buy once a day at most, so rows are dealt out by account and
    day before days are counted.  Accounts join last, one row each; a
    transaction counts once for every listing of its account.
    """
    days = wh.reachable_transactions().select("account_id", "txn_date") \
        .repartition(tasks_for(wh.spark, wh.raw_transactions.count()), "account_id", "txn_date") \
        .groupBy("account_id", "txn_date").agg(F.count(F.lit(1)).alias("__rows"))
    spans = days.groupBy("account_id").agg(
        F.min("txn_date").alias("first_txn_date"), F.max("txn_date").alias("last_txn_date"),
        F.count(F.lit(1)).alias("active_days"), F.sum("__rows").alias("__rows"))
    listed = wh.account_keys().groupBy("account_id").agg(F.count(F.lit(1)).alias("__listed"))
    return spans.join(listed, "account_id").select(
        "account_id", "first_txn_date", "last_txn_date", "active_days",
        (F.col("__rows") * F.col("__listed")).alias("txn_count")).orderBy("account_id")


def top_transactions(wh: Warehouse, n: int = 10) -> DataFrame:
    """The ``n`` largest fact transactions (amount descending, then txn_id), numbered 1..n."""
    f = wh.fact_rows().where(_amount().isNotNull())
    top = f.orderBy(_amount().desc(), F.col("txn_id").asc()).limit(n)
    pos = F.row_number().over(Window.orderBy(_amount().desc(), F.col("txn_id").asc()))
    return top.select(pos.alias("position"), "txn_id", "account_id", F.col("merchant").alias("merchant_name"),
                      "category", "txn_date", "amount")


def account_type_monthly_spend(wh: Warehouse) -> DataFrame:
    """Rounded spend and row count per (account type, month); NULL type is its own group."""
    p = wh.fact_partials([cal.month_start(F.col("txn_date")).alias("month")], "account_type")
    return (p.groupBy("account_type", "month").agg(round_whole(total()).alias("total_spend"), rows().alias("txn_count"))
            .orderBy("account_type", "month"))


def refund_summary(wh: Warehouse) -> DataFrame:
    """Per (account, month): purchases and refunds (negative amounts) side by side, unrounded."""
    a = _amount()
    per = wh.fact_rows().groupBy("account_id", cal.month_start(F.col("txn_date")).alias("month"))
    return per.agg(
        F.count_if(a > 0).alias("purchase_count"), F.sum(F.when(a > 0, a)).alias("purchase_total"),
        F.count_if(a < 0).alias("refund_count"), F.sum(F.when(a < 0, a)).alias("refund_total")) \
        .orderBy("account_id", "month")


def late_load_profile(wh: Warehouse, late_after_days: int = 3) -> DataFrame:
    """Per load month (UTC): rows, rows loaded more than ``late_after_days`` after purchase, and the worst delay.

    Reads every raw row with a purchase date; tells how late records arrive,
    which is what a stream's lateness allowance must cover.
    """
    t = wh.raw_transactions.where(F.col("txn_date").isNotNull())
    load_day = cal.utc_date(F.col("loaded_at"))
    delay = F.datediff(load_day, F.col("txn_date"))
    per = t.groupBy(cal.month_start(load_day).alias("load_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(delay > late_after_days).alias("late_rows"),
        F.max(delay).alias("max_days_late"))
    return per.select("load_month", "rows", "late_rows",
                      exact_ratio(F.col("late_rows"), F.col("rows"), 2, factor=100).cast("decimal(38,2)")
                      .alias("late_pct"), F.col("max_days_late").cast("int")).orderBy("load_month")


def conformed_category_spend(wh: Warehouse) -> DataFrame:
    """Rounded monthly spend per conformed category (case, width and spacing folded), with row counts.

    Differently written categories ('Groceries', ' groceries') are one group
    here.  The normal form is computed once per distinct category text and
    joined back, broadcast only when that list is small.
    """
    from ledgerframe.functions.text import normalized
    from ledgerframe.operators.joins import broadcast_if_small

    p = wh.fact_partials([cal.month_start(F.col("txn_date")).alias("month"), "category"])
    per = stored(p.groupBy("month", "category").agg(total().alias("__sum"), rows().alias("__rows")))
    forms = per.select("category").distinct().withColumn("category_form", normalized("category"))
    forms = broadcast_if_small(forms, wh.broadcast_bytes)
    return (per.join(forms, "category").groupBy("month", "category_form")
            .agg(round_whole(F.sum("__sum").cast("decimal(28,2)")).alias("total_spend"),
                 F.sum("__rows").cast("long").alias("txn_count")).orderBy("month", "category_form"))


def _conformed_merchant_months(wh: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Sums and rows per month and spelling with the catalogue merchant of the spelling (NULL when there is none)."""
    from ledgerframe.operators.joins import broadcast_if_small
    from ledgerframe.plans.audits import conform_merchants

    p = wh.fact_partials([cal.month_start(F.col("txn_date")).alias("month"), "merchant", "category"])
    per = stored(p.groupBy("month", "merchant", "category").agg(total().alias("__sum"), rows().alias("__rows")))
    mapping = conform_merchants(per, catalogue).select("merchant", "category", "catalogue_merchant", "catalogue_category")
    return per.join(broadcast_if_small(mapping, wh.broadcast_bytes), ["merchant", "category"])


def merchant_decline(wh: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Catalogue merchants and months whose unrounded spend is under half of the same month a year earlier.

    A month without sales counts as zero, so merchants that stopped selling
    are listed.  Each monthly total is placed in its own month and, as the
    earlier one, in the same month a year later; no self-join is needed.
    """
    spend, none = F.coalesce("__sum", F.lit(0)).cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)")
    places = F.inline(F.array(
        F.struct(F.col("month"), spend.alias("now"), none.alias("before")),
        F.struct(F.add_months("month", 12).alias("month"), none.alias("now"), spend.alias("before"))))
    known = _conformed_merchant_months(wh, catalogue).where(F.col("catalogue_merchant").isNotNull())
    totals = known.select(F.col("catalogue_category").alias("category"), F.col("catalogue_merchant").alias("merchant_name"), places) \
        .groupBy("category", "merchant_name", "month").agg(
            F.sum("now").cast("decimal(28,2)").alias("total_spend"), F.sum("before").cast("decimal(28,2)").alias("prev_year_spend"))
    return totals.where((F.col("month") <= F.lit(wh.end)) & (F.col("prev_year_spend") > 0)
                        & (F.col("total_spend") * 2 < F.col("prev_year_spend"))).orderBy("category", "merchant_name", "month")


def conformed_merchant_monthly_spend(wh: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Rounded monthly spend and row count per catalogue merchant, spellings mapped by ``conform_merchants``.

    Spellings that match no catalogue row keep NULL catalogue columns and form
    one group per month.  Totals are summed per (month, spelling) first, so the
    mapping (one row per distinct spelling) meets aggregated rows only.
    """
    joined = _conformed_merchant_months(wh, catalogue)
    return (joined.groupBy("month", "catalogue_merchant", "catalogue_category")
            .agg(round_whole(F.sum("__sum").cast("decimal(28,2)")).alias("total_spend"),
                 F.sum("__rows").cast("long").alias("txn_count"))
            .orderBy("month", "catalogue_merchant", "catalogue_category"))
