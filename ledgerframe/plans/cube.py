"""The summary table behind a spending dashboard: every period, category and account type, and all of them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions import calendar as cal
from ledgerframe.plans.warehouse import Warehouse, rows, total
from ledgerframe.sources import published

TABLE = "dashboard_cube"


def dashboard_cube(wh: Warehouse) -> DataFrame:
    """Fact rows, distinct active accounts and unrounded spend at every level.

    A level is a month, quarter, year or all time, one category or all, and one
    account type or all; ``category`` and ``account_type`` are NULL for all, which
    the flags tell from a NULL type.  Transactions are summed per account, month,
    category and type first.  Of an account's sums at a level, the earliest one is
    marked, so counting marks is counting accounts; marks and sums are then added
    up per month, category and type, and only these few rows are repeated for
    the levels.
    """
    month = F.col("month")
    base = wh.fact_partials(["account_id", cal.month_start(F.col("txn_date")).alias("month"), "category"], "account_type")
    periods = {"month": month, "quarter": F.trunc(month, "quarter"), "year": F.trunc(month, "year"), "all": F.lit(None).cast("date")}
    groups = {"category_type": ["category", "account_type"], "category": ["category"], "type": ["account_type"], "none": []}

    # One shuffle by account serves all four windows.
    marked = base.repartition("account_id")
    for group, columns in groups.items():
        marked = marked.withColumn(f"before_{group}", F.lag("month").over(Window.partitionBy("account_id", *columns).orderBy("month")))
    marks, levels = [], []
    for period, start in periods.items():
        for group, columns in groups.items():
            before = F.col(f"before_{group}")
            earlier = F.lit(True) if period == "all" else F.trunc(before, period) == F.trunc(month, period)
            marks.append(F.count_if(before.isNull() | ~earlier).alias(f"{period}_{group}"))
            levels.append(F.struct(
                F.lit(period).alias("period_level"), start.alias("period_start"),
                *(column for name, flag in (("category", "all_categories"), ("account_type", "all_account_types")) for column in (
                    F.lit(name not in columns).alias(flag),
                    (F.col(name) if name in columns else F.lit(None).cast("string")).alias(f"level_{name}"))),
                F.col(f"{period}_{group}").alias("accounts")))
    sums = marked.groupBy("month", "category", "account_type").agg(F.sum("__sum").alias("__sum"), F.sum("__rows").alias("__rows"), *marks)
    keys = ["period_level", "period_start", "all_categories", "level_category", "all_account_types", "level_account_type"]
    cube = sums.select("__sum", "__rows", F.inline(F.array(*levels))).groupBy(*keys).agg(
        rows().alias("txn_count"), F.sum("accounts").alias("active_accounts"), total().alias("total_spend"))
    return cube.withColumnsRenamed({"level_category": "category", "level_account_type": "account_type"})


def build_dashboard_cube(wh: Warehouse, root: str) -> DataFrame:
    """Store the summary table under ``root`` in place of the earlier one, and return it as stored."""
    version = published.new_version()
    dashboard_cube(wh).write.parquet(published.version_path(root, version, TABLE))
    published.commit(wh.spark, root, version, [TABLE])
    return published.read_current(wh.spark, root, TABLE)
