"""Taking wrongly delivered export files back out of a stored warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.functions import calendar as cal
from ledgerframe.plans.warehouse import Warehouse, build_warehouse
from ledgerframe.sources import published


def withdraw_deliveries(spark: SparkSession, root: str, folder: str, start: dt.date = schemas.SPAN_START, end: dt.date = schemas.SPAN_END) -> DataFrame:
    """Remove the transactions of every file in ``folder`` from the warehouse stored under ``root``.

    The tables without them become a new version, which readers see only when
    it is complete: a run that stops before leaves the warehouse as it was, and
    can be repeated.  Without such transactions nothing is written.  Returns, for
    every month and category that loses fact rows, the count and unrounded spend
    of those and of the rows that remain.

    A load from files that still lists the folder would bring it back, so take
    the files out of the landing area too.
    """
    transactions = published.read_current(spark, root, "raw_transactions")
    accounts = published.read_current(spark, root, "raw_accounts", schema=schemas.RAW_ACCOUNTS)
    withdrawn = F.coalesce(F.startswith(F.col("source_file"), F.lit(f"{folder}/")), F.lit(False))
    if not transactions.where(withdrawn).isEmpty():
        build_warehouse(Warehouse(transactions.where(~withdrawn), accounts, start, end), root)

    def rows(chosen: Column) -> Column:
        return F.coalesce(F.sum(F.when(chosen, F.col("__rows"))), F.lit(0)).cast("long")

    def spend(chosen: Column) -> Column:
        return F.coalesce(F.sum(F.when(chosen, F.col("__sum"))), F.lit(0)).cast("decimal(28,2)")

    # The version read above stays in place, so the report still sees the withdrawn rows.
    before = Warehouse(transactions.withColumn("withdrawn", withdrawn), accounts, start, end)
    gone = F.col("withdrawn")
    return before.fact_partials([cal.month_start(F.col("txn_date")).alias("month"), "category", "withdrawn"]).groupBy("month", "category").agg(
        rows(gone).alias("removed_count"), spend(gone).alias("removed_spend"),
        rows(~gone).alias("remaining_count"), spend(~gone).alias("remaining_spend")).where(F.col("removed_count") > 0)
