"""From landed export files to the stored warehouse in one restartable run.

Files are taken in as numbered loads.  A load is visible once it is complete,
and a log names every file with the number of its lines: later runs skip files
that have not grown and compare lines only with those of the files that have.
A run that stops before its load is complete leaves nothing behind that counts;
one that stops later finds the load in place and builds the warehouse from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe import schemas
from ledgerframe.functions import calendar as cal
from ledgerframe.operators.joins import broadcast_if_small
from ledgerframe.plans.warehouse import Warehouse, build_warehouse, rows, total
from ledgerframe.session import stored
from ledgerframe.sources import landed, published
from ledgerframe.streaming.sinks import CommittedBatches

_FILES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("lines", T.LongType())])
_LINE = ["file_name", "line_no"]


def _loads(root: str) -> CommittedBatches:
    return CommittedBatches(f"{root.rstrip('/')}/loads")


def loaded_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines taken in so far, as raw transactions with the ``line_no`` they came from."""
    return _loads(root).read(spark, "transactions", landed.LOADED).drop("batch_id")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invalid lines met so far, with their place, text and reason."""
    return _loads(root).read(spark, "quarantine", schemas.QUARANTINE).drop("batch_id")


def load_new_lines(lines: DataFrame, root: str) -> None:
    """Take in the lines of landed files that no earlier load under ``root`` has."""
    spark, loads = lines.sparkSession, _loads(root)
    log = loads.read(spark, "files", _FILES).groupBy("file_name").agg(F.max("lines").alias("lines"))
    grown = stored(lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")).join(log, ["file_name", "lines"], "left_anti"))
    if grown.isEmpty():
        return
    names = broadcast_if_small(grown.select("file_name"))
    known = loaded_transactions(spark, root).select(F.col("source_file").alias("file_name"), "line_no").unionByName(
        quarantined_lines(spark, root).select(*_LINE)).join(names, "file_name", "left_semi")
    parsed = stored(landed.parse_lines(lines.join(names, "file_name", "left_semi")).join(known, _LINE, "left_anti"))
    transactions = landed.valid_rows(parsed).withColumn("loaded_at", F.current_timestamp()).withColumnRenamed("file_name", "source_file")
    loads.write(loads.next_batch_id(spark), {
        "transactions": transactions.select(*landed.LOADED.fieldNames()), "quarantine": landed.quarantined(parsed), "files": grown})


def refresh_from_files(wh: Warehouse, lines: DataFrame, root: str) -> DataFrame:
    """Load new lines, build and store the warehouse over old and new transactions, and report monthly spend from it.

    ``wh`` holds the transactions that were there before and the accounts; all
    output goes under ``root``.  One row per month and category: fact rows, those
    of them that came from files, and the unrounded spend.
    """
    load_new_lines(lines, root)
    both = wh.raw_transactions.withColumn("line_no", F.lit(None).cast("int")).unionByName(loaded_transactions(wh.spark, root))
    build_warehouse(Warehouse(both, wh.raw_accounts, wh.start, wh.end, wh.broadcast_bytes), root)

    transactions = published.read_current(wh.spark, root, "raw_transactions", schema=landed.LOADED)
    accounts = published.read_current(wh.spark, root, "raw_accounts", schema=schemas.RAW_ACCOUNTS)
    built = Warehouse(transactions, accounts, wh.start, wh.end, wh.broadcast_bytes)
    keys = [cal.month_start(F.col("txn_date")).alias("month"), "category", F.col("line_no").isNotNull().alias("from_file")]
    loaded = F.coalesce(F.sum(F.when(F.col("from_file"), F.col("__rows"))), F.lit(0))
    return built.fact_partials(keys).groupBy("month", "category").agg(
        rows().alias("txn_count"), loaded.cast("long").alias("loaded_count"), total().alias("total_spend"))
