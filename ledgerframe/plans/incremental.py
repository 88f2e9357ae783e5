"""Keeping a stored fact current as raw transactions keep loading.

State lives under one root folder:

* ``segments/<version>``: Parquet pieces of what the fact is made from, one per
  run: rows with a merchant pair, an account id and a date in the span, keyed by
  the exact (merchant, category) text instead of the merchant id;
* ``dims/<version>``: the merchant dimension as of that run;
* ``_runs``: the commit log, one row per finished run with the load
  watermark (latest ``loaded_at`` taken in), the segments that make up the
  fact, and the dimension in force.

A run reads the newest commit, takes the raw rows loaded after its watermark,
renumbers the merchant pairs seen so far, writes the new dimension and a
segment for the new rows, and commits.  The stored fact is the segments joined
to the dimension in force, so when a new pair sorts before existing ones the
renumbered ids reach every stored row by rewriting the dimension alone.  It is
joined to the current accounts too, so an account that is listed after its first
transactions brings them in.  A run
that stops before its commit leaves only folders no commit names, so the next
run starts again from the last watermark: nothing is lost and nothing counted
twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe import schemas
from ledgerframe.functions import calendar as cal
from ledgerframe.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from ledgerframe.operators.numbering import with_row_number
from ledgerframe.plans.warehouse import Warehouse
from ledgerframe.session import stored
from ledgerframe.sources import published

# A stored segment: the fact's columns with the merchant pair in place of its id.
_SEGMENT = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("amount", schemas.MONEY),
])

_RUNS = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("watermark", T.TimestampType()),
    T.StructField("segments", T.ArrayType(T.StringType())),
    T.StructField("dim", T.StringType()),
    T.StructField("rows_added", T.LongType()),
    T.StructField("latest", T.StringType()),
    T.StructField("latest_raw_rows", T.LongType()),
])


class FactRefresh:
    """Incremental maintenance of ``fct_transactions`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, raw_accounts: DataFrame,
                 start: dt.date = schemas.SPAN_START, end: dt.date = schemas.SPAN_END,
                 broadcast_bytes: int = DEFAULT_BROADCAST_BYTES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_accounts = raw_accounts
        self.start, self.end = start, end
        self.broadcast_bytes = broadcast_bytes

    # commit log ----------------------------------------------------------
    def last_run(self):
        """The newest committed run, or None."""
        try:
            runs = self.spark.read.schema(_RUNS).parquet(f"{self.root}/_runs")
        except Exception as exc:  # no run has committed yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return runs.orderBy(F.col("version").desc()).limit(1).first()

    def stored_fact(self) -> DataFrame:
        """The fact as of the newest committed run: that run's merchant ids, and the accounts as they are now."""
        run = self.last_run()
        if run is None or not run["segments"]:
            return self.spark.createDataFrame([], schemas.FCT_TRANSACTIONS)
        segments = self.spark.read.schema(_SEGMENT).parquet(*run["segments"])
        dim = self.spark.read.schema(schemas.DIM_MERCHANT).parquet(run["dim"]) \
            .select(F.col("merchant_name").alias("merchant"), "category", "merchant_id")
        accounts = self.raw_accounts.where(F.col("account_id").isNotNull()).select("account_id")
        joined = segments.join(broadcast_if_small(dim, self.broadcast_bytes), ["merchant", "category"]) \
            .join(broadcast_if_small(accounts, self.broadcast_bytes), "account_id")
        return joined.select(*schemas.columns("fct_transactions"))

    # one run -------------------------------------------------------------
    def run(self, raw_transactions: DataFrame, through: dt.datetime | None = None) -> bool:
        """Take in raw rows loaded since the last watermark (up to ``through``); True if a run committed.

        Rows with the watermark's own load time may still be landing, so they
        are a segment of their own, which the next run reads again and replaces.
        Other segments are never rewritten.
        """
        last = self.last_run()
        new = raw_transactions
        if last is not None and last["watermark"] is not None:
            new = new.where(F.col("loaded_at") >= F.lit(last["watermark"]))
        if through is not None:
            new = new.where(F.col("loaded_at") <= F.lit(through))
        new = stored(new)
        top = new.agg(F.max("loaded_at").alias("wm")).first()
        if top["wm"] is None:
            return False
        watermark = top["wm"]
        latest_rows = new.where(F.col("loaded_at") == F.lit(watermark)).count()
        if last is not None and (watermark, latest_rows) == (last["watermark"], last["latest_raw_rows"]):
            return False
        version = published.new_version()

        old_dim = (self.spark.read.schema(schemas.DIM_MERCHANT).parquet(last["dim"])
                   if last is not None and last["dim"] else None)
        seen = new.where(F.col("merchant").isNotNull() & F.col("category").isNotNull()) \
            .select(F.col("merchant").alias("merchant_name"), "category")
        if old_dim is not None:
            seen = seen.unionByName(old_dim.select("merchant_name", "category"))
        dim = with_row_number(seen.distinct(), [F.col("merchant_name").asc(), F.col("category").asc()], "merchant_id") \
            .select(F.col("merchant_id").cast("long"), "merchant_name", "category")
        dim_path = f"{self.root}/dims/{version}"
        dim.write.parquet(dim_path)

        segments = [s for s in last["segments"] if s != last["latest"]] if last is not None else []
        added = 0
        is_latest = F.col("loaded_at") == F.lit(watermark)
        for name, part in (("", new.where(~is_latest)), ("-latest", new.where(is_latest))):
            wh = Warehouse(part, self.raw_accounts, self.start, self.end, self.broadcast_bytes)
            fresh = wh.reachable_transactions().select("txn_id", "account_id", "merchant", "category",
                                          cal.date_key(F.col("txn_date")).alias("date_id"), "amount")
            segments.append(f"{self.root}/segments/{version}{name}")
            fresh.write.parquet(segments[-1])
            added += self.spark.read.schema(_SEGMENT).parquet(segments[-1]).count()
        row = [(version, watermark, segments, dim_path, added, segments[-1], latest_rows)]
        self.spark.createDataFrame(row, _RUNS).coalesce(1).write.mode("append").parquet(f"{self.root}/_runs")
        return True


def load_cutoffs(raw_transactions: DataFrame, runs: int) -> list[dt.datetime]:
    """``runs - 1`` load-time cut points that split the rows into runs of similar size (approximate quantiles)."""
    if runs <= 1:
        return []
    probs = [i / runs for i in range(1, runs)]
    secs = raw_transactions.select(F.unix_micros("loaded_at").cast("double").alias("t")) \
        .approxQuantile("t", probs, 0.001)
    # Local wall-clock datetimes, the form PySpark uses for timestamps in both directions.
    return sorted({dt.datetime.fromtimestamp(s / 1e6) for s in secs})


def refresh_in_runs(spark: SparkSession, root: str, raw_transactions: DataFrame, raw_accounts: DataFrame,
                    runs: int = 4) -> DataFrame:
    """Replay the raw table as ``runs`` successive loads, then one final run over everything; the stored fact."""
    refresh = FactRefresh(spark, root, raw_accounts)
    for cut in load_cutoffs(raw_transactions, runs):
        refresh.run(raw_transactions, through=cut)
    refresh.run(raw_transactions)
    return refresh.stored_fact()
