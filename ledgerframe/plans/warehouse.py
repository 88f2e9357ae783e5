"""The star schema: date, merchant and account dimensions around a transaction fact.

Fact rows are raw transactions that reach every dimension: a non-null
merchant and category (the merchant dimension holds every such pair), a
purchase date inside the modelled span (the calendar), and an account id
listed in the raw accounts.  The account dimension is the raw accounts table
unchanged, so an account listed twice makes its transactions count twice, as
an inner join does.

Reports do not need surrogate keys: grouping by the (merchant, category) text
is the same as grouping by ``merchant_id``, and calendar attributes are column
expressions of the purchase date.  :meth:`Warehouse.fact_rows` therefore joins
only the accounts; the surrogate-key fact is built for storage and for the
reports that print ``merchant_id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.functions import calendar as cal
from ledgerframe.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small, measured_bytes
from ledgerframe.operators.numbering import with_row_number
from ledgerframe.session import run_folder, stored
from ledgerframe.sources import published
from ledgerframe.sources.tables import read_tables_dir, register_views

FACT_COLUMNS = ["txn_id", "account_id", "category", "merchant", "amount", "txn_date"]


def build_dim_date(spark: SparkSession, start: dt.date = schemas.SPAN_START, end: dt.date = schemas.SPAN_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive; empty when start > end."""
    days = max((end - start).days + 1, 0)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(
        cal.date_key(d).alias("date_id"),
        d.alias("full_date"),
        cal.weekday_monday0(d).alias("day_of_week"),
        cal.day_name(d).alias("day_name"),
        F.month(d).alias("month_number"),
        cal.month_name(d).alias("month_name"),
        cal.quarter_label(d).alias("quarter"),
        F.year(d).alias("year"),
        cal.is_weekend(d).alias("is_weekend"),
        cal.is_month_end(d).alias("is_month_end"),
    )


def build_dim_merchant(raw_transactions: DataFrame) -> DataFrame:
    """Distinct non-null (merchant, category) pairs, numbered from 1 in code-point order of merchant, then category.

    The distinct runs with map-side partial aggregation; the numbering is a
    distributed sort (no single-partition window), so the dimension may grow
    with every new spelling in the data.
    """
    pairs = (raw_transactions.where(F.col("merchant").isNotNull() & F.col("category").isNotNull())
             .select(F.col("merchant").alias("merchant_name"), "category").distinct())
    numbered = with_row_number(pairs, [F.col("merchant_name").asc(), F.col("category").asc()], "merchant_id")
    return numbered.select(F.col("merchant_id").cast("long"), "merchant_name", "category")


def build_dim_account(raw_accounts: DataFrame) -> DataFrame:
    """The account dimension: every raw account row, repeats and conflicts kept, values unchanged."""
    return raw_accounts.select("account_id", "account_name", "account_type")


def _partials() -> list[Column]:
    a = F.col("amount")
    return [F.sum(a).alias("__sum"), F.count(F.lit(1)).alias("__rows"), F.count(a).alias("__amounts"),
            F.max(a).alias("__max")]


def total() -> Column:
    """Sum of amounts combined from :meth:`Warehouse.fact_partials` (NULL when every amount is NULL)."""
    return F.sum("__sum").cast("decimal(28,2)")


def rows() -> Column:
    """Fact rows combined from partials."""
    return F.sum("__rows").cast("long")


def amounts() -> Column:
    """Non-null amounts combined from partials."""
    return F.sum("__amounts").cast("long")


def largest() -> Column:
    """Largest amount combined from partials."""
    return F.max("__max")


def _merged() -> list[Column]:
    """Partials of larger groups from those of smaller ones."""
    return [F.sum("__sum").alias("__sum"), F.sum("__rows").alias("__rows"), F.sum("__amounts").alias("__amounts"),
            F.max("__max").alias("__max")]


def in_span(d: Column, start: dt.date, end: dt.date) -> Column:
    return d.between(F.lit(start), F.lit(end))


@dataclass
class Warehouse:
    """The raw inputs plus lazily built dimensions and fact.

    ``broadcast_bytes`` bounds the dimensions that are broadcast; larger ones
    are joined with a shuffle, where adaptive execution splits the hot account.
    """

    raw_transactions: DataFrame
    raw_accounts: DataFrame
    start: dt.date = schemas.SPAN_START
    end: dt.date = schemas.SPAN_END
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
    tables_dir: str | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str, **kwargs) -> Warehouse:
        """Open the raw tables stored as ``<tables_dir>/<name>.parquet``."""
        return cls(read_tables_dir(spark, tables_dir, "raw_transactions"),
                   read_tables_dir(spark, tables_dir, "raw_accounts"), tables_dir=tables_dir, **kwargs)

    def merchant_catalogue(self) -> DataFrame:
        """The merchant catalogue beside the raw tables."""
        return read_tables_dir(self.spark, self.tables_dir, "merchant_catalogue")

    @property
    def spark(self) -> SparkSession:
        return self.raw_transactions.sparkSession

    # dimensions -----------------------------------------------------------
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.spark, self.start, self.end)

    def dim_merchant(self) -> DataFrame:
        """The merchant dimension, written once for this warehouse's jobs.

        It is a checkpoint and not a cached plan: Spark finds cached plans by
        the paths they read, so a later warehouse over the same folder would get
        merchants from before new files landed and its fact would lose rows.
        """
        if "dim_merchant" not in self._cache:
            self._cache["dim_merchant"] = stored(build_dim_merchant(self.raw_transactions))
        return self._cache["dim_merchant"]

    def dim_account(self) -> DataFrame:
        return build_dim_account(self.raw_accounts)

    # fact -----------------------------------------------------------------
    def reachable_transactions(self) -> DataFrame:
        """Raw rows with a merchant pair, a purchase date in the span and an account id (pushed to the scan)."""
        t = self.raw_transactions
        return t.where(F.col("merchant").isNotNull() & F.col("category").isNotNull()
                       & in_span(F.col("txn_date"), self.start, self.end) & F.col("account_id").isNotNull())

    def accounts_are_small(self) -> bool:
        """Whether the accounts fit the broadcast bound (measured once, remembered)."""
        if "accounts_small" not in self._cache:
            keys = self.raw_accounts.where(F.col("account_id").isNotNull()).select("account_id", "account_type")
            self._cache["accounts_small"] = measured_bytes(keys) <= self.broadcast_bytes
        return self._cache["accounts_small"]

    def account_keys(self, *columns: str) -> DataFrame:
        """Account rows to join facts to: one per raw account row, so repeats multiply as in the model."""
        accounts = self.raw_accounts.where(F.col("account_id").isNotNull()).select("account_id", *columns)
        return F.broadcast(accounts) if self.accounts_are_small() else accounts

    def fact_partials(self, by: Sequence[Column | str], *account_columns: str, where: Column | None = None,
                      shared: bool = True) -> DataFrame:
        """Partial aggregates of fact rows per ``by`` (named columns, or ``month`` of purchase) and ``account_columns``.

        Columns ``__sum`` (sum of amounts), ``__rows``, ``__amounts`` (non-null
        amounts) and ``__max``; callers group again by the same keys and combine
        them (:func:`total`, :func:`rows`, :func:`amounts`, :func:`largest`).

        With broadcastable accounts, rows are joined map-side and aggregated
        once.  Otherwise raw rows are first aggregated per (account, keys) and
        only those partials meet the accounts in a shuffle join: a hot account
        arrives as a few rows, and joining partials to repeated account rows
        multiplies them exactly as joining the rows would.

        After :meth:`share_sums` the stored sums are read instead of the rows.
        Keys made from other columns than the purchase date, merchant and
        category need ``shared=False``; account ids are given by name.
        """
        cols = [F.col(b) if isinstance(b, str) else b for b in by]
        sums = self._sums_for(by, account_columns, where) if shared else None
        if sums is not None:
            return (sums if where is None else sums.where(where)).groupBy(*cols, *account_columns).agg(*_merged())
        t = self.reachable_transactions().withColumn("month", cal.month_start(F.col("txn_date")))
        if where is not None:
            t = t.where(where)
        if self.accounts_are_small():
            return t.join(self.account_keys(*account_columns), "account_id").groupBy(*cols, *account_columns) \
                .agg(*_partials())
        keyed = t.groupBy(F.col("account_id").alias("__acct"), *cols).agg(*_partials())
        accounts = self.account_keys(*account_columns).withColumnRenamed("account_id", "__acct")
        return keyed.join(accounts, "__acct").drop("__acct")

    def share_sums(self) -> None:
        """Store the fact's sums once, for many reports over this warehouse.

        One table has a row per day, merchant, category and account type, which
        stays small however many transactions there are; the other has one per
        account, month and category.
        """
        folder = run_folder(self.spark, "fact-sums")
        found = {}
        for name, by, account_columns in [("days", ["txn_date", "month", "merchant", "category"], ["account_type"]),
                                          ("accounts", ["account_id", "month", "category"], [])]:
            self.fact_partials(by, *account_columns).groupBy(*by, *account_columns).agg(*_merged()).write.parquet(f"{folder}/{name}")
            found[name] = self.spark.read.parquet(f"{folder}/{name}")
        self._cache["sums"] = found

    def _sums_for(self, by: Sequence[Column | str], account_columns: Sequence[str], where: Column | None) -> DataFrame | None:
        """The stored sums that hold all these keys, if any."""
        found, names = self._cache.get("sums"), [b for b in by if isinstance(b, str)]
        if found is None:
            return None
        if "account_id" not in names:
            return found["days"] if set(account_columns) <= {"account_type"} else None
        monthly = len(names) == len(by) and set(names) <= {"account_id", "month", "category"}
        return found["accounts"] if monthly and not account_columns and where is None else None

    def fact_rows(self, *account_columns: str) -> DataFrame:
        """Fact rows with natural keys: txn_id, account_id, category, merchant, amount, txn_date (+ account columns)."""
        t = self.reachable_transactions().select(*FACT_COLUMNS)
        return t.join(self.account_keys(*account_columns), "account_id").select(*FACT_COLUMNS, *account_columns)

    def fact(self) -> DataFrame:
        """``fct_transactions``: txn_id, account_id, merchant_id, date_id, amount."""
        joined = self.fact_rows().join(self.merchant_ids(), ["merchant", "category"])
        return joined.select("txn_id", "account_id", "merchant_id",
                             cal.date_key(F.col("txn_date")).alias("date_id"), "amount")

    def merchant_ids(self) -> DataFrame:
        """merchant, category -> merchant_id, ready to join on the natural key (broadcast when small)."""
        if "merchant_ids" not in self._cache:
            ids = self.dim_merchant().select(F.col("merchant_name").alias("merchant"), "category", "merchant_id")
            self._cache["merchant_ids"] = broadcast_if_small(ids, self.broadcast_bytes)
        return self._cache["merchant_ids"]

    def tables(self) -> dict[str, DataFrame]:
        """All six warehouse tables by name."""
        return {
            "raw_transactions": self.raw_transactions,
            "raw_accounts": self.raw_accounts,
            "dim_date": self.dim_date(),
            "dim_merchant": self.dim_merchant(),
            "dim_account": self.dim_account(),
            "fct_transactions": self.fact(),
        }

    def register(self) -> list[str]:
        """Register the six tables as temporary views under their names."""
        return register_views(self.tables())


def build_fact(raw_transactions: DataFrame, raw_accounts: DataFrame, start: dt.date = schemas.SPAN_START,
               end: dt.date = schemas.SPAN_END) -> DataFrame:
    """``fct_transactions`` built from the raw tables: surrogate keys for account, merchant and date."""
    return Warehouse(raw_transactions, raw_accounts, start, end).fact()


WAREHOUSE_TABLES = ["raw_transactions", "raw_accounts", "dim_date", "dim_merchant", "dim_account", "fct_transactions"]


def build_warehouse(wh: Warehouse, root: str) -> DataFrame:
    """Build and store all six tables as a new committed version under ``root``; report row counts.

    Dimensions are built before the fact that depends on them.  Each table is
    written as Parquet; the version becomes visible only when every table is
    written and the stored fact has every row that the raw tables make, and the
    stored tables are then registered under their names.  Row counts come from
    the stored files.
    """
    from ledgerframe.plans.quality import check_stored_fact

    spark = wh.spark
    version = published.new_version()
    tables = wh.tables()
    for name in ["dim_date", "dim_merchant", "dim_account", "raw_accounts", "raw_transactions", "fct_transactions"]:
        tables[name].write.parquet(published.version_path(root, version, name))
    written = {name: spark.read.schema(schemas.TABLES[name]).parquet(published.version_path(root, version, name))
               for name in WAREHOUSE_TABLES}
    check_stored_fact(wh, written["fct_transactions"])
    published.commit(spark, root, version, WAREHOUSE_TABLES)
    register_views(written)
    counts = None
    for name in WAREHOUSE_TABLES:
        one = written[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def open_stored_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the latest committed build under ``root``."""
    return {name: published.read_current(spark, root, name, schema=schemas.TABLES[name]) for name in WAREHOUSE_TABLES}
