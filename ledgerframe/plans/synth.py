"""Reproducible stand-in source data, drawn on the executors.

Every value is a function of the row id, the seed and a per-column salt
(``xxhash64``), so the same parameters give the same rows however the job is
partitioned or retried.  Draws are uniform: an account in 1..n_accounts, a
category among the catalogue's categories, a merchant within that category,
an amount in whole cents from 5.00 to 2000.00, and a purchase date between
``start`` and ``end`` inclusive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.operators.joins import broadcast_if_small
from ledgerframe.plans.warehouse import build_dim_account, build_dim_date, build_dim_merchant
from ledgerframe.sources import published
from ledgerframe.sources.tables import read_csv, write_csv

# Defaults of the original generator script.
N_TRANSACTIONS = 500_000
N_ACCOUNTS = 100
START = dt.date(2024, 1, 1)
END = dt.date(2024, 12, 31)
# Account types drawn uniformly.
ACCOUNT_TYPES = ["checking", "savings", "credit"]
# Smallest and largest amount, in cents.
MIN_CENTS, MAX_CENTS = 500, 200_000


def _draw(seed: int, salt: int, k: Column | int) -> Column:
    """Uniform integer in 0..k-1 from the row id."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt)), F.lit(k) if isinstance(k, int) else k)


def synth_transactions(spark: SparkSession, catalogue: DataFrame, n: int = N_TRANSACTIONS,
                       n_accounts: int = N_ACCOUNTS, start: dt.date = START, end: dt.date = END,
                       seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` transactions with txn_id 1..n, drawn from the merchant catalogue.

    ``partitions`` only spreads the work; it never changes a value.
    """
    per_category = (catalogue.groupBy("category")
                    .agg(F.sort_array(F.collect_set("merchant_name")).alias("merchants")))
    per_category = per_category.withColumn(
        "category_index", (F.row_number().over(Window.orderBy("category")) - 1).cast("long"))
    per_category = broadcast_if_small(per_category)
    n_categories = per_category.count()
    days = (end - start).days + 1
    base = spark.range(1, n + 1, numPartitions=partitions).select(
        F.col("id"),
        (F.lit(1) + _draw(seed, 1, n_accounts)).alias("account_id"),
        _draw(seed, 2, n_categories).alias("category_index"),
        _draw(seed, 3, 1 << 30).alias("merchant_draw"),
        ((F.lit(MIN_CENTS) + _draw(seed, 4, MAX_CENTS - MIN_CENTS + 1)).cast("decimal(18,0)") / 100)
        .cast(schemas.MONEY).alias("amount"),
        F.date_add(F.lit(start), _draw(seed, 5, days).cast("int")).alias("txn_date"),
    )
    drawn = base.join(per_category, "category_index")
    merchant = F.element_at("merchants", (F.pmod(F.col("merchant_draw"), F.size("merchants")) + 1).cast("int"))
    return drawn.select(F.col("id").alias("txn_id"), "account_id", "category", merchant.alias("merchant"),
                        "amount", "txn_date")


def synth_accounts(spark: SparkSession, n: int = N_ACCOUNTS, seed: int = 0) -> DataFrame:
    """``n`` accounts with ids 1..n, named 'Account {id}', with a uniformly drawn type."""
    types = F.array(*[F.lit(t) for t in ACCOUNT_TYPES])
    return spark.range(1, n + 1).select(
        F.col("id").alias("account_id"),
        F.concat(F.lit("Account "), F.col("id").cast("string")).alias("account_name"),
        F.element_at(types, (_draw(seed, 6, len(ACCOUNT_TYPES)) + 1).cast("int")).alias("account_type"))


SOURCE_TABLES = ["transactions", "accounts", "dim_date", "dim_merchant", "dim_account"]
_SCHEMA_OF = {"transactions": schemas.TRANSACTION_FILE, "accounts": schemas.RAW_ACCOUNTS,
              "dim_date": schemas.DIM_DATE, "dim_merchant": schemas.DIM_MERCHANT, "dim_account": schemas.DIM_ACCOUNT}


def generate_source_data(spark: SparkSession, catalogue: DataFrame, root: str, n: int = N_TRANSACTIONS,
                         n_accounts: int = N_ACCOUNTS, start: dt.date = START, end: dt.date = END,
                         seed: int = 0) -> DataFrame:
    """Draw transactions and accounts, build the calendar, merchant and account dimensions, write five CSVs.

    The CSVs form one new committed version under ``root`` (replacing the
    previous output for readers); row counts are read back from the files.
    """
    txns = synth_transactions(spark, catalogue, n, n_accounts, start, end, seed)
    accounts = synth_accounts(spark, n_accounts, seed)
    outputs = {
        "transactions": txns,
        "accounts": accounts,
        "dim_date": build_dim_date(spark, start, end),
        "dim_merchant": build_dim_merchant(txns),
        "dim_account": build_dim_account(accounts).orderBy("account_id"),
    }
    version = published.new_version()
    for name, df in outputs.items():
        write_csv(df, published.version_path(root, version, name), _SCHEMA_OF[name].fieldNames())
    published.commit(spark, root, version, SOURCE_TABLES)
    return _csv_counts(spark, root, version, SOURCE_TABLES, _SCHEMA_OF)


def _csv_counts(spark, root, version, names, schema_of) -> DataFrame:
    out = None
    for name in names:
        df = read_csv(spark, published.version_path(root, version, name), schema_of[name])
        one = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def read_generated(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the latest generated version, read back with its declared schema."""
    version = published.latest_version(spark, root)
    return read_csv(spark, published.version_path(root, version, name), _SCHEMA_OF[name])


