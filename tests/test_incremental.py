"""Incremental fact refresh: equals a full build after every run, survives a stop, renumbers merchants."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.plans.incremental import FactRefresh, refresh_in_runs
from ledgerframe.plans.warehouse import Warehouse
from ledgerframe.sources.tables import read_tables_dir


def test_runs_match_full_build(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    raw = read_tables_dir(spark, folder, "raw_transactions")
    accounts = read_tables_dir(spark, folder, "raw_accounts")
    stored = refresh_in_runs(spark, scratch, raw, accounts, runs=3)
    assert Counter(stored.collect()) == Counter(Warehouse(raw, accounts).fact().collect())


def test_new_pair_that_sorts_first_renumbers_and_stop_is_harmless(spark, scratch):
    accounts = spark.createDataFrame([(1, "a", "checking")], schemas.RAW_ACCOUNTS)

    def rows(items):
        return spark.createDataFrame(
            [(i, 1, "rent", m, Decimal("10.00"), dt.date(2024, 1, 1), dt.datetime(2024, 1, day), "f")
             for i, m, day in items], schemas.RAW_TRANSACTIONS)

    first = rows([(1, "Maple", 1), (2, "Zeta", 1)])
    later = rows([(3, "Aardvark", 5)])
    everything = first.unionByName(later)
    refresh = FactRefresh(spark, scratch, accounts)
    assert refresh.run(everything, through=dt.datetime(2024, 1, 2))
    before = {r.txn_id: r.merchant_id for r in refresh.stored_fact().collect()}
    assert before == {1: 1, 2: 2}
    # A run that dies before its commit: its folders exist but no commit names them.
    (everything.where(F.col("txn_id") == 3).select("txn_id", "account_id", F.lit(99).cast("long").alias("merchant_id"),
                                                   F.lit(20240101).alias("date_id"), "amount")
     .write.parquet(f"{scratch}/segments/crashed"))
    assert refresh.run(everything)
    after = {r.txn_id: r.merchant_id for r in refresh.stored_fact().collect()}
    assert after == {1: 2, 2: 3, 3: 1}
    assert not refresh.run(everything)  # nothing new: no run, nothing doubled
    assert refresh.stored_fact().count() == 3


def test_an_account_listed_late_brings_its_transactions_in(spark, scratch):
    rows = spark.createDataFrame([(i, i, "rent", "Maple", Decimal("10.00"), dt.date(2024, 1, 1), dt.datetime(2024, 1, i), "f") for i in (1, 2)],
                                 schemas.RAW_TRANSACTIONS)
    first = spark.createDataFrame([(1, "a", "checking")], schemas.RAW_ACCOUNTS)
    early = FactRefresh(spark, scratch, first)
    early.run(rows)
    assert [r.txn_id for r in early.stored_fact().collect()] == [1]
    listed = first.unionByName(spark.createDataFrame([(2, "b", "checking"), (2, "b", "credit")], schemas.RAW_ACCOUNTS))
    late = FactRefresh(spark, scratch, listed)
    assert Counter(late.stored_fact().collect()) == Counter(Warehouse(rows, listed).fact().collect())
    assert late.stored_fact().count() == 3
