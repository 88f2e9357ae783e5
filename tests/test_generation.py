"""The generator: exact invariants, partition independence and uniform draws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import synth
from ledgerframe.sources.tables import read_tables_dir


@pytest.fixture(scope="module")
def catalogue(spark, data_dir):
    return read_tables_dir(spark, f"{data_dir}/sf0.001", "merchant_catalogue")


def test_invariants(spark, catalogue):
    n = 50_000
    t = synth.synth_transactions(spark, catalogue, n=n, n_accounts=100, seed=5)
    stats = t.agg(F.count("*").alias("rows"), F.count_distinct("txn_id").alias("ids"), F.min("txn_id").alias("lo"),
                  F.max("txn_id").alias("hi"), F.min("amount").alias("amin"), F.max("amount").alias("amax"),
                  F.min("txn_date").alias("dmin"), F.max("txn_date").alias("dmax"),
                  F.min("account_id").alias("acmin"), F.max("account_id").alias("acmax")).first()
    assert (stats.rows, stats.ids, stats.lo, stats.hi) == (n, n, 1, n)
    assert float(stats.amin) >= 5 and float(stats.amax) <= 2000
    assert str(stats.dmin) >= "2024-01-01" and str(stats.dmax) <= "2024-12-31"
    assert stats.acmin >= 1 and stats.acmax <= 100
    assert t.where(F.greatest(*[F.col(c).isNull() for c in t.columns])).count() == 0
    pairs = catalogue.select(F.col("merchant_name").alias("merchant"), "category")
    assert t.join(pairs, ["merchant", "category"], "left_anti").count() == 0


def test_same_rows_whatever_the_partitioning(spark, catalogue):
    a = synth.synth_transactions(spark, catalogue, n=5000, seed=9, partitions=1).orderBy("txn_id").collect()
    b = synth.synth_transactions(spark, catalogue, n=5000, seed=9, partitions=7).orderBy("txn_id").collect()
    assert a == b
    c = synth.synth_transactions(spark, catalogue, n=5000, seed=10, partitions=7).orderBy("txn_id").collect()
    assert a != c


def test_counts_within_five_sigma(spark, catalogue):
    n = 100_000
    t = synth.synth_transactions(spark, catalogue, n=n, n_accounts=100, seed=3)
    cats = {r.category: r.k for r in catalogue.groupBy("category").agg(F.count("*").alias("k")).collect()}

    def within(count, p):
        return abs(count - n * p) <= 5 * math.sqrt(n * p * (1 - p))

    for r in t.groupBy("category").count().collect():
        assert within(r["count"], 1 / len(cats))
    for r in t.groupBy("category", "merchant").count().collect():
        assert within(r["count"], 1 / len(cats) / cats[r.category])
    for r in t.groupBy("account_id").count().collect():
        assert within(r["count"], 1 / 100)
    days = {m: n_days for m, n_days in zip(range(1, 13), [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31])}
    for r in t.groupBy(F.month("txn_date").alias("m")).count().collect():
        assert within(r["count"], days[r.m] / 366)


def test_generate_source_data_end_to_end(spark, catalogue, scratch):
    counts = {r.table_name: r.row_count for r in
              synth.generate_source_data(spark, catalogue, scratch, n=20_000, n_accounts=100, seed=1).collect()}
    assert counts == {"transactions": 20_000, "accounts": 100, "dim_date": 366, "dim_merchant": 23,
                      "dim_account": 100}
    accounts = synth.read_generated(spark, scratch, "accounts")
    assert accounts.where(F.col("account_name") != F.concat(F.lit("Account "), F.col("account_id"))).count() == 0
