"""Rows that arrive late or beside others, ties, very large amounts and line breaks all reach the results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerframe import jobs, schemas
from ledgerframe.functions.money import exact_mean
from ledgerframe.plans.approx import approx_top_percentile_accounts
from ledgerframe.plans.incremental import FactRefresh
from ledgerframe.plans.warehouse import Warehouse
from ledgerframe.sources.landed import append_to_raw, parse_lines, valid_rows, LOADED
from ledgerframe.sources.tables import load_csv, write_csv


def transactions(spark, rows):
    """Made-up transactions from (id, account, merchant, amount, day of January it was loaded)."""
    return spark.createDataFrame(
        [(i, account, "rent", merchant, Decimal(amount), dt.date(2024, 1, 1), dt.datetime(2024, 1, day), "f")
         for i, account, merchant, amount, day in rows], schemas.RAW_TRANSACTIONS)


def test_merchants_of_new_files_reach_the_fact(spark, scratch):
    spark.createDataFrame([(1, "a", "checking")], schemas.RAW_ACCOUNTS).write.parquet(f"{scratch}/raw_accounts.parquet")
    raw = f"{scratch}/raw_transactions.parquet"
    transactions(spark, [(1, 1, "Maple", "10.00", 1)]).write.parquet(raw)
    assert [r.merchant_id for r in jobs.build_fact(spark, scratch).collect()] == [1]
    transactions(spark, [(2, 1, "Aspen", "10.00", 2)]).write.mode("append").parquet(raw)
    assert {r.txn_id: r.merchant_id for r in jobs.build_fact(spark, scratch).collect()} == {1: 2, 2: 1}


def test_rows_with_the_last_load_time_are_taken_in_once(spark, scratch):
    refresh = FactRefresh(spark, scratch, spark.createDataFrame([(1, "a", "checking")], schemas.RAW_ACCOUNTS))
    rows = [(1, 1, "Maple", "10.00", 1), (2, 1, "Maple", "10.00", 3)]
    assert refresh.run(transactions(spark, rows))
    rows.append((3, 1, "Aspen", "10.00", 3))
    assert refresh.run(transactions(spark, rows))
    assert not refresh.run(transactions(spark, rows))
    assert sorted(r.txn_id for r in refresh.stored_fact().collect()) == [1, 2, 3]


def test_accounts_tied_on_one_total_spread_over_the_buckets(spark):
    raw = transactions(spark, [(i, i, "Maple", "5.00", 1) for i in range(1000)])
    accounts = spark.createDataFrame([(i, None, None) for i in range(1000)], schemas.RAW_ACCOUNTS)
    found = {r.account_id: r.percentile for r in approx_top_percentile_accounts(Warehouse(raw, accounts)).collect()}
    assert found == {i: i // 10 + 1 for i in range(200)}


def test_means_of_very_large_amounts(spark):
    total = spark.createDataFrame([(Decimal("9999999999999999.99"), 1), (Decimal("-9999999999999999.99"), 3)],
                                  "total decimal(38,2), n long")
    means = [r[0] for r in total.select(exact_mean("total", "n", 6)).collect()]
    assert means == [Decimal("9999999999999999.990000"), Decimal("-3333333333333333.330000")]


def test_only_one_trailing_carriage_return_is_dropped(spark):
    lines = ["header", "1,2,rent,Maple,5.00,2024-01-01\r", "2,2,rent,Maple,5.00,2024-01-01\r\r", "3\r,2,rent,Maple,5.00,2024-01-01"]
    landed = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], schemas.TXN_FILES)
    assert [r.txn_id for r in valid_rows(parse_lines(landed)).collect()] == [1]


def test_lines_added_to_a_loaded_file_are_appended(spark, scratch):
    lines = [("f", i, f"{i},2,rent,Maple,5.00,2024-01-01") for i in range(1, 5)]
    path = f"{scratch}/raw"

    def load(count, existing):
        return append_to_raw(valid_rows(parse_lines(spark.createDataFrame(lines[:count], schemas.TXN_FILES))), existing, path)

    assert load(3, None) == 2
    assert load(4, spark.read.schema(LOADED).parquet(path)) == 1
    assert load(4, spark.read.schema(LOADED).parquet(path)) == 0


def test_names_with_line_breaks_survive_csv(spark, scratch):
    accounts = spark.createDataFrame([(1, 'two\nlines, "quoted"', "checking"), (2, "", None), (3, None, "credit")], schemas.RAW_ACCOUNTS)
    write_csv(accounts, f"{scratch}/accounts")
    assert sorted(load_csv(spark, f"{scratch}/accounts", "raw_accounts").collect()) == sorted(accounts.collect())
