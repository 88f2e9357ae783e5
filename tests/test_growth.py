"""Work and memory stay in proportion when tables grow: rows are dealt out before they are grouped, and sums are made once."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerframe import jobs, schemas
from ledgerframe.operators import spread
from ledgerframe.operators.dedupe import first_per_key
from ledgerframe.operators.joins import broadcast_if_small
from ledgerframe.operators.numbering import with_previous_in_groups
from ledgerframe.plans import audits, clean, cube, quality, reports
from ledgerframe.plans.warehouse import Warehouse


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("simple")
    return out.getvalue()


@pytest.fixture(scope="module")
def wh(spark):
    """Made-up purchases: 40 accounts, two of them listed twice, and ids that are delivered again."""
    merchants = [("Maple", "rent"), ("Aspen", "groceries"), ("Birch", "groceries"), (None, "rent")]
    rows = [(i % 550, i % 41, merchants[i % 4][1], merchants[i % 4][0], None if i % 50 == 0 else Decimal(i % 97), dt.date(2023, 1, 1) + dt.timedelta(i * 7 % 1000),
             dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), f"file-{i % 3}") for i in range(600)]
    accounts = [(i, f"a{i}", ["checking", "savings", None][i % 3]) for i in range(40)] + [(1, "again", "credit"), (2, "a2", None)]
    return Warehouse(spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS), spark.createDataFrame(accounts, schemas.RAW_ACCOUNTS))


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 50)


def test_cube_repeats_only_summed_rows(wh):
    found = cube.dashboard_cube(wh)
    plan = _plan(found)
    assert plan.index("Generate") < plan.index("Window") and plan.count("Generate") == 1
    facts = wh.fact_rows("account_type").withColumn("year", F.trunc("txn_date", "year"))
    want = {(r.year, r.account_type): (r.n, r.a, r.s) for r in facts.groupBy("year", "account_type").agg(
        F.count("*").alias("n"), F.count_distinct("account_id").alias("a"), F.sum("amount").alias("s")).collect()}
    got = {(r.period_start, r.account_type): (r.txn_count, r.active_accounts, r.total_spend) for r in found.where(
        "period_level = 'year' and all_categories and not all_account_types").collect()}
    assert got == want


def test_reports_from_shared_sums_equal_those_from_rows(spark, wh):
    shared = Warehouse(wh.raw_transactions, wh.raw_accounts)
    shared.share_sums()
    for name in ["monthly_spend", "spend_by_account_type_quarter", "merchant_share_of_category", "account_monthly_statement", "spending_tiers",
                 "spend_restatement", "explain_monthly_change", "peak_day_per_account_type", "category_summary", "active_accounts"]:
        assert Counter(jobs.REPORTS[name](shared).collect()) == Counter(jobs.REPORTS[name](wh).collect()), name
    assert "fact-sums" in _plan(reports.monthly_spend(shared)) and "fact-sums" in _plan(reports.active_accounts(shared))


def test_activity_is_counted_by_account_and_day(wh, small_tasks):
    found = reports.account_activity_span(wh)
    assert "REPARTITION_BY_NUM" in _plan(found)
    want = wh.fact_rows().groupBy("account_id").agg(F.min("txn_date"), F.max("txn_date"), F.count_distinct("txn_date"), F.count("*"))
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, want.collect()))


def test_more_rows_make_more_tasks_for_first_deliveries(wh, small_tasks):
    found = first_per_key(wh.raw_transactions, ["txn_id"], ["loaded_at"])
    assert "hashpartitioning(txn_id" in _plan(found) and ", 12), REPARTITION_BY_NUM" in _plan(found)
    assert found.count() == 550


def test_files_are_audited_by_file_and_id(wh, small_tasks):
    found = audits.source_file_audit(wh.raw_transactions)
    assert ", 12), REPARTITION_BY_NUM" in _plan(found)
    assert {r.source_file: (r.rows, r.distinct_txns) for r in found.collect()} == {
        r.source_file: (r.n, r.d) for r in wh.raw_transactions.groupBy("source_file").agg(
            F.count("*").alias("n"), F.count_distinct("txn_id").alias("d")).collect()}


@pytest.mark.parametrize("n", [5, 2000])
def test_spot_check_sorts_only_the_lowest_ids(wh, n):
    found = quality.spot_check(wh, n)
    assert ("txn_id" in _plan(found) and "<= " in _plan(found).split("rank")[-1]) or n == 2000
    ids = sorted({r.txn_id for r in wh.fact_rows().select("txn_id").collect()})[:n]
    assert sorted({r.txn_id for r in found.collect()}) == ids


def test_more_rows_make_more_ranges_of_small_groups(wh, small_tasks):
    found = with_previous_in_groups(wh.raw_transactions, ["account_id"], ["loaded_at"], "amount", "previous")
    assert "rangepartitioning(account_id" in _plan(found) and ", 12), REPARTITION_BY_NUM" in _plan(found)


def test_clean_layer_judges_a_bounded_number_of_rows_per_task(spark, wh, small_tasks):
    catalogue = spark.createDataFrame([("rent", "Maple"), ("groceries", "Aspen")], "category string, merchant_name string")
    kept, rejected = clean.split_transactions(wh, catalogue)
    assert rejected.rdd.getNumPartitions() == 12
    assert kept.count() + rejected.count() == 550


def test_clean_layer_looks_up_many_accounts_without_sorting_transactions(spark, wh, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 5)
    accounts = clean.listed_accounts(wh.raw_accounts)
    assert ", 9), REPARTITION_BY_NUM" in _plan(accounts)
    plan = _plan(wh.raw_transactions.join(broadcast_if_small(accounts.withColumn("listed", F.lit(True)), 0, "shuffle_hash"), "account_id", "left"))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan

    catalogue = spark.createDataFrame([("rent", "Maple"), ("groceries", "Aspen")], "category string, merchant_name string")
    many = Warehouse(wh.raw_transactions, wh.raw_accounts, broadcast_bytes=0)
    for found, want in zip(clean.split_transactions(many, catalogue), clean.split_transactions(wh, catalogue)):
        assert Counter(map(str, found.collect())) == Counter(map(str, want.collect()))
