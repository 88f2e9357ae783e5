"""Physical-plan shape: pushdown, pruning, broadcast of small sides, partial top-k, no Python in reports."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ledgerframe import jobs


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


REPORT_JOBS = ["monthly_spend", "spend_by_weekday", "category_summary", "account_summary", "merchant_ranking",
               "top_accounts_per_category", "top_merchants_per_category", "spending_tiers", "running_monthly_spend",
               "peak_month_per_account", "month_over_month", "daily_spend", "transaction_deltas", "rank_transactions"]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_stay_in_the_jvm(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_scan(spark, folder):
    df = jobs.monthly_spend(spark, folder)
    text = _plan(df)
    assert "PushedFilters: [IsNotNull(txn_date), IsNotNull(merchant), IsNotNull(category), " \
           "GreaterThanOrEqual(txn_date,2023-01-01), LessThanOrEqual(txn_date,2025-12-31)" in text
    schema_lines = [ln for ln in text.splitlines() if ln.startswith("ReadSchema:")]
    assert schema_lines and all("loaded_at" not in ln and "source_file" not in ln for ln in schema_lines)


def test_small_accounts_are_broadcast(spark, folder):
    assert "BroadcastHashJoin" in _plan(jobs.monthly_spend(spark, folder))


@pytest.mark.parametrize("name", ["top_accounts_per_category", "top_merchants_per_category", "peak_month_per_account"])
def test_top_k_per_group_limits_before_the_shuffle(spark, folder, name):
    assert "WindowGroupLimit" in _plan(getattr(jobs, name)(spark, folder))


@pytest.mark.parametrize("report", ["rank_transactions", "transaction_deltas"])
def test_large_accounts_get_no_window_over_the_account_alone(spark, folder, report):
    from ledgerframe.plans import reports
    from ledgerframe.plans.warehouse import Warehouse

    wh = Warehouse.from_dir(spark, folder)
    plan = _plan(getattr(reports, report)(wh), "simple")
    assert "Window" in plan
    assert not re.search(r"hashpartitioning\(account_id#\d+L?, \d+\)", plan)


@pytest.mark.parametrize("name, scans", [("validate_warehouse", 1), ("check_row_count", 1), ("check_null_keys", 1),
                                         ("check_orphans", 1), ("top_transaction_per_account", 1), ("merchant_ranking", 0)])
def test_transactions_are_read_once(spark, folder, name, scans):
    """Results that are stored on the way, such as merchant totals, need no further scan."""
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert len(re.findall(r"Location: [^\n]*raw_transactions", plan)) == scans


def test_broadcasts_are_bounded_by_bytes(spark):
    from ledgerframe.operators.joins import broadcast_if_small, measured_bytes

    few_long = spark.range(10).selectExpr("id", "repeat('x', 1000) AS name")
    assert 10_000 <= measured_bytes(few_long) <= 11_000
    assert "ResolvedHint" in _plan(broadcast_if_small(few_long, 11_000), "extended")
    assert "ResolvedHint" not in _plan(broadcast_if_small(few_long, 9_000), "extended")
