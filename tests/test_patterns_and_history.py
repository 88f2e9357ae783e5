"""Refunds, recurring payments, cohorts, segments and forecasts on made-up transactions with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from ledgerframe import schemas
from ledgerframe.plans import cube, patterns, segments
from ledgerframe.plans.warehouse import Warehouse

D = dt.date
LOADED = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def transactions(spark, rows, loaded=None):
    """(txn_id, account_id, merchant, amount, date) rows as raw transactions of the category 'dining'."""
    return spark.createDataFrame(
        [(i, account, "dining", merchant, Decimal(amount), date, (loaded or {}).get(i, LOADED), "f.csv")
         for i, account, merchant, amount, date in rows], schemas.RAW_TRANSACTIONS)


def warehouse(spark, rows, accounts, loaded=None):
    listed = spark.createDataFrame([(i, "name", kind) for i, kind in accounts], schemas.RAW_ACCOUNTS)
    return Warehouse(transactions(spark, rows, loaded), listed)


def test_refunds_take_the_latest_purchase_that_is_large_enough(spark):
    rows = [
        (1, 1, "Cafe", "50.00", D(2024, 1, 1)), (2, 1, "Cafe", "20.00", D(2024, 1, 5)), (3, 1, "Cafe", "30.00", D(2024, 1, 5)),
        (5, 1, "Cafe", "20.00", D(2024, 1, 5)), (4, 1, "Cafe", "90.00", D(2024, 1, 9)),
        (10, 1, "Cafe", "-20.00", D(2024, 1, 6)),   # two purchases of 20 that day: the smaller id
        (11, 1, "Cafe", "-25.00", D(2024, 1, 5)),   # only 30 is large enough that day
        (12, 1, "Cafe", "-40.00", D(2024, 1, 8)),   # goes back to the first purchase
        (13, 1, "Cafe", "-95.00", D(2024, 1, 20)),  # larger than any purchase
        (14, 2, "Cafe", "-5.00", D(2024, 1, 20)),   # another account
        (15, 1, None, "-5.00", D(2024, 1, 20)),     # no merchant
        (10, 1, "Cafe", "-20.00", D(2024, 1, 6)),   # delivered again
    ]
    for bound in (1 << 20, 0):
        found = patterns.match_refunds(transactions(spark, rows), broadcast_bytes=bound).collect()
        assert len(found) == 6
        assert {r.txn_id: (r.purchase_txn_id, r.purchase_date and r.purchase_date.day, r.purchase_amount) for r in found} == {
            10: (2, 5, 20), 11: (3, 5, 30), 12: (1, 1, 50), 13: (None, None, None), 14: (None, None, None), 15: (None, None, None)}


def test_runs_of_months_end_at_gaps_and_pass_the_new_year(spark):
    months = [D(2023, 11, 30), D(2023, 12, 1), D(2024, 1, 31), D(2024, 3, 1), D(2024, 4, 1), D(2024, 5, 1), D(2024, 7, 1)]
    rows = [(i, 1, "Gym", "10.00", day) for i, day in enumerate(months)]
    rows += [(20, 1, "Gym", "5.50", D(2024, 1, 2)), rows[0], (21, 1, "Gym", "-9.00", D(2024, 2, 1))]
    found = patterns.recurring_payments(transactions(spark, rows)).orderBy("first_month").collect()
    assert [(r.first_month, r.last_month, r.months, r.payments, r.total_spend) for r in found] == [
        (D(2023, 11, 1), D(2024, 1, 1), 3, 4, Decimal("35.50")), (D(2024, 3, 1), D(2024, 5, 1), 3, 3, Decimal("30.00"))]


def test_dashboard_tells_all_account_types_from_a_missing_one(spark, scratch):
    rows = [(1, 1, "Cafe", "10.00", D(2024, 1, 1)), (2, 1, "Cafe", "1.00", D(2024, 3, 1)), (3, 2, "Cafe", "5.00", D(2024, 4, 1))]
    wh = warehouse(spark, rows, [(1, None), (2, "savings")])
    cube.build_dashboard_cube(wh, scratch)
    found = cube.build_dashboard_cube(wh, scratch)
    all_time = {(r.all_account_types, r.account_type): (r.txn_count, r.active_accounts, r.total_spend)
                for r in found.where("period_level = 'all' and all_categories").collect()}
    assert all_time == {(True, None): (3, 2, 16), (False, None): (2, 1, 11), (False, "savings"): (1, 1, 5)}
    quarters = found.where("period_level = 'quarter' and all_categories and all_account_types").orderBy("period_start").collect()
    assert [(r.period_start, r.active_accounts) for r in quarters] == [(D(2024, 1, 1), 1), (D(2024, 4, 1), 1)]


def test_segments_are_close_to_the_best_division(spark, data_dir):
    raw, catalogue = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("raw_transactions", "merchant_catalogue"))
    mixes = {r.account_id: r.mix for r in segments.spending_mixes(raw, catalogue).collect()}
    found = {r.account_id: r.segment for r in segments.segment_accounts(raw, catalogue).collect()}
    assert set(found) == set(mixes) and set(found.values()) == {1, 2, 3, 4, 5}
    keys = sorted(mixes)
    points = np.array([mixes[key] for key in keys])

    def error(groups):
        return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups))

    best, rng = np.inf, np.random.default_rng(1)
    for _ in range(60):  # plain k-means from many places
        centres = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(40):
            groups = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[groups == g].mean(axis=0) if (groups == g).any() else centres[g] for g in range(5)])
        best = min(best, error(groups))
    assert error(np.array([found[key] for key in keys])) <= 1.2 * best
