"""Reports give the same rows whether accounts are broadcast or met only by per-account partials."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerframe.jobs import REPORTS
from ledgerframe.plans.warehouse import Warehouse

ROW_LEVEL = {"rank_transactions", "top_transaction_per_account", "transaction_deltas", "top_transactions",
             "refund_summary", "approx_median_amount_by_category"}
APPROX = {"approx_top_percentile_accounts", "approx_distinct_accounts_per_merchant", "approx_monthly_active_accounts"}


@pytest.fixture(scope="module")
def both(spark, data_dir):
    folder = f"{data_dir}/odd"
    return Warehouse.from_dir(spark, folder), Warehouse.from_dir(spark, folder, broadcast_bytes=0)


@pytest.mark.parametrize("name", sorted(set(REPORTS) - ROW_LEVEL - APPROX))
def test_same_rows_both_ways(both, name):
    small, large = both
    assert not large.accounts_are_small() and small.accounts_are_small()
    assert Counter(REPORTS[name](small).collect()) == Counter(REPORTS[name](large).collect())
