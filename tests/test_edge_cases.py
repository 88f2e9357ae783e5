"""Ten hand-made transactions that hit ties, half values, tier boundaries, gaps and orphans.

Expected values were worked out by hand from the report definitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerframe import schemas
from ledgerframe.plans import quality, reports
from ledgerframe.plans.warehouse import Warehouse

D = dt.date
ROWS = [
    # txn_id, account_id, category, merchant, amount, txn_date
    (1, 1, "groceries", "Grocer A", "2000.00", D(2024, 1, 7)),    # a Sunday
    (2, 1, "groceries", "Grocer B", "2000.00", D(2024, 1, 7)),    # ties with 1 on amount and date
    (3, 1, "dining", "Sam's Diner", "10.50", D(2024, 2, 29)),     # half value, leap day, apostrophe
    (4, 2, "rent", "Landlord A", "3000.00", D(2024, 4, 1)),       # medium boundary; March empty
    (5, 3, "rent", "Landlord B", "10000.00", D(2024, 7, 1)),      # high boundary
    (6, 4, "rent", "Landlord C", "10000.01", D(2024, 9, 30)),     # ties with 5 only after rounding
    (7, 5, "transport", "Taxi", "2999.99", D(2024, 12, 31)),      # rounds up to the medium boundary
    (8, 99, "dining", "Cafe", "5.00", D(2024, 6, 1)),             # unknown account
    (9, 1, "utilities", "Power", "5.00", D(2025, 1, 1)),          # outside the calendar
    (10, 1, "dining", None, "5.00", D(2024, 6, 2)),               # no merchant
]


@pytest.fixture(scope="module")
def wh(spark):
    loaded = dt.datetime(2025, 2, 1)
    txns = spark.createDataFrame(
        [(i, a, c, m, Decimal(x), d, loaded, "f.csv") for i, a, c, m, x, d in ROWS], schemas.RAW_TRANSACTIONS)
    accounts = spark.createDataFrame(
        [(i, f"Account {i}", t) for i, t in [(1, "checking"), (2, "savings"), (3, "credit"), (4, "checking"),
                                              (5, "savings")]], schemas.RAW_ACCOUNTS)
    return Warehouse(txns, accounts, D(2024, 1, 1), D(2024, 12, 31))


def test_row_count_loses_three(wh):
    r = quality.check_row_count(wh).first()
    assert (r.fct_count, r.raw_count, r.counts_match) == (7, 10, False)


def test_null_keys_cannot_see_orphans(wh):
    assert tuple(quality.check_null_keys(wh).first()) == (0, 0, 0)


def test_orphans_one_each(wh):
    assert tuple(quality.check_orphans(wh).first()) == (1, 1, 1)


def test_account_summary_reads_raw_rows(wh):
    rows = {r.account_id: r for r in reports.account_summary(wh).collect()}
    assert 99 in rows
    assert rows[1].total_spend == Decimal("4020.50")
    assert rows[1].number_of_transactions == 5
    assert rows[1].average_transaction_amount == Decimal("804.100000")


def test_rank_with_gaps_in_rent(wh):
    rent = {r.merchant_name: r.rnk for r in reports.top_merchants_per_category(wh).collect() if r.category == "rent"}
    assert rent == {"Landlord B": 1, "Landlord C": 1}


def test_all_tied_maxima_kept(wh):
    got = sorted(r.txn_id for r in reports.top_transaction_per_account(wh).collect() if r.account_id == 1)
    assert got == [1, 2]


def test_deltas_from_unrounded_amounts(wh):
    rows = [r for r in reports.transaction_deltas(wh).collect() if r.account_id == 1]
    assert sorted(r.diff for r in rows) == [Decimal(-1990), Decimal(0), Decimal(2000)]


def test_monthly_spend_skips_empty_months(wh):
    got = {r.month: r.total_spend for r in reports.monthly_spend(wh).collect()}
    assert got == {D(2024, 1, 1): 4000, D(2024, 2, 1): 11, D(2024, 4, 1): 3000, D(2024, 7, 1): 10000,
                   D(2024, 9, 1): 10000, D(2024, 12, 1): 3000}


def test_weekday_numbering_starts_sunday(wh):
    got = {r.day_of_week: (r.day_name, r.total_spend) for r in reports.spend_by_weekday(wh).collect()}
    assert got[1] == ("Sunday", 4000)


def test_dense_rank_on_unrounded_sums(wh):
    got = {r.merchant_name: (r.total_spend, r.dense_rnk) for r in reports.merchant_ranking(wh).collect()}
    assert got["Landlord C"] == (10000, 1)
    assert got["Landlord B"] == (10000, 2)
    assert got["Grocer A"][1] == got["Grocer B"][1] == 5


def test_month_over_month_first_rows(wh):
    rows = reports.month_over_month(wh).collect()
    jan, feb, apr = rows[0], rows[1], rows[2]
    assert (jan.prev_month_spend, jan.mom_change, jan.pct_change) == (0, 4000, None)
    assert feb.pct_change == Decimal("-99.73")
    assert apr.prev_month_spend == 11


def test_tiers_at_boundaries(wh):
    got = {r.account_id: r.spending_level for r in reports.spending_tiers(wh).collect()}
    assert got == {1: "medium", 2: "medium", 3: "medium", 4: "high", 5: "low"}


def test_running_total_never_resets(wh):
    got = [r.running_total for r in reports.running_monthly_spend(wh).collect() if r.account_id == 1]
    assert got == [4000, 4011]


def test_month_name_trend_divides_by_previous(wh):
    rows = reports.month_name_trend(wh, 2024).collect()
    assert rows[0].month_name == "January" and rows[0].pct_change is None
    assert rows[1].pct_change == Decimal("-99.7")


def test_calendar_facts(wh):
    dim = wh.dim_date().toPandas()
    assert len(dim) == 366
    assert int(dim.is_weekend.sum()) == 104 and int(dim.is_month_end.sum()) == 12
    assert dim.groupby("quarter").size().tolist() == [91, 91, 92, 92]
    first = dim.iloc[0]
    assert (first.full_date, first.day_of_week, first.day_name) == (D(2024, 1, 1), 0, "Monday")
    ends = dict(zip(dim.full_date, dim.is_month_end))
    assert ends[D(2024, 2, 29)] and not ends[D(2024, 2, 28)]


def test_merchant_ids_sort_case_sensitive(spark):
    loaded = dt.datetime(2025, 1, 1)
    names = ["The Keg", "TTC", "Bell", "Walmart", "BIG EMBER GRILL", "Big Ember Grill"]
    txns = spark.createDataFrame([(i, 1, "x", n, Decimal("1.00"), D(2024, 1, 1), loaded, "f")
                                  for i, n in enumerate(names)], schemas.RAW_TRANSACTIONS)
    dim = Warehouse(txns, spark.createDataFrame([], schemas.RAW_ACCOUNTS)).dim_merchant().orderBy("merchant_id")
    assert [r.merchant_name for r in dim.collect()] == ["BIG EMBER GRILL", "Bell", "Big Ember Grill", "TTC",
                                                        "The Keg", "Walmart"]


def test_merchant_decline_needs_less_than_half_and_counts_missing_months(spark, wh):
    loaded = dt.datetime(2025, 2, 1)
    sales = [("Taxi", "100.00", D(2023, 1, 5)), (" TAXI ", "49.99", D(2024, 1, 9)),   # under half, another spelling
             ("Taxi", "100.00", D(2023, 2, 5)), ("Taxi", "50.00", D(2024, 2, 5)),     # exactly half stays out
             ("Taxi", "7.00", D(2023, 3, 31)),                                        # no sales a year later
             ("Taxi", "9.00", D(2024, 5, 1)),                                         # the year after is not modelled
             ("Kiosk", "80.00", D(2023, 1, 5))]                                       # not in the catalogue
    txns = spark.createDataFrame([(i, 1, "transport", m, Decimal(x), d, loaded, "f.csv") for i, (m, x, d) in enumerate(sales)],
                                 schemas.RAW_TRANSACTIONS)
    catalogue = spark.createDataFrame([("transport", "Taxi")], "category string, merchant_name string")
    found = reports.merchant_decline(Warehouse(txns, wh.raw_accounts, D(2023, 1, 1), D(2024, 12, 31)), catalogue).collect()
    assert [tuple(r) for r in found] == [
        ("transport", "Taxi", D(2024, 1, 1), Decimal("49.99"), Decimal("100.00")),
        ("transport", "Taxi", D(2024, 3, 1), Decimal("0.00"), Decimal("7.00"))]
