"""Checks that must fail on damaged input, and the raw-data audits."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.plans import audits, quality
from ledgerframe.plans.warehouse import Warehouse
from ledgerframe.sources.tables import read_tables_dir

LOADED = dt.datetime(2024, 3, 1)


def _txns(spark, rows):
    return spark.createDataFrame([(i, a, c, m, Decimal(x) if x is not None else None, d, LOADED, "f.csv")
                                  for i, a, c, m, x, d in rows], schemas.RAW_TRANSACTIONS)


@pytest.fixture()
def clean(spark):
    txns = _txns(spark, [(1, 1, "rent", "A", "5.00", dt.date(2024, 1, 1)), (2, 2, "rent", "B", "6.00", dt.date(2024, 1, 2))])
    accounts = spark.createDataFrame([(1, "x", "checking"), (2, "y", "savings")], schemas.RAW_ACCOUNTS)
    return txns, accounts


def test_clean_input_passes(clean):
    wh = Warehouse(*clean)
    assert all(r.passed for r in quality.validate_warehouse(wh).collect())


def test_repeated_account_fails_row_count_and_dimension(spark, clean):
    txns, accounts = clean
    doubled = accounts.unionByName(accounts.where(F.col("account_id") == 1))
    wh = Warehouse(txns, doubled)
    r = quality.check_row_count(wh).first()
    assert (r.fct_count, r.raw_count, r.counts_match) == (3, 2, False)
    checks = {r.check_name: (r.value, r.passed) for r in quality.validate_warehouse(wh).collect()}
    assert checks["duplicate_account_keys"] == (1, False)
    assert checks["fct_count"] == (3, False)


def test_orphans_are_listed_with_flags(spark, clean):
    txns, accounts = clean
    bad = txns.unionByName(_txns(spark, [(3, None, "rent", "A", "1.00", dt.date(2024, 1, 1)),
                                         (4, 7, None, "A", "1.00", None)]))
    wh = Warehouse(bad, accounts)
    assert tuple(quality.check_orphans(wh).first()) == (2, 1, 1)
    listed = {r.txn_id: (r.missing_account, r.missing_merchant, r.missing_date)
              for r in quality.list_orphan_transactions(wh).collect()}
    assert listed == {3: (True, False, False), 4: (True, True, True)}


def test_null_keys_on_a_hand_built_fact(spark):
    fact = spark.createDataFrame([(1, None, 2, 20240101, Decimal("1.00")), (2, 1, None, None, None)],
                                 schemas.FCT_TRANSACTIONS)

    class Built(Warehouse):
        def fact(self):
            return fact

    wh = Built(spark.createDataFrame([], schemas.RAW_TRANSACTIONS), spark.createDataFrame([], schemas.RAW_ACCOUNTS))
    assert tuple(quality.check_null_keys(wh).first()) == (1, 1, 1)


def test_check_dimension_reports_missing_columns(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b")], "merchant_id long, merchant_name string")
    r = quality.check_dimension(dim, "dim_merchant", "merchant_id", schemas.columns("dim_merchant")).first()
    assert (r.row_count, r.distinct_keys, r.missing_columns, r.passed) == (2, 1, ["category"], False)


def _nf(s: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def test_conform_merchants_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    txns = read_tables_dir(spark, folder, "raw_transactions")
    cat = read_tables_dir(spark, folder, "merchant_catalogue")
    got = {(r.merchant, r.category): (r.catalogue_merchant, r.catalogue_category, r.txn_count)
           for r in audits.conform_merchants(txns, cat).collect()}
    catalogue = sorted((r.merchant_name, r.category) for r in cat.collect())
    counts = Counter((r.merchant, r.category) for r in txns.select("merchant", "category").collect()
                     if r.merchant is not None and r.category is not None)
    for (m, c), n in counts.items():
        matches = [row for row in catalogue if _nf(row[0]) == _nf(m) and _nf(row[1]) == _nf(c)]
        want = (matches[0][0], matches[0][1], n) if matches else (None, None, n)
        assert got[(m, c)] == want, (m, c)
    assert len(got) == len(counts)
    by_form = {}
    for (m, c), mapped in got.items():
        by_form.setdefault((_nf(m), _nf(c)), set()).add(mapped[:2])
    assert all(len(v) == 1 for v in by_form.values())


def test_dedupe_is_idempotent(spark, data_dir):
    raw = read_tables_dir(spark, f"{data_dir}/odd", "raw_transactions")
    once = audits.dedupe_transactions(raw)
    twice = audits.dedupe_transactions(once)
    assert Counter(once.collect()) == Counter(twice.collect())
    assert once.count() == raw.select("txn_id").distinct().count()


def test_conformed_category_spend_folds_spellings(spark, data_dir):
    from ledgerframe.plans import reports

    wh = Warehouse.from_dir(spark, f"{data_dir}/odd")
    got = {(r.month, r.category_form): (r.total_spend, r.txn_count) for r in reports.conformed_category_spend(wh).collect()}
    want = {}
    for r in wh.fact_rows().select("txn_date", "category", "amount").collect():
        key = (r.txn_date.replace(day=1), _nf(r.category))
        total, count = want.get(key, (None, 0))
        if r.amount is not None:
            total = (total or Decimal(0)) + r.amount
        want[key] = (total, count + 1)
    from decimal import ROUND_HALF_UP
    want = {k: (t.quantize(Decimal(1), rounding=ROUND_HALF_UP) if t is not None else None, n) for k, (t, n) in want.items()}
    assert got == want


def test_account_type_conformance(spark):
    # Made-up account rows with spelling variants for this test.
    accounts = spark.createDataFrame(
        [(1, "a", "Checking"), (2, "b", " credit"), (3, "c", "SAVINGS"), (4, "d", "chequing"), (5, "e", None),
         (6, "f", "brokerage"), (7, "g", "checking"), (8, "h", "Ｃｈｅｃｋｉｎｇ")], schemas.RAW_ACCOUNTS)
    got = {r.account_type: (r.canonical_type, r.accounts) for r in audits.account_type_conformance(accounts).collect()}
    assert got == {"Checking": ("checking", 1), " credit": ("credit", 1), "SAVINGS": ("savings", 1),
                   "chequing": ("checking", 1), None: (None, 1), "brokerage": (None, 1), "checking": ("checking", 1),
                   "Ｃｈｅｃｋｉｎｇ": ("checking", 1)}


def test_conformed_merchant_monthly_spend_matches_brute_force(spark, data_dir):
    from decimal import ROUND_HALF_UP

    from ledgerframe.plans import reports

    folder = f"{data_dir}/odd"
    wh = Warehouse.from_dir(spark, folder)
    cat = read_tables_dir(spark, folder, "merchant_catalogue")
    got = {(r.month, r.catalogue_merchant, r.catalogue_category): (r.total_spend, r.txn_count)
           for r in reports.conformed_merchant_monthly_spend(wh, cat).collect()}
    catalogue = sorted((r.merchant_name, r.category) for r in cat.collect())

    def mapped(m, c):
        hits = [row for row in catalogue if _nf(row[0]) == _nf(m) and _nf(row[1]) == _nf(c)]
        return hits[0] if hits else (None, None)

    want = {}
    for r in wh.fact_rows().select("txn_date", "merchant", "category", "amount").collect():
        key = (r.txn_date.replace(day=1), *mapped(r.merchant, r.category))
        total, count = want.get(key, (None, 0))
        if r.amount is not None:
            total = (total or Decimal(0)) + r.amount
        want[key] = (total, count + 1)
    want = {k: (t.quantize(Decimal(1), rounding=ROUND_HALF_UP) if t is not None else None, n)
            for k, (t, n) in want.items()}
    assert got == want
