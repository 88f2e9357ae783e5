"""Loading landed files into the stored warehouse: restarts, grown files, and the checks after the build; and the clean layer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerframe import schemas
from ledgerframe.plans import clean, refresh
from ledgerframe.plans.quality import check_stored_fact
from ledgerframe.plans.warehouse import Warehouse, open_stored_warehouse

DAY, LOADED = dt.date(2024, 1, 2), dt.datetime(2024, 2, 1)
HEADER = "txn_id,account_id,category,merchant,amount,txn_date"


@pytest.fixture()
def wh(spark):
    raw = spark.createDataFrame([(1, 1, "rent", "Landlord", Decimal("100.00"), DAY, LOADED, "a.csv")], schemas.RAW_TRANSACTIONS)
    return Warehouse(raw, spark.createDataFrame([(1, "One", "savings")], schemas.RAW_ACCOUNTS))


def landed(spark, files):
    return spark.createDataFrame([(name, at, line) for name, lines in files.items() for at, line in enumerate([HEADER, *lines], 1)], schemas.TXN_FILES)


def test_every_line_is_taken_in_once(spark, scratch, wh, monkeypatch):
    files = {"b.csv": ["2,1,rent,Landlord,7.50,2024-01-03", "bad line"], "c.csv": ["3,1,dining,Cafe,1.00,2024-02-03"]}

    def report():
        return {(r.month.month, r.category): (r.txn_count, r.loaded_count, r.total_spend)
                for r in refresh.refresh_from_files(wh, landed(spark, files), scratch).collect()}

    # The first run stops while it commits its load, the second before the warehouse is built.
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh.CommittedBatches, "next_batch_id", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            report()
    assert refresh.loaded_transactions(spark, scratch).count() == 0
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "build_warehouse", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            report()
    expected = {(1, "rent"): (2, 1, Decimal("107.50")), (2, "dining"): (1, 1, Decimal("1.00"))}
    assert report() == expected
    assert report() == expected

    files["b.csv"] += ["4,1,rent,Landlord,0.50,2024-01-04", "2,1,rent,Landlord,7.50,2024-01-03"]
    assert report() == expected | {(1, "rent"): (4, 3, Decimal("115.50"))}
    bad = refresh.quarantined_lines(spark, scratch).collect()
    assert [(r.file_name, r.line_no, r.line, r.reason) for r in bad] == [("b.csv", 3, "bad line", "field count is not 6")]
    assert open_stored_warehouse(spark, scratch)["fct_transactions"].count() == 5


def test_a_stored_fact_that_lost_a_row_is_refused(wh):
    fact = wh.fact()
    check_stored_fact(wh, fact)
    for wrong in (fact.limit(0), fact.union(fact), fact.selectExpr("txn_id", "account_id", "cast(null as bigint) merchant_id", "date_id", "amount")):
        with pytest.raises(ValueError, match="stored fact"):
            check_stored_fact(wh, wrong)
