"""Writer jobs: stored warehouse build and report refresh."""

from __future__ import annotations

from collections import Counter

from ledgerframe import jobs
from ledgerframe.plans.warehouse import WAREHOUSE_TABLES, Warehouse, build_warehouse, open_stored_warehouse


def test_build_warehouse_stores_and_registers_every_table(spark, data_dir, scratch):
    wh = Warehouse.from_dir(spark, f"{data_dir}/sf0.001")
    counts = {r.table_name: r.row_count for r in build_warehouse(wh, scratch).collect()}
    stored = open_stored_warehouse(spark, scratch)
    built = wh.tables()
    for name in WAREHOUSE_TABLES:
        assert Counter(stored[name].collect()) == Counter(built[name].collect()), name
        assert counts[name] == spark.table(name).count()
    assert counts["dim_date"] == 1096


def test_refresh_reports_stores_every_report(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = {r.report_name: r.row_count for r in jobs.refresh_reports(spark, folder).collect()}
    wh = Warehouse.from_dir(spark, folder)
    assert set(counts) == set(jobs.REPORTS)
    for name in ["monthly_spend", "spending_tiers", "rank_transactions", "top_percentile_accounts"]:
        assert counts[name] == jobs.REPORTS[name](wh).count()
