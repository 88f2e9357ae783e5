"""CSV export and import round trips, table scans and view registration."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from ledgerframe import schemas
from ledgerframe.plans.export import export_warehouse_csv, read_export
from ledgerframe.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from ledgerframe.sources.tables import load_csv, register_views, scan_table, write_csv

# Made-up rows for this test: quotes, commas, Unicode, blank and empty text, NULLs.
TRICKY = [
    (1, 1, "dining", 'Mo\'s "Best", Shawarma', Decimal("12.50"), dt.date(2024, 1, 2), dt.datetime(2024, 1, 3, 4, 5, 6, 789000), "a.csv"),
    (2, 1, "dining", "Café Brûlé", Decimal("-3.00"), dt.date(2024, 1, 2), dt.datetime(2024, 1, 3), "b,c.csv"),
    (3, None, None, "", None, None, dt.datetime(2024, 1, 3), "c.csv"),
    (4, 2, " transport", "  Ｔａｘｉ  ", Decimal("0.00"), dt.date(2025, 12, 31), dt.datetime(2026, 1, 1), "d.csv"),
    (4, 2, " transport", "  Ｔａｘｉ  ", Decimal("0.00"), dt.date(2025, 12, 31), dt.datetime(2026, 1, 1), "d.csv"),
]
ACCOUNTS = [(1, "Joint, \"main\"", "checking"), (2, None, "SAVINGS"), (2, "", "savings"), (3, "   ", None)]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(TRICKY, schemas.RAW_TRANSACTIONS)
    write_csv(df, f"{scratch}/t", schemas.columns("raw_transactions"))
    back = load_csv(spark, f"{scratch}/t", "raw_transactions")
    assert Counter(back.collect()) == Counter(df.collect())


def test_export_writes_every_table_and_reads_back(spark, scratch):
    txns = spark.createDataFrame(TRICKY, schemas.RAW_TRANSACTIONS)
    accounts = spark.createDataFrame(ACCOUNTS, schemas.RAW_ACCOUNTS)
    wh = Warehouse(txns, accounts)
    counts = {r.table_name: r.row_count for r in export_warehouse_csv(wh, scratch).collect()}
    assert set(counts) == set(WAREHOUSE_TABLES)
    tables = wh.tables()
    for name in WAREHOUSE_TABLES:
        back = read_export(spark, scratch, name)
        assert back.columns == schemas.columns(name)
        assert Counter(back.collect()) == Counter(tables[name].select(*schemas.columns(name)).collect()), name
        assert counts[name] == tables[name].count()
    # a second export replaces the first for readers
    export_warehouse_csv(Warehouse(txns.limit(1), accounts), scratch)
    assert read_export(spark, scratch, "raw_transactions").count() == 1


def test_scan_and_views(spark):
    df = spark.createDataFrame(TRICKY, schemas.RAW_TRANSACTIONS)
    register_views({"raw_transactions": df})
    assert Counter(scan_table(spark, "raw_transactions", "t").collect()) == Counter(df.collect())
    assert spark.sql("SELECT count(*) FROM raw_transactions").first()[0] == 5
