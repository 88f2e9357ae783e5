"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

import oracle
from ledgerframe import jobs

NAMES = [n for n in oracle.oracle_names() if hasattr(jobs, n)]
# Jobs that write whole table sets; compared once on the smallest tables.
WRITERS = {"refresh_warehouse_from_files", "export_warehouse_csv", "build_warehouse", "incremental_fact_refresh", "refresh_reports",
           "withdraw_deliveries"}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name, tables):
    if tables == "odd" and name in WRITERS:
        pytest.skip("writer jobs are compared on the smallest table set")
    folder = f"{data_dir}/{tables}"
    got = oracle.spark_rows(getattr(jobs, name)(spark, folder))
    want = oracle.duckdb_rows(folder, oracle.oracle_sql(name))
    assert oracle.diff(got, want) == ""
