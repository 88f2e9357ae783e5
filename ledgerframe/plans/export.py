"""Export every warehouse table to CSV with a header and the declared column order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from ledgerframe.sources import published
from ledgerframe.sources.tables import load_csv, write_csv


def export_warehouse_csv(wh: Warehouse, root: str) -> DataFrame:
    """Write the six tables as CSV into a new committed version under ``root``; report rows written.

    Fields holding a comma or quote are quoted with inner quotes doubled; NULL
    is an empty field and an empty string is ``""``, so reading an export back
    with its declared schema returns the same rows.  Counts are taken from the
    written files.
    """
    spark = wh.spark
    version = published.new_version()
    tables = wh.tables()
    for name in WAREHOUSE_TABLES:
        write_csv(tables[name], published.version_path(root, version, name), schemas.columns(name))
    published.commit(spark, root, version, WAREHOUSE_TABLES)
    out = None
    for name in WAREHOUSE_TABLES:
        one = read_export(spark, root, name, version).agg(F.count(F.lit(1)).cast("long").alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def read_export(spark, root: str, name: str, version: str | None = None) -> DataFrame:
    """Read an exported table back with its declared schema (latest version by default)."""
    version = version or published.latest_version(spark, root)
    return load_csv(spark, published.version_path(root, version, name), name)
