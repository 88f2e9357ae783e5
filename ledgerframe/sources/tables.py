"""Reading and writing warehouse tables with declared schemas.

Readers never infer types: Parquet and CSV are read with the table's
``StructType``, so a file whose columns drift fails loudly instead of changing
a report's types.  CSV follows the common dialect: a header line, comma
separated, fields quoted with ``"`` when they hold a comma or quote, and inner
quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe import schemas

# CSV dialect shared by export and import: quotes are doubled, not backslash-escaped,
# surrounding spaces are data, NULL is an empty field and an empty string is "".
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "encoding": "UTF-8"}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
# On read a quoted empty field first becomes this marker, so it stays apart from NULL.
_EMPTY_MARK = "\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true"}
# Text may hold line breaks, so a file is read by one task; files are kept small enough for that.
_ROWS_PER_FILE = 500_000


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema (column pruning and filters reach the scan)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def read_tables_dir(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    return read_parquet_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", name)


def load_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load a CSV export as a typed table; a malformed value fails the read instead of becoming NULL."""
    return read_csv(spark, path, schemas.TABLES[name])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema: NULL and empty text stay distinct."""
    df = (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
          .option("mode", "FAILFAST").option("enforceSchema", "false").csv(path))
    return df.select(*[
        (F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
         if isinstance(f.dataType, T.StringType) else F.col(f.name))
        for f in schema.fields])


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header and a fixed column order."""
    cols = columns or df.columns
    df.select(*cols).write.mode(mode).options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", _ROWS_PER_FILE).csv(path)


def scan_table(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    """Read a table or view registered in the session under ``name``; an alias changes no value."""
    df = spark.table(name)
    return df.alias(alias) if alias else df


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a temporary view under its name, replacing any view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def with_schema(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A DataFrame of a few literal rows with a declared schema."""
    return spark.createDataFrame(rows, schema)
