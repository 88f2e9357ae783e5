"""Run the DuckDB reference SQL beside a Spark job and compare results as multisets.

The SQL files live next to the reports (``ledgerframe/plans/sql``); each reads
the raw tables registered as DuckDB views under their own names.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "ledgerframe" / "plans" / "sql"
RAW_TABLES = ["raw_transactions", "raw_accounts", "merchant_catalogue", "txn_files"]


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", decimal.Decimal(v).normalize())
    if isinstance(v, float):
        return ("num", decimal.Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("v", v)


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    """Collect a Spark result with timestamps as UTC naive datetimes."""
    rows = df.collect()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return out


def diff(spark_result, duck_result, limit: int = 5) -> str:
    a, b = normalize(spark_result), normalize(duck_result)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark rows={sum(a.values())} duckdb rows={sum(b.values())}\nonly spark: {only_a}\nonly duckdb: {only_b}"
