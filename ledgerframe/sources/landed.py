"""Parsing landed transaction export files into typed rows.

Landed files arrive as one record per physical line (file name, 1-based line
number, text).  Line 1 of every file is the header; empty lines are skipped.
A data line is split at commas outside double quotes; a quoted field loses
its quotes and a doubled quote inside becomes one quote.  The line is valid
when it has exactly six fields, ids are digit strings that fit a signed 64-bit
integer, the category is non-empty, the amount is ``-?digits[.d[d]]`` within
``decimal(18,2)`` and the date is a real ``yyyy-MM-dd`` date.  Nothing is
trimmed.  An empty merchant becomes NULL.

The whole parse is built-in column expressions (regular expressions and
``try_cast``), so it runs inside generated code, line by line, with no
per-file state: the same function serves the batch and the streaming load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe import schemas

# One CSV field: runs of plain characters or complete quoted sections (possessive, no backtracking).
_FIELD = r'((?:[^,"]++|"[^"]*+")*+)'
_SIX_FIELDS = "^" + ",".join([_FIELD] * 6) + r"\z"
_BALANCED = r'^(?:[^"]|"[^"]*+")*+\z'
_QUOTED_SECTION = r'"((?:[^"]++|"")*+)"'
BYTE_ORDER_MARK = "\ufeff"

_ID = r"^[0-9]+\z"
_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

#: The table that loads append to: raw transactions and the line each came from.
LOADED = T.StructType([*schemas.RAW_TRANSACTIONS.fields, T.StructField("line_no", T.IntegerType())])

FIELDS = ["txn_id", "account_id", "category", "merchant", "amount", "txn_date"]


def _field_value(raw: Column) -> Column:
    """A field's text: each quoted section loses its quotes, then a doubled quote inside becomes one."""
    unquoted = F.regexp_replace(raw, _QUOTED_SECTION, "$1")
    return F.regexp_replace(unquoted, '""', '"')


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop the byte-order mark and one trailing carriage return; keep line numbers."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")).otherwise(text)
    return lines.select("file_name", "line_no", F.col("line"), text.alias("__text"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed fields and ``reason`` (NULL when the line is valid).

    Header lines (line 1) and empty lines are not returned.  A line without a
    double quote cannot contain quoting, so a plain split at commas is exact
    for it; only lines with quotes go through the quote-aware expression.
    Each stage is its own projection so the split runs once per line.
    """
    c = clean_lines(lines).where((F.col("line_no") != 1) & (F.col("__text") != ""))
    text = F.col("__text")
    quoted = text.contains('"')
    six_quoted = F.array(*[_field_value(F.regexp_extract(text, _SIX_FIELDS, i + 1)) for i in range(6)])
    split = c.select(
        "file_name", "line_no", "line",
        F.when(quoted & ~text.rlike(_BALANCED), F.lit("unbalanced quotes")).alias("__bad_quotes"),
        F.when(~quoted, F.split(text, ",", -1))
        .when(text.rlike(_SIX_FIELDS), six_quoted).alias("__f"))
    n = F.coalesce(F.size("__f"), F.lit(0))
    fields = split.select(
        "file_name", "line_no", "line", "__bad_quotes", (n == 6).alias("__six"),
        *[F.get(F.col("__f"), i).alias(f"__{name}") for i, name in enumerate(FIELDS)])
    typed = fields.select(
        "file_name", "line_no", "line", "__bad_quotes", "__six", "__category",
        F.when(F.col("__txn_id").rlike(_ID), F.col("__txn_id").try_cast("bigint")).alias("txn_id"),
        F.when(F.col("__account_id").rlike(_ID), F.col("__account_id").try_cast("bigint")).alias("account_id"),
        F.when(F.col("__merchant") != "", F.col("__merchant")).alias("merchant"),
        F.when(F.col("__amount").rlike(_AMOUNT), F.col("__amount").try_cast("decimal(18,2)")).alias("amount"),
        F.when(F.col("__txn_date").rlike(_DATE), F.try_to_date(F.col("__txn_date"), "yyyy-MM-dd"))
        .alias("txn_date"))
    reason = (F.when(F.col("__bad_quotes").isNotNull(), F.col("__bad_quotes"))
              .when(~F.col("__six"), F.lit("field count is not 6"))
              .when(F.col("txn_id").isNull(), F.lit("bad txn_id"))
              .when(F.col("account_id").isNull(), F.lit("bad account_id"))
              .when(F.col("__category") == "", F.lit("empty category"))
              .when(F.col("amount").isNull(), F.lit("bad amount"))
              .when(F.col("txn_date").isNull(), F.lit("bad txn_date")))
    return typed.select(
        "file_name", "line_no", "line", reason.alias("reason"), "txn_id", "account_id",
        F.col("__category").alias("category"), "merchant", "amount", "txn_date")


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines: file_name, line_no and the six exported columns."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *FIELDS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their location, text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def write_parsed(parsed: DataFrame, path: str) -> None:
    """Store every parsed line once, split into ``status=valid`` and ``status=quarantine`` folders."""
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    parsed.withColumn("status", status).write.partitionBy("status").parquet(path)


def stored_parsed(spark, path: str) -> DataFrame:
    """Parsed lines read back from :func:`write_parsed` (empty when nothing was written)."""
    schema = T.StructType(list(schemas.PARSED_LINES.fields) + [T.StructField("status", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*schemas.PARSED_LINES.fieldNames())


def load_transaction_files(txn_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse landed lines; return (valid typed rows, quarantined lines)."""
    parsed = parse_lines(txn_files)
    return valid_rows(parsed), quarantined(parsed)


def append_to_raw(valid: DataFrame, existing: DataFrame | None, path: str) -> int:
    """Append valid parsed rows to a stored raw-transactions table at ``path``; return rows appended.

    Rows take ``source_file`` = the landed file's name and ``loaded_at`` = the
    load time, and keep their ``line_no``.  Lines already in the table are
    skipped one by one: loading the same landing again adds nothing, while
    lines added to a known file and the rest of a stopped load are taken in.
    """
    rows = valid.select(*[F.col(c) for c in FIELDS], F.current_timestamp().alias("loaded_at"),
                        F.col("file_name").alias("source_file"), "line_no")
    if existing is not None:
        rows = rows.join(existing.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    rows = rows.select(*schemas.columns("raw_transactions"), "line_no").cache()
    try:
        n = rows.count()
        if n:
            rows.write.mode("append").parquet(path)
    finally:
        rows.unpersist()
    return n
