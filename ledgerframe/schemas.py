"""Declared schemas of every table the warehouse reads or writes.

Types are never inferred: money is ``decimal(18,2)`` so that sums and rounding
are exact, ids are ``bigint`` and calendar parts are ``int``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The calendar span the warehouse models: purchases outside it never reach the fact.
SPAN_START = dt.date(2023, 1, 1)
SPAN_END = dt.date(2025, 12, 31)

RAW_TRANSACTIONS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("txn_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

# The six columns an export file carries (no load metadata).
TRANSACTION_FILE_COLUMNS = ["txn_id", "account_id", "category", "merchant", "amount", "txn_date"]
TRANSACTION_FILE = T.StructType([f for f in RAW_TRANSACTIONS.fields if f.name in TRANSACTION_FILE_COLUMNS])

RAW_ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("account_type", T.StringType()),
])

MERCHANT_CATALOGUE = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
])

TXN_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("month_number", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("is_month_end", T.BooleanType()),
])

DIM_MERCHANT = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("category", T.StringType()),
])

DIM_ACCOUNT = RAW_ACCOUNTS

FCT_TRANSACTIONS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("amount", MONEY),
])

# Lines of landed files that failed parsing, with the reason.
QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Parsed rows of landed files: the location plus the six exported columns.
PARSED_TRANSACTION_LINES = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + list(TRANSACTION_FILE.fields)
)

# Every parsed landed line: location, text, reason (NULL when valid) and the typed fields.
PARSED_LINES = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
     T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
    + list(TRANSACTION_FILE.fields)
)

TABLES = {
    "raw_transactions": RAW_TRANSACTIONS,
    "raw_accounts": RAW_ACCOUNTS,
    "merchant_catalogue": MERCHANT_CATALOGUE,
    "txn_files": TXN_FILES,
    "dim_date": DIM_DATE,
    "dim_merchant": DIM_MERCHANT,
    "dim_account": DIM_ACCOUNT,
    "fct_transactions": FCT_TRANSACTIONS,
}

# Key column of each dimension.
DIMENSION_KEYS = {"dim_date": "date_id", "dim_merchant": "merchant_id", "dim_account": "account_id"}


def columns(name: str) -> list[str]:
    """Column names of a declared table, in order."""
    return TABLES[name].fieldNames()
