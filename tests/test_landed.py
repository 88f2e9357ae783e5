"""The landed-file parser against a small reference implementation in Python."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from ledgerframe import schemas
from ledgerframe.sources.landed import LOADED, load_transaction_files

HEADER = "txn_id,account_id,category,merchant,amount,txn_date"

# Invented export lines, made up for this test, including deliberately broken ones.
LINES = [
    ("a.csv", ["﻿" + HEADER,
               "1,10,groceries,Maple Basket Market,12.50,2024-01-02",
               '2,10,dining,"Mo\'s ""Best"", Shawarma",7.05,2024-01-03\r',
               "",
               "3,10,dining,,4,2024-01-03",
               "3,10,dining,,4,2024-01-03",
               "4,10,transport,Taxi,\"1,234.50\",2024-01-04",
               "5,10,transport,Taxi,N/A,2024-01-04",
               "6,10,transport,Taxi, 5.00,2024-01-04",
               "7,10,transport,Taxi,-5,2024-01-04",
               "8,10,transport,Taxi,5.005,2024-01-04",
               "9,10,transport,Taxi,5.00,2024-02-30",
               "10,10,transport,Taxi,5.00,04/01/2024",
               "11,,transport,Taxi,5.00,2024-01-04",
               "12,10,transport,Taxi,5.00",
               "13,10,transport,Taxi,5.00,2024-01-04,extra",
               "TX14,10,transport,Taxi,5.00,2024-01-04",
               "15,10,TRANSPORT,Ｔａｘｉ,5.00,2024-01-04",
               "99999999999999999999,10,transport,Taxi,5.00,2024-01-04",
               "16,10,,Taxi,5.00,2024-01-04",
               '17,10,dining,"",5.00,2024-01-05',
               "18,10,dining,Cafe,12345678901234567.00,2024-01-05",
               ]),
    ("b.csv", [HEADER + "\r", "19,11,rent,Landlord,-1500,2024-03-01\r", "\r"]),
]


def reference_parse(file_name: str, line_no: int, line: str):
    """Split at commas outside quotes, then validate; None for skipped or invalid lines."""
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 or text == "":
        return None
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    if quoted or len(fields) != 6:
        return None
    vals = []
    for f in fields:
        f = re.sub(r'"((?:[^"]|"")*)"', r"\1", f)
        vals.append(f.replace('""', '"'))
    tid, aid, cat, mer, amt, day = vals
    if not (re.fullmatch(r"[0-9]+", tid) and int(tid) < 2**63 and re.fullmatch(r"[0-9]+", aid) and int(aid) < 2**63):
        return None
    if cat == "" or not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", amt) or abs(Decimal(amt)) >= Decimal(10) ** 16:
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        return None
    try:
        d = dt.date.fromisoformat(day)
    except ValueError:
        return None
    return (file_name, line_no, int(tid), int(aid), cat, mer or None, Decimal(amt).quantize(Decimal("0.01")), d)


def test_parser_matches_reference(spark):
    rows = [(f, i + 1, line) for f, lines in LINES for i, line in enumerate(lines)]
    valid, bad = load_transaction_files(spark.createDataFrame(rows, schemas.TXN_FILES))
    want = sorted(filter(None, (reference_parse(*r) for r in rows)), key=lambda r: (r[0], r[1]))
    got = sorted((tuple(r) for r in valid.collect()), key=lambda r: (r[0], r[1]))
    assert got == want
    assert valid.schema == schemas.PARSED_TRANSACTION_LINES
    by_line = {r[2]: r for r in got}
    assert by_line[2][5] == 'Mo\'s "Best", Shawarma'
    assert by_line[3][5] is None and by_line[17][5] is None
    data_lines = sum(1 for _, i, line in rows if i != 1 and (line[:-1] if line.endswith("\r") else line) != "")
    assert valid.count() + bad.count() == data_lines
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons[7] == "bad amount" and reasons[12] == "bad txn_date" and reasons[17] == "bad txn_id"
    assert reasons[15] == reasons[16] == "field count is not 6"


def test_parser_on_landed_tables(spark, data_dir):
    from ledgerframe.sources.tables import read_tables_dir

    lines = read_tables_dir(spark, f"{data_dir}/sf0.01", "txn_files")
    rows = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    valid, _ = load_transaction_files(lines)
    want = sorted(filter(None, (reference_parse(*r) for r in rows)), key=lambda r: (r[0], r[1]))
    got = sorted((tuple(r) for r in valid.collect()), key=lambda r: (r[0], r[1]))
    assert got == want


def test_append_to_raw_loads_each_file_once(spark, scratch):
    from ledgerframe.sources.landed import append_to_raw

    rows = [(f, i + 1, line) for f, lines in LINES for i, line in enumerate(lines)]
    valid, _ = load_transaction_files(spark.createDataFrame(rows, schemas.TXN_FILES))
    path = f"{scratch}/raw"
    first = append_to_raw(valid, None, path)
    table = spark.read.schema(LOADED).parquet(path)
    assert first == valid.count() and table.count() == first
    assert append_to_raw(valid, table, path) == 0
    assert spark.read.schema(LOADED).parquet(path).count() == first


def test_empty_landing_loads_nothing(spark, scratch):
    from ledgerframe.sources.landed import parse_lines, stored_parsed, valid_rows, write_parsed

    empty = spark.createDataFrame([], schemas.TXN_FILES)
    write_parsed(parse_lines(empty), f"{scratch}/parsed")
    assert valid_rows(stored_parsed(spark, f"{scratch}/parsed")).count() == 0


def test_parser_on_random_lines(spark):
    import random

    rnd = random.Random(11)
    pieces = ["12", "0", "007", "-", ".", "5.25", ",", ",", ",", '"', '""', " ", "\r", "a", "Ｔ", "2024-01-31",
              "2024-02-30", "99999999999999999999", "x,y", "TX1", ""]

    def good_line():
        fields = [str(rnd.randint(0, 10**6)), str(rnd.randint(0, 10**4)), rnd.choice(["rent", "", "Dining"]),
                  rnd.choice(["Cafe", "", '"Mo\'s ""Best"""', '"a,b"', "Big Ember Grill"]),
                  rnd.choice(["12.5", "-3", "1.234", "N/A", " 4.00", "0.00"]),
                  rnd.choice(["2024-01-31", "2024-02-29", "2023-02-29", "31/01/2024", "2025-12-31"])]
        return ",".join(fields) + rnd.choice(["", "\r"])

    def noise_line():
        return "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 14)))

    lines = [good_line() if rnd.random() < 0.6 else noise_line() for _ in range(3000)]
    rows = [("fuzz.csv", 1, HEADER)] + [("fuzz.csv", i + 2, line) for i, line in enumerate(lines)]
    valid, bad = load_transaction_files(spark.createDataFrame(rows, schemas.TXN_FILES))
    want = sorted(filter(None, (reference_parse(*r) for r in rows)), key=lambda r: r[1])
    got = sorted((tuple(r) for r in valid.collect()), key=lambda r: r[1])
    assert got == want
    non_empty = sum(1 for _, n, line in rows if n != 1 and (line[:-1] if line.endswith("\r") else line) != "")
    assert len(got) + bad.count() == non_empty
