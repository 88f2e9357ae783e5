"""Double charges, unusual purchases, drivers of change, withdrawals, shared copies and suggested categories, on made-up rows."""

from __future__ import annotations

import datetime as dt
import hmac
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.plans import categorize, patterns, sharing, withdrawals
from ledgerframe.plans.warehouse import build_warehouse

D = dt.date
LOADED = dt.datetime(2024, 2, 1)


def transactions(spark, rows):
    """(txn_id, account_id, category, merchant, amount, date[, file]) rows as raw transactions."""
    return spark.createDataFrame(
        [(i, account, category, merchant, None if amount is None else Decimal(amount), date, LOADED, *(file or ["f.csv"]))
         for i, account, category, merchant, amount, date, *file in rows], schemas.RAW_TRANSACTIONS)


def cafe(i, day, amount="5.00", account=1):
    return (i, account, "dining", "Cafe", amount, D(2024, 1, 1) + dt.timedelta(days=day))


def test_charges_repeat_the_latest_equal_one(spark):
    rows = [cafe(1, 0), cafe(2, 0), cafe(3, 0), cafe(3, 0),  # three on one day, one of them delivered twice
            cafe(4, 3), cafe(5, 7),                          # three days later, and four
            cafe(6, 20), cafe(6, 21), cafe(6, 22), cafe(7, 19),  # an id that stands on several days repeats another id only
            cafe(8, 0, "6.00"), cafe(9, 0, account=2)]
    found = patterns.double_charges(transactions(spark, rows)).collect()
    assert Counter((r.txn_id, r.txn_date.day - 1, r.earlier_txn_id, r.earlier_date.day - 1) for r in found) == Counter(
        [(2, 0, 1, 0), (3, 0, 2, 0), (4, 3, 3, 0), (6, 20, 7, 19), (6, 21, 7, 19), (6, 22, 7, 19)])


@pytest.mark.parametrize("max_days", [0, 1, 3])
def test_charges_are_compared_across_blocks_of_days(spark, max_days):
    rows = [cafe(i, i * max_days) for i in range(100)]
    found = {r.txn_id: r.earlier_txn_id for r in patterns.double_charges(transactions(spark, rows), max_days).collect()}
    assert found == {i: i - 1 for i in range(1, 100)}


def test_typical_amounts_are_exact_medians(spark):
    rows = [cafe(i, i, amount) for i, amount in enumerate(["1.00"] * 5 + ["1.01"] * 4 + ["10.05", "10.06", "10.06"])]
    found = patterns.unusual_transactions(transactions(spark, rows + rows[-1:]), min_purchases=12).collect()
    assert found == []  # the median is 1.01
    rows[5] = cafe(5, 5, "1.00")
    for bound in (1 << 20, 0):
        found = patterns.unusual_transactions(transactions(spark, rows + rows[-1:]), min_purchases=12, broadcast_bytes=bound).collect()
        assert sorted((r.txn_id, r.typical_amount) for r in found) == [(10, Decimal("1.005")), (11, Decimal("1.005"))]
    assert patterns.unusual_transactions(transactions(spark, rows), min_purchases=13).isEmpty()


@pytest.mark.parametrize("key", [b"made up for this test", b"k" * 100])
def test_shared_copies_hide_accounts_and_rare_merchants(spark, scratch, key):
    rows = [(i, i, "dining", "Cafe", "2.50", D(2024, 1, 9)) for i in range(5)]
    rows += [(9, 1, "dining", "Corner", "-2.50", D(2024, 1, 9)), (10, None, "hobby", "Cafe", None, None), (11, 7, None, "Cafe", "1.49", D(2024, 2, 1))]
    rows += [(i, i, None, "Kiosk", "1.00", D(2024, 1, 1)) for i in range(20, 25)] + rows[:1]

    def code(account):
        return account if account is None else hmac.new(key, str(account).encode(), "sha256").hexdigest()

    expected = [(code(i), D(2024, 1, 1), "dining", "Cafe", 3) for i in (0, 0, 1, 2, 3, 4)] + [(code(i), D(2024, 1, 1), None, "Kiosk", 1) for i in range(20, 25)]
    expected += [(code(1), D(2024, 1, 1), "dining", None, -3), (None, None, None, None, None), (code(7), D(2024, 2, 1), None, None, 1)]
    sharing.publish_shareable_transactions(transactions(spark, rows[:1]), key, scratch)
    found = sharing.publish_shareable_transactions(transactions(spark, rows), key, scratch)
    assert Counter(tuple(r) for r in found.collect()) == Counter(expected)


def test_categories_held_back_are_found_again(spark, data_dir):
    raw, catalogue = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("raw_transactions", "merchant_catalogue"))
    listed = [r.category for r in catalogue.select("category").distinct().collect()]
    held = F.col("category").isin(listed) & (F.crc32(F.col("txn_id").cast("string").cast("binary")) % 10 == 3)
    hidden = raw.withColumn("category", F.when(~held, F.col("category")))
    found = categorize.categorize_transactions(hidden, catalogue)
    assert found.count() == hidden.where("category is null").count()
    assert found.where(~F.coalesce(F.col("suggested_category").isin(listed), F.lit(False))).isEmpty()

    known = hidden.where(F.col("category").isin(listed)).toPandas()
    digits = known.amount.map(lambda x: None if x is None else len(str(abs(int(x)))))
    guess = known.groupby([known.merchant.fillna("?"), digits.fillna(0)]).category.agg(lambda names: names.mode()[0]).to_dict()
    truth = raw.where(held).select("txn_id", "category").distinct()
    judged = found.join(truth, "txn_id").withColumnRenamed("category", "truth").toPandas()
    plain = [guess.get((r.merchant or "?", 0 if r.amount is None else len(str(abs(int(r.amount)))))) for r in judged.itertuples()]
    assert (judged.suggested_category == judged.truth).mean() >= (judged.truth == plain).mean() - 0.01


def test_suggestions_fall_back_step_by_step(spark):
    known = [(1, 1, "rent", "Home", "900.00", D(2024, 1, 1)), (2, 1, "dining", "Cafe", "9.00", D(2024, 1, 1)), (3, 1, "dining", "Cafe", "8.00", D(2024, 1, 1)),
             (4, 1, "utilities", "Cafe", "80.00", D(2024, 1, 1)), (5, 1, "Rent", "Cafe", "9.00", D(2024, 1, 1))]
    asked = [(10, 1, None, "Cafe", "-7.00", D(2024, 1, 1)), (11, 1, None, " CAFE", "70.00", D(2024, 1, 1)), (12, 1, None, "cafe", "7000.00", D(2024, 1, 1)),
             (13, 1, None, "New", "100.00", D(2024, 1, 1)), (14, 1, None, None, None, None), (14, 1, None, None, None, None)]
    catalogue = spark.createDataFrame([("rent", "Home"), ("dining", "Cafe"), ("utilities", "Grid")], schemas.MERCHANT_CATALOGUE)
    found = categorize.categorize_transactions(transactions(spark, known + asked), catalogue).collect()
    assert sorted((r.txn_id, r.suggested_category) for r in found) == [
        (10, "dining"), (11, "utilities"), (12, "dining"), (13, "rent"), (14, "dining"), (14, "dining")]
    alone = categorize.categorize_transactions(transactions(spark, asked), catalogue).collect()
    assert {r.suggested_category for r in alone} == {"dining"}
