"""Distributed numbering, n-tile buckets, dense ranks and exact ratios against brute force."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerframe.functions.money import exact_mean, exact_ratio
from ledgerframe.operators.dedupe import first_per_key
from ledgerframe.operators.numbering import (ntile_bucket, with_dense_rank, with_previous_in_groups,
                                             with_row_number, with_row_number_in_groups)


@pytest.fixture(scope="module")
def skewed(spark):
    """One group holding a third of the rows, many small groups, ties and NULL values."""
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = 0 if i % 3 == 0 else rnd.randint(1, 300)
        v = None if i % 97 == 0 else rnd.randint(0, 50)
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id long, g long, v int").repartition(7)


@pytest.mark.parametrize("bound", [0, 10**9])
def test_global_row_number_is_a_permutation_in_order(skewed, bound):
    out = with_row_number(skewed, [F.col("v").desc_nulls_last(), F.col("id")], "rn", total_name="n",
                          max_rows=bound).toPandas()
    assert sorted(out.rn) == list(range(1, 3001)) and set(out.n) == {3000}
    ordered = out.sort_values("rn")
    key = list(zip(ordered.v.isna(), -ordered.v.fillna(0), ordered.id))
    assert key == sorted(key)


@pytest.mark.parametrize("bound", [0, 100, 10**9])
def test_group_row_number_matches_window(spark, skewed, bound):
    out = with_row_number_in_groups(skewed, ["g"], [F.col("v").desc_nulls_last(), F.col("id")], "rn", max_group_rows=bound).toPandas()
    con = duckdb.connect()
    con.register("t", skewed.toPandas())
    want = con.execute("SELECT id, row_number() OVER (PARTITION BY g ORDER BY v DESC NULLS LAST, id) AS rn FROM t") \
        .fetchdf()
    merged = out.merge(want, on="id", suffixes=("", "_want"))
    assert len(merged) == 3000 and (merged.rn == merged.rn_want).all()


def test_group_row_number_when_one_group_spans_every_range(spark):
    df = spark.range(0, 5000, numPartitions=5).select(F.lit(1).alias("g"), (F.col("id") % 17).alias("v"), "id")
    out = with_row_number_in_groups(df, ["g"], [F.col("v"), F.col("id")], "rn", max_group_rows=1000).toPandas()
    assert sorted(out.rn) == list(range(1, 5001))


@pytest.mark.parametrize("n", [1, 15, 99, 100, 101, 150, 1500])
def test_ntile_cut_matches_sql(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("pos"), F.lit(n).cast("long").alias("total"))
    got = [r.b for r in df.select(ntile_bucket(F.col("pos"), F.col("total"), 100).alias("b")).orderBy("pos").collect()]
    want = [r[0] for r in duckdb.sql(f"SELECT ntile(100) OVER (ORDER BY x) FROM range({n}) t(x) ORDER BY x").fetchall()]
    assert got == want


@pytest.mark.parametrize("bound", [0, 10**9])
def test_dense_rank_ties_and_nulls(spark, bound):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", None), ("e", 9)], "k string, v int")
    got = {r.k: r.dr for r in with_dense_rank(df, "v", "dr", max_rows=bound).collect()}
    assert got == {"e": 1, "a": 2, "b": 2, "c": 3, "d": 4}


def _half_up(x: Decimal, digits: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)


def test_exact_ratio_rounds_once(spark):
    rnd = random.Random(3)
    pairs = [(Decimal(rnd.randint(-10**9, 10**9)), Decimal(rnd.choice([-1, 1]) * rnd.randint(1, 10**7)))
             for _ in range(400)]
    pairs += [(Decimal(-3989), Decimal(4000)), (Decimal(1), Decimal(8)), (Decimal(-1), Decimal(8)),
              (Decimal(5), Decimal(2000))]
    df = spark.createDataFrame(pairs, "a decimal(28,0), b decimal(27,0)")
    got = df.select("a", "b", exact_ratio(F.col("a"), F.col("b"), 2, factor=100).alias("r")).collect()
    for r in got:
        assert r.r == _half_up(Decimal(100) * r.a / r.b, 2), (r.a, r.b)


def test_exact_mean_of_money(spark):
    values = [Decimal("0.01"), Decimal("0.02"), Decimal("0.02")]
    df = spark.createDataFrame([(v,) for v in values], "x decimal(18,2)")
    r = df.agg(F.sum("x").alias("s"), F.count("x").alias("n")).select(
        exact_mean(F.col("s"), F.col("n"), 6).alias("m6"), exact_mean(F.col("s"), F.col("n"), 0).alias("m0")).first()
    assert r.m6 == Decimal("0.016667") and r.m0 == 0


def test_first_per_key_prefers_earliest_then_nulls_first(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 1, "z"), (1, 1, None), (2, 5, "a")], "k int, t int, s string")
    got = {r.k: (r.t, r.s) for r in first_per_key(df, ["k"], ["t"]).collect()}
    assert got == {1: (1, None), 2: (5, "a")}


@pytest.mark.parametrize("bound", [0, 100, 10**9])
def test_previous_in_groups_matches_lag(spark, skewed, bound):
    out = with_previous_in_groups(skewed, ["g"], [F.col("v").asc_nulls_last(), F.col("id")], "v", "prev", max_group_rows=bound).toPandas()
    con = duckdb.connect()
    con.register("t", skewed.toPandas())
    want = con.execute("SELECT id, lag(v) OVER (PARTITION BY g ORDER BY v ASC NULLS LAST, id) AS prev FROM t").fetchdf()
    merged = out.merge(want, on="id", suffixes=("", "_want"))
    assert len(merged) == 3000
    assert ((merged.prev == merged.prev_want) | (merged.prev.isna() & merged.prev_want.isna())).all()


def test_previous_in_groups_across_every_range(spark):
    df = spark.range(0, 4000, numPartitions=6).select(F.lit(1).alias("g"), F.col("id"))
    out = {r.id: r.prev for r in with_previous_in_groups(df, ["g"], [F.col("id")], "id", "prev", max_group_rows=1000).collect()}
    assert out[0] is None and all(out[i] == i - 1 for i in range(1, 4000))


def test_a_large_group_without_a_key_is_numbered_too(spark):
    df = spark.createDataFrame([(None, i) for i in range(50)] + [(1, i) for i in range(3)], "g int, id int")
    out = with_row_number_in_groups(df, ["g"], ["id"], "rn", max_group_rows=10).collect()
    assert len(out) == 53 and all(r.rn == r.id + 1 for r in out)
