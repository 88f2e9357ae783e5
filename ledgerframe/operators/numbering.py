"""Row numbers, ranks and n-tiles that never gather a whole table or a hot
group into one task.

A window with no ``partitionBy`` (a global ``row_number``/``ntile``) runs on a
single partition, and a window partitioned by account sends the hot account,
which can hold a large share of all rows, to a single task.  These operators
instead sort the data into ranges (``orderBy`` samples the key and range
partitions it), freeze that layout with ``checkpoint()`` so a retried task sees
the same partitions, number rows inside each range, and add per-range offsets
from a table with one row per partition.  That table is the only thing
broadcast, and its size is bounded by the partition count, not the data.

Positions come from ``monotonically_increasing_id``: the partition index sits
in the upper 31 bits and the row's position inside the partition in the lower
33 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.operators.joins import broadcast_if_small
from ledgerframe.operators.spread import tasks_for
from ledgerframe.session import stored

_POS = "__lf_pos"
_PART = "__lf_part"
_IDX = "__lf_idx"
_LOCAL = "__lf_local"
_MASK = (1 << 33) - 1
# Largest table, in rows, numbered by a single-partition window.
DEFAULT_TABLE_ROWS = 1_000_000
# Largest group, in rows, that a window handles in one task.
DEFAULT_GROUP_ROWS = 1_000_000


def _ordered_positions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort into ranges, tag each row with its position, and cut lineage."""
    frozen = stored(df.orderBy(*order).withColumn(_POS, F.monotonically_increasing_id()))
    # Fresh attribute ids, so the result can be joined back to its own source.
    frozen = frozen.select(*[F.col(c).alias(c) for c in frozen.columns])
    return (frozen.withColumn(_PART, F.shiftright(F.col(_POS), 33))
            .withColumn(_IDX, F.col(_POS).bitwiseAND(F.lit(_MASK)))
            .drop(_POS))


def with_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_number",
                    total_name: str | None = None, max_rows: int = DEFAULT_TABLE_ROWS) -> DataFrame:
    """Add ``name`` = 1..N in the total order ``order``; optionally ``total_name`` = N.

    Rows that tie on every ``order`` key get consecutive numbers in an
    unspecified order, as with ``row_number``.  The rows are stored first, so
    counting, sampling and sorting them does not repeat the work behind them.
    A table of at most ``max_rows`` rows is numbered by one window in one task;
    larger ones by sorted ranges, so no task sees more than one range.  The
    window path is repeatable when the order keys are unique.
    """
    df = stored(df)
    if max_rows:
        n = df.count()
        if n <= max_rows:
            out = df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
            return out.withColumn(total_name, F.lit(n).cast("long")) if total_name else out
    ranged = _ordered_positions(df, order)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__lf_n"))
    offsets = sizes.select(
        _PART,
        (F.sum("__lf_n").over(Window.orderBy(_PART)) - F.col("__lf_n")).alias("__lf_offset"),
        F.sum("__lf_n").over(Window.partitionBy()).alias("__lf_total"),
    )
    out = ranged.join(F.broadcast(offsets), _PART).withColumn(
        name, F.col("__lf_offset") + F.col(_IDX) + F.lit(1))
    if total_name:
        out = out.withColumn(total_name, F.col("__lf_total"))
    return out.drop(_PART, _IDX, "__lf_offset", "__lf_total")


def _by_group_size(df: DataFrame, keys: Sequence[str], max_group_rows: int, small: Callable[[DataFrame], DataFrame],
                   large: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of groups up to ``max_group_rows`` through ``small``, those of larger groups through ``large``.

    Rows are counted per group first, which combines map-side and reads the keys
    only.  Small groups are dealt out in ranges of keys, each whole in one of
    them, and the more rows there are, the more ranges.
    """
    if not max_group_rows:
        return large(df)
    names = [f"__lf_key{at}" for at in range(len(keys))]
    counts = df.groupBy(*[F.col(key).alias(name) for key, name in zip(keys, names)]).agg(F.count(F.lit(1)).alias("__lf_n"))
    sizes = counts.agg(F.coalesce(F.sum("__lf_n"), F.lit(0)).alias("rows"), F.max("__lf_n").alias("largest")).first()
    tasks = tasks_for(df.sparkSession, sizes["rows"])
    if (sizes["largest"] or 0) <= max_group_rows:
        return small(df.repartitionByRange(tasks, *keys))
    hot = broadcast_if_small(stored(counts.where(F.col("__lf_n") > max_group_rows).select(*names)))
    same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(name)) for key, name in zip(keys, names)])
    return small(df.join(hot, same, "left_anti").repartitionByRange(tasks, *keys)).unionByName(large(df.join(hot, same, "left_semi")))


def with_row_number_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str = "row_number",
                              max_group_rows: int = DEFAULT_GROUP_ROWS) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... within each group of ``keys``, in ``order``, for groups of any size.

    A window numbers groups of at most ``max_group_rows`` rows; only larger
    ones are sorted into ranges and spread over many tasks.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return _by_group_size(df, keys, max_group_rows, lambda rows: rows.withColumn(name, F.row_number().over(window).cast("long")),
                          lambda rows: _number_in_ranges(rows, keys, order, name))


def _number_in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str) -> DataFrame:
    """Row numbers within groups that may span many sorted ranges.

    Rows are range-sorted by keys then order, each (range, group) piece is
    numbered locally, and a group that continues from earlier ranges adds the
    rows it had there: a running sum over one row per range.
    """
    ranged = _ordered_positions(df, [*keys, *order])
    local = ranged.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PART, *keys).orderBy(_IDX)))
    group = F.struct(*[F.col(k) for k in keys])
    bounds = local.groupBy(_PART).agg(
        F.min_by(group, _IDX).alias("__lf_first"),
        F.max_by(group, _IDX).alias("__lf_last"),
        F.max_by(F.col(_LOCAL), _IDX).alias("__lf_last_n"),
    )
    # A group ends range after range until it is over, so its rows so far are a running sum over those ranges.
    so_far = F.sum("__lf_last_n").over(Window.partitionBy("__lf_last").orderBy(_PART))
    before = Window.orderBy(_PART)
    per_part = bounds.withColumn("__lf_so_far", so_far).select(
        _PART, "__lf_first",
        F.when(F.lag("__lf_last").over(before).eqNullSafe(F.col("__lf_first")), F.lag("__lf_so_far").over(before))
        .alias("__lf_carry"))
    out = local.join(F.broadcast(per_part), _PART).withColumn(
        name,
        F.col(_LOCAL) + F.when(group.eqNullSafe(F.col("__lf_first")), F.coalesce("__lf_carry", F.lit(0)))
        .otherwise(F.lit(0)),
    )
    return out.drop(_PART, _IDX, _LOCAL, "__lf_first", "__lf_carry")


def with_previous_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str, name: str,
                            max_group_rows: int = DEFAULT_GROUP_ROWS) -> DataFrame:
    """Add ``name`` = ``value`` of the previous row in the same group of ``keys``, in ``order`` (NULL for the first).

    A window serves groups of at most ``max_group_rows`` rows; only larger ones
    are sorted into ranges and spread over many tasks.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return _by_group_size(df, keys, max_group_rows, lambda rows: rows.withColumn(name, F.lag(value).over(window)),
                          lambda rows: _previous_in_ranges(rows, keys, order, value, name))


def _previous_in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """The previous row's ``value`` within groups that may span many sorted ranges.

    Inside each sorted range the previous row is a local ``lag``; the first row
    of a range takes the last row of the preceding non-empty range when both
    belong to the same group.  No join of the data with itself is needed.
    """
    ranged = _ordered_positions(df, [*keys, *order])
    group = F.struct(*[F.col(k) for k in keys])
    piece = Window.partitionBy(_PART, *keys).orderBy(_IDX)
    local = ranged.withColumn("__lf_prev", F.lag(F.col(value)).over(piece)) \
        .withColumn("__lf_first", F.row_number().over(piece) == 1)
    ends = ranged.groupBy(_PART).agg(
        F.min_by(group, _IDX).alias("__lf_first_key"),
        F.max_by(group, _IDX).alias("__lf_last_key"),
        F.max_by(F.col(value), _IDX).alias("__lf_last_value"))
    before = Window.orderBy(_PART)
    carry = ends.select(
        _PART, "__lf_first_key",
        F.lag("__lf_last_key").over(before).alias("__lf_prev_key"),
        F.lag("__lf_last_value").over(before).alias("__lf_prev_value"))
    carry = carry.where(F.col("__lf_prev_key").eqNullSafe(F.col("__lf_first_key"))).select(
        _PART, "__lf_first_key", "__lf_prev_value")
    joined = local.join(F.broadcast(carry), _PART, "left")
    from_before = F.col("__lf_first") & group.eqNullSafe(F.col("__lf_first_key"))
    out = joined.withColumn(name, F.when(from_before, F.col("__lf_prev_value")).otherwise(F.col("__lf_prev")))
    return out.drop(_PART, _IDX, "__lf_prev", "__lf_first", "__lf_first_key", "__lf_prev_value")


def with_dense_rank(df: DataFrame, value: str, name: str = "dense_rank", descending: bool = True,
                    max_rows: int = DEFAULT_TABLE_ROWS) -> DataFrame:
    """Dense rank of ``value`` over the whole table (equal values share a rank; NULL ranks last).

    The table is stored first, because its values are ranked and then joined back to it.
    """
    df = stored(df)
    level = F.col("__lf_level")
    order = level.desc_nulls_last() if descending else level.asc_nulls_last()
    levels = with_row_number(df.select(F.col(value).alias("__lf_level")).distinct(), [order], name, max_rows=max_rows)
    return df.join(levels, F.col(value).eqNullSafe(F.col("__lf_level"))).drop("__lf_level")


def ntile_bucket(row_number: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based position among ``total`` ordered rows, as ``ntile`` cuts them.

    The first ``total % buckets`` buckets hold one row more than the rest; with
    fewer rows than buckets every row is its own bucket.
    """
    q = _div(total, F.lit(buckets))
    rem = total - q * F.lit(buckets)
    big = rem * (q + F.lit(1))
    return F.when(row_number <= big, _div(row_number - 1, q + 1) + 1).otherwise(
        rem + _div(row_number - big - 1, q) + 1).cast("int")


def _div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero."""
    return F.call_function("div", a, b)
