"""Formatting preference pairs: two conversations that share a beginning.

The longest common prefix of turns is rendered once as the prompt.  What
follows in the chosen and in the rejected conversation becomes a completion
with a mask of the characters to learn from: what the assistant says and the
mark that ends its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURNS = "array<struct<turn:bigint,role:string,text:string>>"


def _render(turn: Column) -> Column:
    """Header, text and end mark of a turn.  Marks inside texts are parted, so that a text cannot open or end a turn."""
    def plain(value: Column) -> Column:
        return F.replace(F.coalesce(value, F.lit("")), F.lit("<|"), F.lit("< |"))

    return F.struct(F.concat(F.lit("<|"), plain(turn["role"]), F.lit("|>\n")).alias("header"),
                    F.concat(plain(turn["text"]), F.lit("<|end|>")).alias("body"), F.lit("\n").alias("after"),
                    F.coalesce(turn["role"] == "assistant", F.lit(False)).alias("learned"))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(turn["header"], turn["body"], turn["after"])), "")


def _mask(turns: Column) -> Column:
    """Start and end, in characters, of what is learned from; ends are exclusive."""
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + F.length(turn["after"])).alias("at"),
                        F.when(turn["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, nothing, step, lambda state: state["spans"])


def format_preferences(turns: DataFrame, pair: str = "pair_id") -> DataFrame:
    """One row for each pair: ``prompt``, ``chosen``, ``rejected`` and their masks.

    ``turns`` has the pair's key, ``side`` (chosen or rejected), ``turn``,
    ``role`` and ``text``; other columns are ignored.  Turns are taken in order
    of their number, then role and text; turns repeated whole count once, null
    roles and texts are empty.  ``n_shared`` is the number of common turns.  A
    side without turns of its own has an empty completion, so equal or missing
    sides can be told by it.  Rows without a pair or a known side are left out.
    """
    def side(name: str) -> Column:
        turn = F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").alias("role"), F.col("text").alias("text"))
        return F.array_sort(F.collect_set(F.when(F.col("side") == name, turn))).cast(_TURNS).alias(name)

    pairs = turns.where(F.col(pair).isNotNull() & F.col("side").isin("chosen", "rejected")).groupBy(pair).agg(
        side("chosen"), side("rejected"))
    equal = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])
                       & a.isNotNull() & b.isNotNull())
    longest = F.greatest(F.size("chosen"), F.size("rejected"))
    first_difference = F.array_position(equal, False)
    cut = pairs.withColumn("n_shared", F.when(first_difference > 0, first_difference - 1).otherwise(longest).cast("int"))

    def after(name: str) -> Column:
        return F.transform(F.slice(name, F.col("n_shared") + 1, F.greatest(F.size(name) - F.col("n_shared"), F.lit(0))), _render)

    rendered = cut.select(pair, "n_shared", _joined(F.transform(F.slice("chosen", F.lit(1), F.col("n_shared")), _render)).alias("prompt"),
                          after("chosen").alias("chosen"), after("rejected").alias("rejected"))
    return rendered.select(pair, "n_shared", "prompt", _joined(F.col("chosen")).alias("chosen"), _mask(F.col("chosen")).alias("chosen_mask"),
                           _joined(F.col("rejected")).alias("rejected"), _mask(F.col("rejected")).alias("rejected_mask"))
