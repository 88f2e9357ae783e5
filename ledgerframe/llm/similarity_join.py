"""Near-duplicate documents: a join on the Jaccard similarity of word shingles.

The join is a search by required overlap.  Two shingle sets are similar enough
only if they share at least T shingles, so each document is a query against
inverted lists of the documents around it: the lists of its rarer shingles are
merged and counted, the few longest lists are never merged but probed by
binary search for the candidates that can still reach T, and those that do are
checked exactly.

Three steps keep that search local and its input small.  Documents with equal
shingle sets are one class and only one of them is searched.  Classes that
agree in any of 48 groups of four minimum hashes are one family; a pair at the
similarity bound shares no group with probability 1e-8, and families are
searched whole.  A family too large for one task is dealt into parts that all
hold the same few members, which ties the parts' links together; what is then
not yet linked to the family's largest component is searched in every part
that holds a member sharing one of its groups, by blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ledgerframe.llm.components import connected_components
from ledgerframe.llm.frames import map_batches, staged
from ledgerframe.llm.wordhash import WordText

_GROUPS, _GROUP_HASHES = 48, 4
_random = np.random.Generator(np.random.PCG64(3))
_FACTORS, _MASKS = (_random.integers(0, 1 << 32, _GROUPS * _GROUP_HASHES, dtype=np.uint32) for _ in range(2))
_FACTORS |= np.uint32(1)
_GROUP_FACTORS = _random.integers(1, 1 << 63, _GROUP_HASHES, dtype=np.uint64) | np.uint64(1)
_GROUP_OFFSETS = _random.integers(1, 1 << 63, _GROUPS, dtype=np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct fingerprints of the word runs of a text; a shorter text is one run, an empty one has none."""
    found = WordText((text or "").encode().lower())
    if 0 < found.count < words:
        return found.spans(np.array([0]), np.array([found.count]))
    return np.unique(found.windows(words))


def minimum_groups(shingles: np.ndarray) -> np.ndarray:
    """One value for each group of minimum hashes of a set that is not empty."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(low), 2048):
        np.minimum(least, ((low[start:start + 2048, None] ^ _MASKS) * _FACTORS).min(axis=0), out=least)
    return (least.reshape(_GROUPS, _GROUP_HASHES) * _GROUP_FACTORS).sum(axis=1, dtype=np.uint64) ^ _GROUP_OFFSETS


class OverlapSearch:
    """Inverted lists of some shingle sets, searched for sets that overlap a query enough."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sizes, self.percent = np.array([len(s) for s in sets], int), percent
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        order = np.argsort(shingles, kind="stable")
        self.owners, ordered = owners[order], shingles[order]
        self.starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, int)
        self.shingles = ordered[self.starts]
        self.ends = np.r_[self.starts[1:], len(ordered)] if len(ordered) else self.starts

    def similar(self, query: np.ndarray) -> np.ndarray:
        """The sets whose similarity to the query is at least the bound."""
        none = np.zeros(0, int)
        if not len(query) or not len(self.shingles):
            return none
        at = np.searchsorted(self.shingles, query)
        at = at[(at < len(self.shingles)) & (self.shingles[np.minimum(at, len(self.shingles) - 1)] == query)]
        needed = -(-self.percent * len(query) // 100)
        if len(at) < needed:
            return none
        lengths = self.ends[at] - self.starts[at]
        by_length = at[np.argsort(lengths, kind="stable")]
        # Probing a long list costs a logarithm of its length for each candidate, merging it costs its length.
        probed = min(needed - 1, int(needed / (0.01 * math.log2(lengths.max() + 1) + 1)))
        merged, long = by_length[:len(at) - probed], by_length[len(at) - probed:]
        lists = np.concatenate([self.owners[a:b] for a, b in zip(self.starts[merged], self.ends[merged])])
        counts = np.bincount(lists, minlength=len(self.sizes))
        candidates = np.flatnonzero(counts >= max(1, needed - probed))
        shared = counts[candidates]
        for number, one in enumerate(long[::-1], 1):
            if not len(candidates):
                return none
            owners = self.owners[self.starts[one]:self.ends[one]]
            place = np.minimum(np.searchsorted(owners, candidates), len(owners) - 1)
            shared = shared + (owners[place] == candidates)
            able = shared + probed - number >= needed
            candidates, shared = candidates[able], shared[able]
        union = len(query) + self.sizes[candidates] - shared
        return candidates[100 * shared >= self.percent * union]


def _linked(words: int, percent: int):
    """Links that tie the sets of one part together: a spanning forest, never all pairs."""

    def search(table: pa.Table) -> pa.Table:
        nodes, asks = table.column("node").to_pylist(), table.column("asks").to_pylist()
        holds = table.column("holds").to_pylist()
        sets = [np.frombuffer(data, np.uint64) for data in table.column("shingles").to_pylist()]
        held = [row for row, is_held in enumerate(holds) if is_held]
        index = OverlapSearch([sets[row] for row in held], percent)
        above = list(range(len(nodes)))

        def top(row: int) -> int:
            while above[row] != row:
                above[row] = above[above[row]]
                row = above[row]
            return row

        left, right = [], []
        for row, is_asking in enumerate(asks):
            for other in index.similar(sets[row]) if is_asking else ():
                a, b = top(row), top(held[other])
                if a != b:
                    above[max(a, b)] = min(a, b)
                    left.append(nodes[row]), right.append(nodes[held[other]])
        kind = table.schema.field("node").type
        return pa.table({"a": pa.array(left, kind), "b": pa.array(right, kind)})

    return search


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75, part_documents: int = 2000,
                    part_shingles: int = 2_000_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of each row with ``n_shingles`` and ``component_id``, the smallest key its links reach.

    Letters A to Z count as lower case and only white space parts words.
    Documents link when ``percent`` of their united shingles are shared.  Texts
    that are null or have no words have no shingles and link with nothing.
    Rows that share a key count as one document with several texts; rows
    without a key keep their shingle count and have no component.
    """
    source = docs.select(F.col(key).alias("node"), F.col(text).alias("text"))
    node_type = source.schema["node"].dataType.simpleString()

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, prints, groups = [], [], []
        for value in batch.column("text").to_pylist():
            shingles = shingle_set(value, words)
            sizes.append(len(shingles))
            order = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64)
            prints.append((int(shingles.sum().view(np.int64)), int((shingles * order).sum().view(np.int64))))
            groups.append(minimum_groups(shingles).view(np.int64) if len(shingles) else None)
        first, second = (pa.array(column, pa.int64()) for column in zip(*prints))
        return pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(sizes, pa.int64()), first, second, pa.array(groups, pa.list_(pa.int64()))],
            ["node", "n_shingles", "print_1", "print_2", "groups"])

    described = staged(map_batches(
        source, describe, f"node {node_type}, n_shingles long, print_1 long, print_2 long, groups array<long>"))
    prints = ["print_1", "print_2", "n_shingles"]
    classes = described.where("n_shingles > 0 and node is not null").groupBy(*prints).agg(
        F.min("node").alias("class"), F.first("groups").alias("groups"))

    shared = classes.select(F.explode("groups").alias("group"), "class")
    centres = shared.groupBy("group").agg(F.min("class").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = shared.join(centres, "group").where("class <> centre").select(F.col("class").alias("a"), F.col("centre").alias("b"))
    families = connected_components(near).withColumnRenamed("component", "family")
    links = _search_families(source, families, described, words, percent, part_documents, part_shingles)

    same = described.where("n_shingles > 0 and node is not null").join(classes.drop("groups"), prints).select(
        F.col("node").alias("a"), F.col("class").alias("b"))
    components = connected_components(same.union(links))
    return described.join(components, "node", "left").select(
        F.col("node").alias(key), "n_shingles", F.coalesce("component", "node").alias("component_id"))


def _search_families(source: DataFrame, families: DataFrame, described: DataFrame, words: int, percent: int,
                     part_documents: int, part_shingles: int) -> DataFrame:
    members = staged(families.join(described.groupBy("node").agg(F.sum("n_shingles").alias("n")), "node"))
    total = members.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    fills = F.ceil(F.greatest(F.count(F.lit(1)) / part_documents, F.sum("n") / part_shingles)).cast("int")
    together = 1 + max(total[0] // part_shingles, total[1] // part_documents)
    parts = members.groupBy("family").agg(F.count(F.lit(1)).alias("size"), fills.alias("parts"))
    # Small families share tasks; a large one has tasks of its own.
    task = F.when(F.col("parts") > 1, F.xxhash64("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(together)))
    dealt = members.join(parts, "family").select("node", "n", F.struct(
        task.alias("task"), "family", "size", "parts", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part")).alias("place"))

    def shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        data = [shingle_set(value, words).tobytes() for value in batch.column("text").to_pylist()]
        return batch.drop_columns(["text"]).append_column("shingles", pa.array(data, pa.binary()))

    node_type = source.schema["node"].dataType.simpleString()
    chosen = source.join(dealt.drop("n").hint("shuffle_hash"), "node").select("node", "place", "text")
    sets = staged(map_batches(chosen, shingles, StructType(
        [*chosen.schema.fields[:2], StructField("shingles", BinaryType())])).select("node", "place.*", "shingles"))

    def search(asking: DataFrame) -> DataFrame:
        """Links between the rows that ask and the rows that are held in the same block of a part."""
        return asking.select("node", "task", "part", "block", "asks", "holds", "shingles").groupBy("task", "part", "block").applyInArrow(
            _linked(words, percent), f"a {node_type}, b {node_type}")

    every_part = F.sequence(F.lit(0), F.col("parts") - 1)
    ties = F.pmod(F.xxhash64(F.lit("tie"), F.xxhash64("node")), F.greatest(F.floor(F.col("size") / 32), F.lit(1))) == 0
    found = staged(search(sets.withColumns({
        "part": F.explode(F.when((F.col("parts") > 1) & ties, every_part).otherwise(F.array("part"))),
        "block": F.lit(0), "asks": F.lit(True), "holds": F.lit(True)})))

    large = sets.where("parts > 1")
    joined = large.select("node", "family").join(connected_components(found), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    counts = joined.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    apart = staged(joined.join(largest, "family").where("component <> largest").select("node").distinct())
    if apart.isEmpty():
        return found

    # Similar sets share a group, so a row asks only where one of its groups is held.
    grouped = described.where("n_shingles > 0").select("node", "groups").join(dealt.where("place.parts > 1"), "node").select(
        "node", "n", "place.task", "place.part", F.explode("groups").alias("group"))
    holders = grouped.select("task", "group", F.col("part").alias("other")).distinct()
    asked = staged(grouped.join(apart, "node").join(holders, ["task", "group"]).where("other <> part").select(
        "node", "n", "task", F.col("other").alias("part")).distinct())
    blocks = asked.groupBy("task", "part").agg(fills.alias("blocks"))
    block = F.pmod(F.xxhash64(F.lit("block"), F.xxhash64("node")), "blocks").cast("int")
    places = asked.join(blocks, ["task", "part"]).select("node", "part", block.alias("block"))
    asking = large.drop("part").join(places, "node").withColumns({"asks": F.lit(True), "holds": F.lit(False)})
    held = large.join(F.broadcast(blocks), ["task", "part"]).withColumns({
        "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "asks": F.lit(False), "holds": F.lit(True)})
    return found.union(search(held.drop("blocks").unionByName(asking)))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each component, the one with the smallest key; rows without a key stay."""
    found = near_duplicates(docs, key=key, text=text, **options)
    gone = found.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(gone.hint("shuffle_hash"), key, "left_anti").select(*docs.columns)
