"""Finding benchmark passages in documents by multi-pattern search with block shifts.

Benchmark items are cut into windows of a fixed number of words.  The search
looks at the last two words of the place where a window could end: a pair that
no window holds lets it jump almost a whole window ahead, a pair from inside
some window lets it jump until that pair would be last, and a pair that ends
windows selects the bucket whose windows are compared word for word.

The benchmark is the stated query set.  It is read in blocks, each sent to the
executors once; every document passes all blocks in one pass over the data.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.frames import map_batches

#: ASCII letters in lower case and digits stay, other ASCII characters part words, all other characters are letters.
_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 97 <= byte <= 122 or 48 <= byte <= 57 else 32
    for byte in range(256))


def benchmark_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class PassageSearch:
    """All windows of equal length, found in a sequence of words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str | None]]) -> None:
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block:end]
                self.shifts[pair] = min(self.shifts.get(pair, self.skip), length - end)
            self.buckets[window[-self.block:]][window] = items

    def find(self, words: list[bytes], hit: np.ndarray, items: set[str | None]) -> None:
        """Mark the words inside occurrences and collect the items they come from."""
        length, block, shift, skip = self.length, self.block, self.shifts.get, self.skip
        end, last = length, len(words)
        while end <= last:
            pair = tuple(words[end - block:end])
            step = shift(pair, skip)
            if step:
                end += step
                continue
            found = self.buckets[pair].get(tuple(words[end - length:end]))
            if found is not None:
                hit[end - length:end] = True
                items |= found
            end += 1


def _searches(rows: list, window: int) -> list[PassageSearch]:
    windows: dict[int, dict[tuple[bytes, ...], set[str | None]]] = defaultdict(lambda: defaultdict(set))
    for item, text in rows:
        words = benchmark_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            windows[length][tuple(words[start:start + length])].add(item)
    return [PassageSearch(length, found) for length, found in sorted(windows.items())]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_items: int = 20_000,
                  text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Each document with what it shares with the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence of a window) and
    ``hit_items`` (the items with occurring windows, as sorted distinct
    strings); input columns of these names are replaced.  An item with fewer
    words than the window is one window by itself; an item without words is in
    no document.  Null texts have no words.  Items without an identifier count
    as hits but are not listed.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_hit", "hit_items")]
    found = docs.select(F.struct("*").alias("row"), F.lit(None).cast("binary").alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    queries = benchmark.select(F.col(item).cast("string"), item_text).toLocalIterator()
    block = [tuple(row) for row in islice(queries, block_items)]
    while True:
        search = _search_block(docs.sparkSession.sparkContext.broadcast(block), window, text)
        found = map_batches(found, search, found.schema)
        if not (block := [tuple(row) for row in islice(queries, block_items)]):
            break
    hits = F.col("hits")
    return found.select(
        *(F.col("row")[c].alias(c) for c in columns), F.length(hits).cast("long").alias("n_words"),
        F.length(F.replace(hits.cast("string"), F.lit("0"), F.lit(""))).cast("long").alias("n_hit"),
        F.array_sort("items").alias("hit_items"))


def _search_block(block, window: int, text: str):
    built: list[list[PassageSearch]] = []

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not built:
            built.append(_searches(block.value, window))
        hits, items = [], []
        texts = batch.column(0).field(text).to_pylist()
        for value, before, known in zip(texts, batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = benchmark_words(value)
            hit = np.zeros(len(words), bool) if before is None else np.frombuffer(before, np.uint8) == ord("1")
            found = set(known)
            for one in built[0]:
                one.find(words, hit, found)
            hits.append((hit + np.uint8(ord("0"))).tobytes())
            items.append([x for x in found if x is not None])
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))],
            ["row", "hits", "items"])

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with the columns of the input."""
    found = find_passages(docs.select(F.struct("*").alias("doc"), F.col(options.get("text", "text")).alias("text")),
                          benchmark, **options | {"text": "text"})
    return found.where("n_hit = 0").select("doc.*")
