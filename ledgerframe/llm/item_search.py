"""Ranked search turned around: documents stream past an index of the queries.

The queries, called items, are few and the documents many, so the inverted
index is built over the items' terms and broadcast.  Each document's term
counts are looked up in it, which scores the document for all items at once.
Every task keeps the best documents of each item in a bounded heap, and only
the heaps are merged.

Scores are whole numbers, so they do not depend on the order of additions.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heapreplace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.decontaminate import benchmark_words
from ledgerframe.llm.frames import staged, text_of

_BETWEEN_TERMS = re.compile(r"[\x00-/:-@\[-`{-\x7F]")
_SLICE = 1 << 20


def term_lists(text: str | None) -> Iterator[list[bytes]]:
    """A text's terms, runs of letters and digits with A to Z in lower case, in lists of about a million characters."""
    text, start = text or "", 0
    while start < len(text):
        cut = _BETWEEN_TERMS.search(text, start + _SLICE)
        end = cut.start() if cut else len(text)
        yield benchmark_words(text[start:end])
        start = end


@dataclass
class ItemIndex:
    """An inverted index of items: ``places`` numbers the terms, ``holders`` lists for each term the items that hold it."""

    places: dict[bytes, int]
    holders: list[np.ndarray]
    n_items: int
    weights: np.ndarray | None = None
    documents: int = 0
    terms: int = 0

    @staticmethod
    def of(texts: list[str | None]) -> ItemIndex:
        holders: dict[bytes, list[int]] = defaultdict(list)
        for item, text in enumerate(texts):
            for term in {term for terms in term_lists(text) for term in terms}:
                holders[term].append(item)
        return ItemIndex({term: place for place, term in enumerate(holders)}, [np.array(held) for held in holders.values()], len(texts))

    def count(self, text: str | None) -> tuple[int, Counter]:
        """How many terms a text has, and how often those of the index occur."""
        length, found = 0, Counter()
        for terms in term_lists(text):
            length += len(terms)
            found.update(map(self.places.get, terms, repeat(-1)))
        found.pop(-1, None)
        return length, found

    def weigh(self, documents: int, terms: int, holding: dict[int, int]) -> None:
        """Take in the corpus: its documents and terms, and how many documents hold each term of the index."""
        self.documents, self.terms = documents, terms
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(place, 0) + 1)))
                                 for place in range(len(self.places))], np.int64)

    def score(self, length: int, found: Counter) -> np.ndarray:
        """The document's score for every item: rare terms weigh more, repeats less and less, long documents less."""
        places, times = (np.fromiter(values, np.int64, len(found)) for values in (found.keys(), found.values()))
        penalty = 10 + 90 * length * self.documents // self.terms
        gains = self.weights[places] * (1_000_000_000 * times // (1000 * times + 8 * penalty))
        holders = [self.holders[place] for place in places]
        # Sums stay far below 2**53, where doubles are exact.
        return np.bincount(np.concatenate(holders), np.repeat(gains, list(map(len, holders))), self.n_items).astype(np.int64)


def _count_corpus(docs: DataFrame, index: ItemIndex) -> tuple[int, int, dict[int, int]]:
    """Documents with terms, all terms, and the documents that hold each term of the index."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                length, found = shared.value.count(text)
                totals.update(found.keys())
                totals.update({-1: int(length > 0), -2: length})
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int64()), pa.array(totals.values(), pa.int64())], ["place", "n"])

    rows = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    holding = {row["place"]: row["n"] for row in rows}
    return holding.pop(-1, 0), holding.pop(-2, 0), holding


def _best(docs: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """Each task's ``k`` best documents for every item: ``item``, ``key`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        heaps: list[list[tuple]] = [[] for _ in range(items.n_items)]
        least = np.ones(items.n_items, np.int64)  # what a document must reach to enter an item's heap
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                length, found = items.count(text)
                if not found:
                    continue
                scores = items.score(length, found)
                for item in np.flatnonzero(scores >= least):
                    entry, heap = (int(scores[item]), -math.inf if key is None else -key), heaps[item]
                    if len(heap) < k:
                        heappush(heap, entry)
                    elif entry > heap[0]:
                        heapreplace(heap, entry)
                    if len(heap) == k:
                        least[item] = heap[0][0]
        rows = [(item, None if key == -math.inf else -key, score) for item, heap in enumerate(heaps) for score, key in heap]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3,
                                         ["item", "key", "score"])

    return docs.mapInArrow(search, "item long, key long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = 8 << 20, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each item: the item, ``rank`` from 1, the document's key and ``score``.

    Only documents that share a term with the item are ranked.  Equal scores are
    ordered by key, a whole number; documents without a key come last and
    repeated rows are ranked each by itself, as are repeated items.  Null and
    empty texts have no terms.  Items are taken in blocks of about
    ``block_bytes`` of text, which bounds the index that is broadcast; each
    block reads the documents twice, once to count and once to score.
    """
    stated = staged(items.select(F.col(item).alias("item"), text_of(item_text).alias("text")))
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    size = stated.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    numbered = stated.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)))
    found = None
    for block in range(blocks):
        rows = numbered.where(F.col("block") == block).select("item", "text").collect()
        index = ItemIndex.of([row["text"] for row in rows])
        index.weigh(*_count_corpus(texts, index))
        best = _best(texts, index, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame([(place, row["item"]) for place, row in enumerate(rows)],
                                                  f"item long, name {stated.schema['item'].dataType.simpleString()}")
        part = ranked.join(F.broadcast(names), "item").select(F.col("name").alias(item), "rank", F.col("key").alias(key), "score")
        part = staged(part) if blocks > 1 else part
        found = part if found is None else found.unionByName(part)
    return found
