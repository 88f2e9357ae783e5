"""Removing passages that occur more than once, by seeding and extending.

Every text is winnowed: of the short word runs inside each window of the
threshold length, the one with the smallest fingerprint is its anchor.  Equal
windows choose equal anchors, so a repeat over the threshold always shares
one.  The windows that chose an anchor form the stretch around it, the
farthest that a match seeded there needs to be extended both ways.

Stretches that are equal throughout repeat as a whole and are settled by a
count.  Where an anchor is shared but its stretches differ, a match ends
inside them: one occurrence of each different stretch is extended word by
word, which means its windows are looked up among the windows of the others.
The windows found more than once make up the maximal repeats.  No pair of
occurrences is ever formed, so a passage in a third of all documents costs as
many rows as any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.frames import map_batches, staged
from ledgerframe.llm.wordhash import WordText

_ANCHOR_WORDS = 8


def stretches(words: WordText, threshold: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """For each anchor of a text: its fingerprint, first and last window, and the fingerprint of the whole stretch."""
    runs = words.windows(anchor_words)
    places = threshold - anchor_words + 1
    views = np.lib.stride_tricks.sliding_window_view(runs, places)
    chosen = np.arange(len(views)) + views.argmin(axis=1)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last = np.r_[first[1:], len(views)] - 1
    return runs[chosen[first]], first, last, words.spans(first, last + threshold)


def _seeds(threshold: int, anchor_words: int):
    names = ["id_1", "id_2", "anchor", "stretch", "first", "last"]

    def find(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        rows, parts = [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            words = WordText(text.encode())
            if words.count >= threshold:
                anchor, first, last, stretch = stretches(words, threshold, anchor_words)
                rows.append(np.full(len(first), row))
                parts.append((anchor.view(np.int64), stretch.view(np.int64), first.astype(np.int32), last.astype(np.int32)))
        if not rows:
            return None
        at = pa.array(np.concatenate(rows))
        columns = [pa.array(np.concatenate(column)) for column in zip(*parts)]
        return pa.RecordBatch.from_arrays([batch.column("id_1").take(at), batch.column("id_2").take(at), *columns], names)

    return find


def _windows(threshold: int, name: str):
    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, places, prints, anchors, counts = [], [], [], [], []
        texts = batch.column("row").field(name).to_pylist()
        for row, (text, spans) in enumerate(zip(texts, batch.column("spans").to_pylist())):
            windows = WordText((text or "").encode()).windows(threshold).view(np.int64)
            for span in spans:
                first, last = span["first"], span["last"] + 1
                rows.append(np.full(last - first, row))
                places.append(np.arange(first, last, dtype=np.int32))
                prints.append(windows[first:last])
                anchors.append(np.full(last - first, span["anchor"]))
                counts.append(np.full(last - first, span["n"]))
        at = pa.array(np.concatenate(rows))
        return pa.RecordBatch.from_arrays(
            [batch.column("id_1").take(at), batch.column("id_2").take(at), pa.array(np.concatenate(places)),
             pa.array(np.concatenate(prints)), pa.array(np.concatenate(anchors)), pa.array(np.concatenate(counts))],
            ["id_1", "id_2", "first", "window", "anchor", "n"])

    return find


def _remove(threshold: int, name: str):
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals, removed, kept = [], [], []
        for text, spans in zip(batch.column("row").field(name).to_pylist(), batch.column("spans").to_pylist()):
            words = (text or "").encode().split()
            edges = np.zeros(len(words) + 1, np.int64)
            for span in spans or ():
                edges[span["first"]] += 1
                edges[span["last"] + threshold] -= 1
            covered = np.cumsum(edges[:-1]) > 0
            totals.append(len(words))
            removed.append(int(covered.sum()))
            kept.append(b" ".join(word for word, gone in zip(words, covered.tolist()) if not gone).decode())
        return pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["row", "n_words", "n_removed", "kept_text"])

    return cut


def remove_repeats(docs: DataFrame, threshold: int = 35, anchor_words: int = _ANCHOR_WORDS, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Each document without the words of passages that also stand elsewhere.

    A word goes if a run of ``threshold`` words that covers it starts at any
    other place too, in the same document or another; all occurrences go.
    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by
    one space); input columns of these names are replaced.  Null texts have no
    words, texts shorter than the threshold stay whole, and a row repeated
    whole repeats every passage it has.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]
    whole = F.coalesce(F.col(text), F.lit(""))
    # Rows are told apart by their content, so a part computed again after a loss gets the same identifiers.
    ids = ["id_1", "id_2"]
    rows = docs.select(F.struct(*columns).alias("row"), F.xxhash64(F.col(key), whole).alias("id_1"),
                       F.xxhash64(whole, F.col(key)).alias("id_2"))

    seeds = map_batches(rows.select(*ids, F.coalesce(F.col("row")[text], F.lit("")).alias("text")), _seeds(threshold, anchor_words),
                        "id_1 long, id_2 long, anchor long, stretch long, first int, last int")
    shared = seeds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    found = staged(seeds.join(shared, "anchor"))

    place = F.struct(*ids, "first", "last").alias("place")
    kinds = found.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one"))
    differing = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    open_ends = kinds.join(differing, "anchor").groupBy("one.id_1", "one.id_2").agg(
        F.collect_list(F.struct("one.first", "one.last", "anchor", F.least("n", F.lit(2)).alias("n"))).alias("spans"))
    # Takes the whole rows, so that the texts are dealt out once for this join and the last one.
    extended = map_batches(rows.join(open_ends.hint("shuffle_hash"), ids), _windows(threshold, text),
                           "id_1 long, id_2 long, first int, window long, anchor long, n long")
    # Equal windows have equal anchors; both fingerprints together tell very many windows apart.
    window = ["window", "anchor"]
    repeated = extended.groupBy(*window).agg(F.sum("n").alias("total")).where("total > 1").select(*window)
    partly = extended.where("n = 1").join(repeated, window).select(*ids, "first", F.col("first").alias("last"))
    wholly = found.join(kinds.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select(*ids, "first", "last")

    spans = wholly.union(partly).groupBy(*ids).agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    marked = rows.join(spans.hint("shuffle_hash"), ids, "left").select("row", "spans")
    schema = marked.select("row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
                           F.lit("").alias("kept_text")).schema
    return map_batches(marked, _remove(threshold, text), schema).select(
        *(F.col("row")[c].alias(c) for c in columns), "n_words", "n_removed", "kept_text")
