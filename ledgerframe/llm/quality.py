"""Text quality by the labels of similar texts.

A text is described by its words, counted in buckets, and by the shapes it is
written in: counts of three-character patterns of letters, capitals, digits,
spaces and kinds of punctuation, and of words that come back after a few words.
A truncated decomposition of labelled
texts turns these counts into short latent vectors.  The labelled vectors are
broadcast, every document is compared with all of them by blocked products,
and its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerframe.llm.frames import labelled_sample, map_batches, with_score
from ledgerframe.llm.wordhash import WordText

_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", "\t\v\f", ".,", "!?", "|",
          "#$%&*", "\"'()-:;"]
_OTHER = len(_KINDS)
_KIND_OF_BYTE = np.full(256, _OTHER, np.int64)
_KIND_OF_BYTE[128:] = 0
for _kind, _characters in enumerate(_KINDS):
    _KIND_OF_BYTE[list(_characters.encode())] = _kind
_SHAPES = (_OTHER + 1) ** 3
_RETURNS = 8
_WORD_BUCKETS = 1024
TERMS = _SHAPES + _RETURNS + _WORD_BUCKETS


def term_counts(text: str | None) -> np.ndarray:
    """How often each shape and word stands in a text, and how many words equal the one 1 to 8 words before."""
    data = (text or "").encode()
    counts = np.zeros(TERMS, np.float32)
    kinds = _KIND_OF_BYTE[np.frombuffer(data, np.uint8)]
    if len(kinds) > 2:
        shapes = (kinds[:-2] * (_OTHER + 1) + kinds[1:-1]) * (_OTHER + 1) + kinds[2:]
        counts[:_SHAPES] = np.bincount(shapes, minlength=_SHAPES)
    words = WordText(data).windows(1)
    counts[_SHAPES + _RETURNS:] = np.bincount((words % np.uint64(_WORD_BUCKETS)).astype(np.int64), minlength=_WORD_BUCKETS)
    for back in range(1, min(_RETURNS, len(words) - 1) + 1):
        counts[_SHAPES + back - 1] = (words[back:] == words[:-back]).sum() * 3
    return counts


def _unit_length(vectors: np.ndarray, block: int = 256) -> np.ndarray:
    """The same array with every row scaled to length 1, a block at a time."""
    for start in range(0, len(vectors), block):
        rows = vectors[start:start + block]
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    return vectors


@dataclass
class NeighbourVote:
    """Labelled latent vectors and what turns a text into one."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @staticmethod
    def fit(counts: np.ndarray, labels: np.ndarray, dimensions: int = 48, neighbours: int = 25) -> NeighbourVote:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        model = NeighbourVote(weights, np.zeros((0, 0)), np.zeros((0, 0)), labels.astype(np.float32), neighbours)
        terms = _unit_length(model._weighted(counts))
        products = terms.T @ terms
        del terms  # as large as the counts; the decomposition needs the room
        model.axes = np.linalg.eigh(products)[1][:, :-dimensions - 1:-1].astype(np.float32)
        model.vectors = model._latent(counts)
        return model

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        terms = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        np.sqrt(terms, out=terms)
        terms *= self.weights
        return terms

    def _latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit_length(self._weighted(counts) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The weighted share of neighbours labelled 1; texts without terms get the share of all labels."""
        nearest = min(self.neighbours, len(self.labels))
        cosines = self._latent(counts) @ self.vectors.T
        chosen = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
        votes = np.maximum(np.take_along_axis(cosines, chosen, axis=1), 0) ** 8
        total = votes.sum(axis=1)
        found = (votes * self.labels[chosen]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.where(total > 1e-12, np.clip(found, 0, 1), self.labels.mean()).astype(float)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000, key: str = "doc_id", text: str = "text") -> NeighbourVote:
    """Learn from the labelled documents (``label`` 1 good, 0 bad), at most ``sample`` of them.

    The sample bounds what one task learns from and what is broadcast; only the
    latent vectors reach the driver.  Labels of unknown documents are ignored;
    without any label there is nothing to learn and an error is raised.
    """
    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = [term_counts(value).tobytes() for value in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), batch.column("label")], ["counts", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        if rows:
            counts, known = zip(*rows)
            del rows
            counts = np.array([np.frombuffer(value, np.float32) for value in counts])
            model = pickle.dumps(NeighbourVote.fit(counts, np.array(known)))
            yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    texts = labelled_sample(docs, labels.withColumn("label", labels["label"].cast("double")), sample, key, text)
    described = map_batches(texts, describe, "counts binary, label double")
    learned = described.repartition(1).mapInArrow(learn, "model binary").collect()
    if not learned:
        raise ValueError("no labelled document to learn from")
    return pickle.loads(learned[0]["model"])


def score_quality(docs: DataFrame, model: NeighbourVote, text: str = "text", block: int = 256) -> DataFrame:
    """Every row with ``quality_score``, from 0 to 1; null and empty texts get the share of good labels."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str]) -> list[float]:
        scores: list[float] = []
        for start in range(0, len(texts), block):
            counts = np.array([term_counts(value) for value in texts[start:start + block]])
            scores += shared.value.score(counts).tolist()
        return scores

    return with_score(docs, score, "quality_score", text)
