"""Toxicity by boosted trees over a few dense features of a text.

The lexicon is learned: word stems that stand in many toxic texts and hardly
in others.  Features are how dense and how clustered lexicon words are, how
often one stands near a second-person word, and the rates of capitals,
punctuation and disguised words.  Gradient-boosted trees weigh them, and an
isotonic fit on labelled texts the trees have not seen turns their output into
a probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ledgerframe.llm.frames import labelled_sample, map_batches, staged

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_WORDS = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")
_SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine tu te toi ton ta tes vous votre tú ti usted vos".split())
_NEAR = 5


def stems(word: str) -> list[str]:
    return [word[:length] for length in _STEM_LENGTHS if len(word) >= length]


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """Lexicon words (share, number, weight), near second-person words, capitals, punctuation, disguises."""
    words = _WORDS.findall(text.lower())
    weights = {word: max((lexicon.get(stem, 0.0) for stem in stems(word)), default=0.0) for word in set(words)}
    found = [place for place, word in enumerate(words) if weights[word]]
    addressed = sum(not _SECOND_PERSON.isdisjoint(words[max(0, place - _NEAR):place + _NEAR + 1]) for place in found)
    letters, size = max(1, sum(map(len, words))), max(1, len(text))
    return [len(found) / max(1, len(words)), math.log1p(len(found)), sum(weights.values()), math.log1p(addressed),
            sum(map(str.isupper, text)) / letters, (text.count("!") + text.count("?")) / size,
            len(_DISGUISED.findall(text)) / max(1, len(words))]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def _learn_lexicon(texts: DataFrame, size: int, least_share: float, least_odds: float) -> dict[str, float]:
    """Stems with the logarithm of their odds of standing in a toxic rather than another text; at most ``size`` of them."""
    def list_stems(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, labels = [], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            own = {stem for word in set(_WORDS.findall(text.lower())) for stem in stems(word)}
            found += own
            labels += [label] * len(own)
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(labels, pa.float64())], ["stem", "label"])

    totals = texts.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    toxic, clean = totals[0], totals[1] - totals[0]
    in_toxic, in_clean = F.sum("label"), F.sum(1 - F.col("label"))
    odds = ((in_toxic + 0.5) / (toxic + 1)) / ((in_clean + 0.5) / (clean + 1))
    counted = map_batches(texts.select("text", "label"), list_stems, "stem string, label double").groupBy("stem").agg(
        in_toxic.alias("toxic"), odds.alias("odds"))
    chosen = counted.where((F.col("toxic") >= max(3, least_share * toxic)) & (F.col("odds") >= least_odds))
    return {row["stem"]: math.log(row["odds"]) for row in chosen.orderBy(F.desc("odds"), "stem").limit(size).collect()}


def _with_features(docs: DataFrame, lexicon: dict[str, float], text: str) -> DataFrame:
    """``row`` with the columns of the input and ``features``."""
    rows = docs.select(F.struct("*").alias("row"))

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [features(value or "", lexicon) for value in batch.column("row").field(text).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.list_(pa.float64()))], ["row", "features"])

    described = map_batches(rows, describe, StructType([rows.schema["row"], StructField("features", ArrayType(DoubleType()))]))
    return described.withColumn("features", array_to_vector("features"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000, lexicon_size: int = 1000, least_share: float = 0.01,
                 least_odds: float = 8.0, trees: int = 10, depth: int = 3, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from the labelled documents (``label`` 1 toxic, 0 not), at most ``sample`` of them.

    A quarter of the sample is kept from the trees for the calibration.
    Labels of unknown documents are ignored; an error is raised unless both labels occur.
    """
    texts = staged(labelled_sample(docs, labels.withColumn("label", labels["label"].cast("double")), sample, key, text))
    if texts.select("label").distinct().count() < 2:
        raise ValueError("toxicity is learned from documents of both labels")
    lexicon = _learn_lexicon(texts, lexicon_size, least_share, least_odds)
    rows = staged(_with_features(texts, lexicon, "text").select(
        "features", "row.label", (F.pmod(F.xxhash64("row.text"), F.lit(4)) == 0).alias("calibrates")))
    boosted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(rows.where("not calibrates"))
    raw = boosted.transform(rows.where("calibrates")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw").fit(raw)
    return ToxicityModel(lexicon, boosted, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Every row with ``toxicity_score``, from 0 to 1; null texts count as empty, an input column of that name is replaced."""
    columns = [c for c in docs.columns if c != "toxicity_score"]
    trees = model.trees.transform(_with_features(docs, model.lexicon, text))
    raw = trees.select("row", vector_to_array("probability")[1].alias("raw"))
    scored = model.calibration.transform(raw)
    # The calibration has steps; a small share of the raw output keeps the order within them.
    score = F.lit(0.98) * F.col("prediction") + F.lit(0.02) * F.col("raw")
    return scored.select(*(F.col("row")[c].alias(c) for c in columns), score.alias("toxicity_score"))
