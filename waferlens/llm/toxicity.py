"""Toxic text from confirmed examples and unlabelled text: positive-unlabelled learning.

Follows Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). Unlabelled text holds toxic text too. With the share of toxic
text known, its part of the loss is subtracted, and when that would make the
risk of clean text negative, the step is turned round, which stops the model
from learning the examples by heart.

A text is the set of its hashed words and of their first letters, which catch
inflected and compound forms. Features that are no more frequent in
confirmed texts than in others are left out before fitting. The model is fitted on at most
``TOXIC_ROWS`` confirmed and ``UNLABELLED_ROWS`` unlabelled texts and scores
every text whole. Null and empty texts have no words and get the score that the
bias alone gives. Without confirmed examples every text scores 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from waferlens.llm.samples import sampled_texts, sigmoid
from waferlens.llm.words import WORD_CHARACTERS, find_sorted, split_words, text_slices

#: Confirmed toxic and unlabelled texts that a model is fitted on, at most.
TOXIC_ROWS = 2500
UNLABELLED_ROWS = 7500
#: Features are hashed so widely that a harmless word hardly ever meets a toxic one.
FEATURES = 1 << 31
#: Lengths in bytes of the word beginnings that count as features.
BEGINNINGS = range(4, 11)
#: A feature counts if confirmed texts hold it more often than unlabelled ones do, by this many standard deviations.
LEAST_EXCESS = 5.0


@dataclass
class ToxicityModel:
    """The features that count, sorted, with their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        at, place = find_sorted(features, self.features)
        row = np.searchsorted(np.cumsum(counts), at, side="right")
        return np.bincount(row, weights=self.weights[place], minlength=len(counts)) + self.bias


def word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words and word beginnings of all texts, and how many each text has."""
    words = split_words(texts, WORD_CHARACTERS, fold_case=True)
    length, row, found = words.end - words.start, words.row * FEATURES, []
    for size in BEGINNINGS:
        longer = length > size
        start = words.start[longer]
        found.append(row[longer] + (words.bytes.between(start, start + size) >> np.uint64(33)).astype(np.int64))
    both = np.sort(np.concatenate([row + (words.hashes >> np.uint64(33)).astype(np.int64), *found]))
    both = both[np.diff(both, prepend=-1) != 0]
    return both % FEATURES, np.bincount(both // FEATURES, minlength=len(texts))


def fit(features: np.ndarray, counts: np.ndarray, toxic: np.ndarray, prior: float, epochs: int = 60, batch: int = 512,
        rate: float = 0.02, decay: float = 1e-3) -> ToxicityModel:
    """Fit on the concatenated word sets; rows that aren't ``toxic`` are unlabelled. ``prior``: share of toxic text."""
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -30.0)
    known = np.repeat(toxic, counts)
    vocabulary, confirmed = np.unique(features[known], return_counts=True)
    vocabulary, confirmed = (x[confirmed >= LEAST_EXCESS] for x in (vocabulary, confirmed))
    other = np.bincount(find_sorted(features[~known], vocabulary)[1], minlength=len(vocabulary))
    expected = other * toxic.sum() / (~toxic).sum()
    vocabulary = vocabulary[confirmed - expected >= LEAST_EXCESS * np.sqrt(expected + 1)]
    at, feature = find_sorted(features, vocabulary)
    first = np.searchsorted(at, np.concatenate([[0], np.cumsum(counts)]))
    w = np.zeros(len(vocabulary) + 1)
    w[-1] = -4.0
    moment, spread, rng, step = np.zeros_like(w), np.zeros_like(w), np.random.default_rng(0), 0
    for _ in range(epochs):
        order = rng.permutation(len(counts))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            many = first[rows + 1] - first[rows]
            own = np.repeat(np.arange(len(rows)), many)
            used = feature[np.repeat(first[rows] - np.cumsum(many) + many, many) + np.arange(many.sum())]
            score = np.bincount(own, weights=w[used], minlength=len(rows)) + w[-1]
            p, known = sigmoid(score), toxic[rows]
            n_known, n_other = max(known.sum(), 1), max((~known).sum(), 1)
            # Logistic loss: log(1 + exp(-score)) as toxic, log(1 + exp(score)) as clean.
            as_clean = np.logaddexp(0, score)
            clean_risk = as_clean[~known].sum() / n_other - prior * as_clean[known].sum() / n_known
            clean_slope = np.where(known, -prior * p / n_known, p / n_other)
            slope = np.where(known, prior * (p - 1) / n_known, 0.0) + clean_slope if clean_risk >= 0 else -clean_slope
            gradient = np.bincount(used, weights=slope[own], minlength=len(w)) + decay * w
            gradient[-1] = slope.sum()
            step += 1
            moment = 0.9 * moment + 0.1 * gradient
            spread = 0.999 * spread + 0.001 * gradient ** 2
            w -= rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(vocabulary, w[:-1], w[-1])


def train(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicityModel:
    """Fit to the toxic texts among ``labels`` (``id``, ``label``) and to texts of ``docs`` (``id``, ``text``) as they come.

    Clean labels serve only to estimate the share of toxic text.
    """
    def sets(batches):
        for batch in batches:
            for part in text_slices(batch):
                features, counts = word_sets(part.column("text"))
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.ListArray.from_arrays(offsets, pa.array(features.astype(np.int32)))], ["label", "features"])

    prior = labels.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0
    confirmed = labels.where("label = 1").select("id", F.lit(1).alias("label"))
    others = docs.select("id", F.lit(0).alias("label"))
    both = sampled_texts(docs, confirmed, toxic_rows).unionByName(sampled_texts(docs, others, unlabelled_rows))
    # Copies would make the words of one text look like signs of toxicity.
    found = both.dropDuplicates().mapInArrow(sets, "label int, features array<int>").toArrow().combine_chunks()
    label, features = (found.column(i).combine_chunks() for i in (0, 1))
    counts = np.diff(features.offsets.to_numpy()) if len(label) else np.empty(0, np.int64)
    return fit(features.flatten().to_numpy(), counts, label.to_numpy(zero_copy_only=False) == 1, min(max(prior, 1e-3), 0.9))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Add the chance (0 to 1) that a text is toxic as ``out_col``, keeping all other columns."""
    place, names = docs.columns.index(text_col), [c for c in docs.columns if c != out_col]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        for batch in batches:
            for part in text_slices(batch, place):
                margin = model.margins(*word_sets(part.column(place)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(sigmoid(margin))], [*names, out_col])

    return docs.mapInArrow(score, docs.select(*names).schema.add(out_col, DoubleType()))
