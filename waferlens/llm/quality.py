"""Text quality by support vectors over naive Bayes features.

Follows Wang and Manning, "Baselines and Bigrams" (2012): a text is the set of
its byte n-grams; each indicator is scaled by the log ratio of the n-gram's
share in good and in bad texts, and a linear model with hinge loss is fitted to
them by dual coordinate descent (Hsieh et al., 2008).

The model is fitted on at most ``TRAINING_ROWS`` labelled texts and scores every
text whole. Null, empty and very short texts have no n-gram and get the score
that the bias alone gives. Without labels of both kinds every text scores 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferlens.llm.samples import fit_sigmoid, sampled_texts, sigmoid
from waferlens.llm.words import text_slices, utf8

#: Labelled texts that a model is fitted on, at most.
TRAINING_ROWS = 6000
NGRAM_BYTES = 3
FEATURES = 1 << 16


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0


def ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of all texts, and how many each text has."""
    data, offsets = utf8(texts)
    n = len(data) - NGRAM_BYTES + 1
    rows = len(offsets) - 1
    if n <= 0:
        return np.empty(0, np.int64), np.zeros(rows, np.int64)
    code = np.zeros(n, np.uint32)
    for i in range(NGRAM_BYTES):
        code = code << np.uint32(8) | data[i:n + i]
    code = code * np.uint32(0x9E3779B1) >> np.uint32(16)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    whole = row[:n] == row[NGRAM_BYTES - 1:]
    both = np.sort(row[:n][whole] * FEATURES + code[whole])
    both = both[np.diff(both, prepend=-1) != 0]
    return both % FEATURES, np.bincount(both // FEATURES, minlength=rows)


def fit(features: np.ndarray, counts: np.ndarray, good: np.ndarray, epochs: int = 12, cost: float = 0.1) -> QualityModel:
    """Fit on the concatenated feature sets of texts with ``counts`` features each."""
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES), 0.0)
    ends = np.cumsum(counts)
    sets = [features[e - c:e] for e, c in zip(ends, counts, strict=True)]
    share = [np.bincount(features[np.repeat(good == side, counts)], minlength=FEATURES) + 1.0 for side in (True, False)]
    ratio = np.log(share[0] / share[0].sum()) - np.log(share[1] / share[1].sum())
    sign = np.where(good, 1.0, -1.0)
    rng = np.random.default_rng(0)
    # Every fifth text scales the margins to chances; the others fit the model.
    scaling = np.arange(len(sets)) % 5 == 0
    # Both kinds of labels weigh the same in the loss.
    most = np.where(good, cost / good.mean(), cost / (1 - good.mean())) / 2
    norm = np.array([(ratio[s] ** 2).sum() + 1.0 for s in sets])
    dual, weights, bias = np.zeros(len(sets)), np.zeros(FEATURES), 0.0
    for _ in range(epochs):
        for i in rng.permutation(np.flatnonzero(~scaling)):
            x = ratio[sets[i]]
            slack = sign[i] * (weights[sets[i]] @ x + bias) - 1.0
            new = min(max(dual[i] - slack / norm[i], 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[sets[i]] += step * x
                bias += step
                dual[i] = new
    model = QualityModel(weights * ratio, bias)
    margins = np.array([model.weights[s].sum() + bias for s in sets])[scaling]
    if 0 < good[scaling].sum() < scaling.sum():
        model.scale, model.shift = fit_sigmoid(margins, good[scaling])
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit to ``labels`` (``id``, ``label`` 0 or 1) of the texts in ``docs`` (``id``, ``text``)."""
    def sets(batches):
        for batch in batches:
            for part in text_slices(batch):
                features, counts = ngram_sets(part.column("text"))
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.ListArray.from_arrays(offsets, pa.array(features.astype(np.int32)))], ["label", "features"])

    found = (sampled_texts(docs, labels.withColumn("label", F.col("label").cast("int")), rows)
             .mapInArrow(sets, "label int, features array<int>").toArrow().combine_chunks())
    label, features = (found.column(i).combine_chunks() for i in (0, 1))
    counts = np.diff(features.offsets.to_numpy()) if len(label) else np.empty(0, np.int64)
    return fit(features.flatten().to_numpy(), counts, label.to_numpy(zero_copy_only=False) == 1)


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Add the chance (0 to 1) that a text is good as ``out_col``, keeping all other columns."""
    place, names = docs.columns.index(text_col), [c for c in docs.columns if c != out_col]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        for batch in batches:
            for part in text_slices(batch, place):
                features, counts = ngram_sets(part.column(place))
                row = np.repeat(np.arange(len(counts)), counts)
                margin = np.bincount(row, weights=model.weights[features], minlength=len(counts)) + model.bias
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), pa.array(sigmoid(model.scale * margin + model.shift))], [*names, out_col])

    from pyspark.sql.types import DoubleType
    return docs.mapInArrow(score, docs.select(*names).schema.add(out_col, DoubleType()))
