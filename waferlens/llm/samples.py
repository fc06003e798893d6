"""Training folds, bounded training samples and score scaling shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text falls in ``fold``."""
    return F.crc32(id_col.cast("string")) % folds == fold


def sampled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labels, chosen by a hash of their id: ``label, text``.

    ``labels`` has the columns ``id`` and ``label``; ``docs`` has ``id`` and
    ``text``. Only ids and labels are sorted; ``rows`` bounds what is broadcast.
    """
    chosen = labels.where("id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("id"), "id", "label").limit(rows)
    return docs.join(F.broadcast(chosen), "id").select("label", "text")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def fit_sigmoid(margins: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Platt scaling: ``a, b`` so that sigmoid(a * margin + b) is the chance of a positive label.

    Targets are drawn in a little, as Platt (1999) advises, which keeps the fit
    finite when margins tell the labels apart fully.
    """
    n = positive.sum()
    target = np.where(positive, (n + 1) / (n + 2), 1 / (len(positive) - n + 2))
    x = np.stack([margins / (margins.std() + 1e-9), np.ones_like(margins)])
    w = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(w @ x)
        hessian = (x * (p * (1 - p))) @ x.T + 1e-6 * np.eye(2)
        w -= np.linalg.solve(hessian, x @ (p - target))
    return w[0] / (margins.std() + 1e-9), w[1]
