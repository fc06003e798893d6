"""The main variations between wafer images: principal components, chip by chip.

An image has far too many pixels for their covariances to be stored. Instead, a
few directions are multiplied by the covariance matrix again and again, which
turns them towards the main components (subspace iteration). Each pass reads the
images once. A task adds up its own images, and Spark adds the tasks' sums in
blocks of pixels. Only these few directions ever reach the driver, however many
images there are.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPONENTS, LEAST_SHARE = 5, 0.001
#: Directions kept beside the wanted ones, which speeds up convergence.
SPARE = 10
#: Passes at most, and the relative change of the variances found at which they end.
PASSES, SETTLED = 40, 1e-4
_BLOCK = 2048
#: Images that a task turns into numbers of double precision at once.
_AT_ONCE = 32


def _summed(images: DataFrame, of) -> dict[str, np.ndarray]:
    """Per chip, the sum of ``of(chip, images)`` over all images: one row of numbers for each pixel.

    A task's sums take megabytes, however few images it has. So there is one
    task for each core, not one for each piece of a file.
    """
    def add(batches):
        total = {}
        for whole in batches:
            chips = np.array(whole.column("Chip").to_pylist())
            for at in range(0, whole.num_rows, _AT_ONCE):
                pixels = np.stack([np.frombuffer(p.as_py(), np.uint8) for p in whole.column("pixels")[at:at + _AT_ONCE]]).astype(np.float64)
                for chip in set(chips[at:at + _AT_ONCE].tolist()):
                    total[chip] = total.get(chip, 0) + of(chip, pixels[chips[at:at + _AT_ONCE] == chip])
        for chip, sums in total.items():
            for block in range(0, len(sums), _BLOCK):
                yield pa.RecordBatch.from_arrays([pa.array([chip]), pa.array([block], pa.int32()), pa.array([sums[block:block + _BLOCK].ravel()])],
                                                 ["Chip", "block", "sums"])

    tasks = images.sparkSession.sparkContext.defaultParallelism
    added = images.coalesce(tasks).mapInArrow(add, "Chip string, block int, sums array<double>")
    rows = added.groupBy("Chip", "block").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).orderBy("block").collect()
    blocks = {}
    for r in rows:
        blocks.setdefault(r.Chip, []).append(r.sums.toArray())
    return {chip: np.concatenate(parts) for chip, parts in blocks.items()}


def main_variations(images: DataFrame, components: int = COMPONENTS, seed: int = 5) -> DataFrame:
    """``Chip, component, explained_share, weights`` of each chip's first principal components.

    ``images`` holds ``Chip`` and ``pixels`` (bytes, equally many in each row) and
    is read many times, so store it first. Components that explain less than
    ``LEAST_SHARE`` of the variance are left out, as are chips whose images are
    all equal.
    """
    counts = {r.Chip: r["count"] for r in images.groupBy("Chip").count().collect()}
    moments = {c: m.reshape(-1, 2) for c, m in _summed(images, lambda _, x: np.stack([x.sum(axis=0), (x ** 2).sum(axis=0)], axis=1)).items()}
    mean = {c: m[:, 0] / counts[c] for c, m in moments.items()}
    # Sums of whole numbers are exact, so equal images have no variance at all.
    total = {c: float((counts[c] * m[:, 1] - m[:, 0] ** 2).sum() / counts[c]) for c, m in moments.items()}
    random = np.random.default_rng(seed)
    ways = {c: np.linalg.qr(random.standard_normal((len(mean[c]), components + SPARE)))[0] for c in sorted(mean) if total[c] > 0}
    images = images.where(F.col("Chip").isin(list(ways)))
    found, before = {}, None
    for _ in range(PASSES if ways else 0):
        shared = images.sparkSession.sparkContext.broadcast((mean, ways))

        def turn(chip, x, shared=shared):
            center, way = (part[chip] for part in shared.value)
            x = x - center
            return x.T @ (x @ way)

        for chip, turned in _summed(images, turn).items():
            turned = turned.reshape(ways[chip].shape)
            variance, mix = np.linalg.eigh(ways[chip].T @ turned)
            main = np.argsort(-variance)[:components]
            found[chip] = variance[main] / total[chip], ways[chip] @ mix[:, main]
            ways[chip] = np.linalg.qr(turned)[0]
        shared.destroy()
        now = np.concatenate([found[c][0] for c in sorted(found)])
        if before is not None and (np.abs(now - before) <= SETTLED * np.maximum(now, LEAST_SHARE)).all():
            break
        before = now
    rows = [(chip, i + 1, float(share), weights[:, i].tolist()) for chip, (shares, weights) in sorted(found.items())
            for i, share in enumerate(shares) if share >= LEAST_SHARE]
    return images.sparkSession.createDataFrame(rows, "Chip string, component int, explained_share double, weights array<double>")
