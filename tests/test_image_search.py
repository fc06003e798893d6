"""Similar wafer images against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from waferlens.operators import variations as VR
from waferlens.sources.locations import load


def test_variations_of_few_and_equal_images(spark):
    # Made-up images of four pixels.
    rows = [("a", bytes([1, 2, 3, 4]))] * 3 + [("b", bytes([0, 0, 5, 5])), ("b", bytes([0, 0, 5, 9])), ("c", bytes(4))]
    images = spark.createDataFrame([(c, bytearray(p * 8)) for c, p in rows], "Chip string, pixels binary")
    (only,) = VR.main_variations(images).collect()
    assert (only.Chip, only.component, round(only.explained_share, 9)) == ("b", 1, 1.0)
    assert np.allclose(np.abs(only.weights), [0, 0, 0, 8 ** -0.5] * 8)
    assert VR.main_variations(images.limit(0)).count() == 0


def test_sums_of_images_follow_the_cores_not_the_file_pieces(spark):
    images = spark.range(40, numPartitions=40).select(F.lit("Castor").alias("Chip"), F.lit(b"\x01\x02").cast("binary").alias("pixels"))
    parts = VR._summed(images, lambda chip, pixels: np.ones((1, 1)))["Castor"].sum()
    assert parts <= spark.sparkContext.defaultParallelism
