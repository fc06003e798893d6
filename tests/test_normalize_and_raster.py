"""Centering, scaling, interpolation, quantization, resize and PNG encoding."""

from __future__ import annotations

import itertools
import struct
import zlib
from datetime import datetime

import numpy as np
import pytest
from waferlens.operators import normalize as N
from waferlens.schemas import WAFER_MAPS

MAP_JOBS = ["wafer_map_entries", "median_center", "normalize_per_run", "normalize_fixed_bounds",
            "global_normalization_bounds", "stacked_site_map", "run_map_statistics", "sites_outside_limits",
            "chip_grid", "unusable_runs"]


def _maps(spark, rows):
    # Made-up stored maps for the test: (wafer, chip, {(x, y): value}).
    ts = datetime(2026, 2, 1)
    data = [(w, "P1", "RH", "CSR_40_01_01", chip, m, len(m) if m else 0, ts, ts, "silver") for w, chip, m in rows]
    return spark.createDataFrame(data, WAFER_MAPS)


def _by_site(rows, col):
    return [getattr(r, col) for r in sorted(rows, key=lambda r: r.value)]


def test_normalization_cases(spark):
    maps = _maps(spark, [("A", "Castor", {(1, 1): 1.0, (2, 1): 2.0, (3, 1): 4.0, (1, 2): 9.0})])
    assert _by_site(N.median_center(maps).collect(), "centered") == [-2.0, -1.0, 1.0, 6.0]
    assert _by_site(N.normalize(maps).collect(), "normalized") == [0.0, 0.125, 0.375, 1.0]
    assert _by_site(N.normalize(maps, -4.0, 4.0).collect(), "normalized") == [0.25, 0.375, 0.625, 1.25]
    got = _by_site(N.normalize(maps, vmin=-4.0).collect(), "normalized")
    assert got == pytest.approx([0.2, 0.3, 0.5, 1.0])


def test_approx_median_within_rank_window(spark, data_dir):
    rows = N.approx_median_center(spark.read.parquet(f"{data_dir}/sf0.1/wafer_maps.parquet")).collect()
    runs = {}
    for r in rows:
        runs.setdefault(tuple(r[:5]), []).append((r.value, r.value - r.centered))
    assert runs
    for entries in runs.values():
        values = sorted(v for v, _ in entries)
        ms = {round(m, 9) for _, m in entries}
        assert len(ms) == 1
        m = entries[0][1]
        k = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - m) <= 1e-9 * max(1.0, abs(m))]
        assert ranks and min(abs(r - (k + 1) / 2) for r in ranks) <= 0.001 * k + 1
