"""Zones of deviating sites, and scores learned from engineers' labels."""

from __future__ import annotations

import pytest

from waferlens.config import RUN_KEY
from waferlens.operators import zones as Z
from waferlens.schemas import TABLE_SCHEMAS
from waferlens.sources.locations import load


def _maps(spark, sites):
    """Made-up maps of one chip, a wafer each: {wafer: {(x, y): value}}."""
    rows = [{"WaferNr": w, "MeasurementSession": None, "MeasurementSeries": "RH", "MeasurementName": "M", "Chip": "Castor",
             "WafermapDict": {k: v for k, v in m.items()}} for w, m in sites.items()]
    schema = TABLE_SCHEMAS["wafer_maps"]
    names = [f for f in schema.fields if f.name in rows[0]]
    return spark.createDataFrame([tuple(r[f.name] for f in names) for r in rows], schema.__class__(names))


def test_zones_follow_the_probed_coordinates(spark):
    # Sites lie 10 apart in x and 3 in y. A winding line of deviating sites is one zone.
    flat = {(10 * i, 3 * j): 50.0 for i in range(9) for j in range(9)}
    snake = [(0, 0), (1, 0), (2, 1), (3, 0), (4, 1), (4, 2), (3, 3), (2, 3), (1, 4), (0, 4)]
    wound = flat | {(10 * i, 3 * j): 57.0 for i, j in snake} | {(80, 24): 40.0, (60, 24): 55.0}
    zones = Z.defect_zones(_maps(spark, {"flat": flat, "wound": wound, "alone": flat | {(80, 0): 60.0}})).collect()
    got = {(r.WaferNr, *tuple(r)[len(RUN_KEY):]) for r in zones}
    # A site exactly 5 off the median does not deviate.
    assert got == {("wound", 0, 0, 10, 0, 40, 12, 7.0), ("wound", 80, 24, 1, 24, 80, 24, 10.0), ("alone", 80, 0, 1, 0, 80, 0, 10.0)}
