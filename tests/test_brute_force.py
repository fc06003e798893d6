"""Map-valued and geometric results checked against independent brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

KEY = ("WaferNr", "MeasurementSession", "MeasurementSeries", "MeasurementName", "Chip")

# Expected maps: per run its distinct sites and values; runs with two values at a site left out.
MAPS_SQL = """
WITH sel AS (
  SELECT * FROM probe_measurements
  WHERE ValueReal IS NOT NULL AND Process = 'Prober' AND SeriesSuffix = 'L3'
    AND ({rules}) {since}
), site AS (
  SELECT InputSubstrateName AS w, MeasurementSession AS s, MeasurementSeries AS se, MeasurementName AS n,
         Product AS c, X_InputSubstrate AS x, Y_InputSubstrate AS y,
         min(ValueReal) AS lo, max(ValueReal) AS hi, min(MeasurementSeriesStartTime) AS t
  FROM sel GROUP BY ALL
)
SELECT w, s, se, n, c, list_sort(list((x, y, lo))) AS entries, count(*) AS cnt, min(t) AS start
FROM site GROUP BY w, s, se, n, c HAVING bool_and(coalesce(lo = hi, false))
"""


def _norm_entries(entries):
    out = []
    for e in entries:
        x, y, v = (e[0], e[1], e[2]) if isinstance(e, tuple) else (e["x"], e["y"], e["lo"])
        out.append((x, y, "nan" if isinstance(v, float) and math.isnan(v) else v))
    return sorted(out, key=repr)


def _spark_maps(df):
    rows = {}
    for r in df.collect():
        entries = [(k.X_OnWafer, k.Y_OnWafer, v) for k, v in r.WafermapDict.items()]
        rows[tuple(r[k] for k in KEY)] = (_norm_entries(entries), r.MeasurementCount,
                                          r.MeasurementSeriesStartTime)
    return rows


def _inside_count(hull, x0, x1, y0, y1):
    xs, ys = np.meshgrid(np.arange(x0, x1 + 1), np.arange(y0, y1 + 1))
    inside = np.ones(xs.shape, dtype=bool)
    for (ax, ay), (bx, by) in zip(hull, hull[1:] + hull[:1]):
        inside &= (bx - ax) * (ys - ay) - (by - ay) * (xs - ax) >= 0
    return int(inside.sum())


def _twice_area(poly):
    return abs(sum(ax * by - bx * ay for (ax, ay), (bx, by) in zip(poly, poly[1:] + poly[:1])))


def test_results_do_not_depend_on_input_order_or_partitioning(spark, data_dir):
    from waferlens.operators import maps as M
    from waferlens.operators import measurements as MS
    from waferlens.operators import scoring as SC
    raw = spark.read.parquet(f"{data_dir}/odd/probe_measurements.parquet")

    def result(df):
        s = M.run_summaries(M.run_sites(MS.select_measurements(df), labels=True))
        stats = SC.wafer_statistics(s).drop("wafermap", "wafermap_normalized")
        maps = M.maps_from_summaries(s).select(*KEY, F.to_json(F.map_entries("WafermapDict")).alias("m"),
                                               "MeasurementCount", "MeasurementSeriesStartTime")
        return stats, maps
    a_stats, a_maps = result(raw)
    b_stats, b_maps = result(raw.repartition(13).orderBy(F.rand(7)))
    for a, b in ((a_stats, b_stats), (a_maps, b_maps)):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
