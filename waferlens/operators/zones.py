"""Defect zones: connected groups of sites that deviate from their wafer map's median.

A map is one row with at most a few thousand sites, so its zones are found
inside the row: nothing is shuffled, however many maps there are. Medians and
deviations are native expressions, and maps without a deviating site are dropped
before Python sees them. Linking neighbouring sites, for which Spark has no
built-in, runs over whole Arrow batches of maps at once.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferlens.config import MAX_PASS_RANGE, RUN_KEY
from waferlens.functions.maps import median_of_sorted, sorted_values, with_row_scalars
from waferlens.operators.normalize import MAP_ROWS_CTE, usable_maps

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZONE_FIELDS = "first_x int, first_y int, sites long, min_y int, max_x int, max_y int, max_deviation double"


def _steps(row, at):
    """Rank of each coordinate among the distinct ones of its map. Maps lie at least two ranks apart."""
    import numpy as np

    order = np.lexsort((at, row))
    new = (np.diff(at[order], prepend=0) != 0) | (np.diff(row[order], prepend=-1) != 0)
    rank = np.empty(len(at), np.int64)
    rank[order] = np.cumsum(new) + row[order]
    return rank


def _linked(x, y):
    """A number for each site, equal for sites that a chain of neighbours (diagonal ones too) connects."""
    import numpy as np

    stride = int(y.max(initial=0)) + 2
    place = x * stride + y
    order = np.argsort(place)
    ends = []
    for step in (1, stride - 1, stride, stride + 1):
        at = np.minimum(np.searchsorted(place, place + step, sorter=order), len(place) - 1)
        near = np.flatnonzero(place[order[at]] == place + step)
        ends.append((near, order[at[near]]))
    a, b = (np.concatenate(e) for e in zip(*ends))
    zone = np.arange(len(place))
    while (zone[a] != zone[b]).any():
        least = np.minimum(zone[a], zone[b])
        np.minimum.at(zone, zone[a], least)
        np.minimum.at(zone, zone[b], least)
        zone = zone[zone]
    return zone


def _find_zones(limit: float):
    def find(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            sizes = np.diff(batch.column("xs").offsets.to_numpy())
            row = np.repeat(np.arange(batch.num_rows), sizes)
            x, y, off = (batch.column(c).flatten().to_numpy() for c in ("xs", "ys", "off"))
            out = off > limit
            across, along = _steps(row, x)[out], _steps(row, y)[out]
            row, x, y, off = row[out], x[out], y[out], off[out]
            if not len(row):
                continue
            zone = _linked(across, along)
            order = np.lexsort((y, x, zone))
            first = np.flatnonzero(np.diff(zone[order], prepend=-1))
            x, y, off = x[order], y[order], off[order]
            found = [x[first], y[first], np.diff(np.append(first, len(order))), np.minimum.reduceat(y, first),
                     np.maximum.reduceat(x, first), np.maximum.reduceat(y, first), np.maximum.reduceat(off, first)]
            run = pa.array(row[order][first])
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(run) for k in RUN_KEY), *map(pa.array, found)],
                                             [*RUN_KEY, *(f.split()[0] for f in ZONE_FIELDS.split(", "))])
    return find


def defect_zones(maps: DataFrame, limit: float = MAX_PASS_RANGE / 2) -> DataFrame:
    """One row per zone of each usable map: its first site (least x, then least y), size, extent and greatest deviation.

    A site deviates if it reads more than ``limit`` above or below the map's
    median. Two sites touch if neither their x nor their y lie more than one step
    apart among the coordinates that the map has. Every deviating site is in one
    zone; maps without any give no row.
    """
    entries = F.map_entries("WafermapDict")
    off = F.transform(with_row_scalars(entries, median=median_of_sorted(sorted_values(F.col("WafermapDict")))),
                      lambda z: F.abs(z["e"]["value"] - z["s"]["median"]))
    sites = usable_maps(maps).select(*RUN_KEY, F.transform(entries, lambda e: e["key"]["X_OnWafer"]).alias("xs"),
                                     F.transform(entries, lambda e: e["key"]["Y_OnWafer"]).alias("ys"), off.alias("off"))
    keys = ", ".join(f"{k} string" for k in RUN_KEY)
    return sites.where(F.array_max("off") > limit).mapInArrow(_find_zones(limit), f"{keys}, {ZONE_FIELDS}")


DEFECT_ZONES_SQL = "WITH RECURSIVE " + MAP_ROWS_CTE + """,
sites AS (
  SELECT *, dense_rank() OVER (ORDER BY WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip) AS run
  FROM centered
),
steps AS (
  SELECT *, dense_rank() OVER (PARTITION BY run ORDER BY x) AS across, dense_rank() OVER (PARTITION BY run ORDER BY y) AS along,
         row_number() OVER (ORDER BY run, x, y) AS site
  FROM sites
),
deviating AS MATERIALIZED (SELECT * FROM steps WHERE abs(c) > 5),
touching AS MATERIALIZED (
  SELECT a.site AS a, b.site AS b
  FROM deviating a JOIN deviating b ON a.run = b.run AND abs(a.across - b.across) <= 1 AND abs(a.along - b.along) <= 1
),
reached AS (
  SELECT site, site AS other FROM deviating
  UNION
  SELECT r.site, t.b FROM reached r JOIN touching t ON r.other = t.a
),
zones AS (SELECT site, min(other) AS zone FROM reached GROUP BY site)
SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip, arg_min(x, site) AS first_x, arg_min(y, site) AS first_y,
       count(*)::BIGINT AS sites, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y, max(abs(c)) AS max_deviation
FROM deviating JOIN zones USING (site)
GROUP BY zone, WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip"""
