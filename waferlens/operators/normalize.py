"""Per-run centering and scaling of stored wafer maps, and map-level reports.

A stored map is one row per run, so the run's median, least and greatest value
come from sorting that row's own values: no shuffle, no join back. Only
operators that combine runs (per chip, per site) aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferlens.config import DEFAULT_GEOMETRY, RUN_KEY, ChipGeometry
from waferlens.functions.maps import is_usable, median_of_sorted, sorted_values, unusable_reason


def geometry_lookup(chip: Column, geometry: Mapping[str, ChipGeometry] = DEFAULT_GEOMETRY) -> Column:
    """Chip -> struct(x0, x1, y0, y1) from a literal map; NULL for an unknown chip."""
    kv = []
    for name, g in geometry.items():
        kv += [F.lit(name), F.struct(F.lit(g.x0).alias("x0"), F.lit(g.x1).alias("x1"),
                                     F.lit(g.y0).alias("y0"), F.lit(g.y1).alias("y1"))]
    return F.create_map(*kv)[chip]


def usable_maps(maps: DataFrame, geometry: Mapping[str, ChipGeometry] = DEFAULT_GEOMETRY) -> DataFrame:
    """Rows that can be rendered: known chip, finite values, no NULL coordinate, three non-collinear sites."""
    return maps.where(is_usable(F.col("WafermapDict"), F.col("Chip"), tuple(geometry)))


def with_run_center(maps: DataFrame) -> DataFrame:
    """Add the run's median and the least and greatest centered value, per row."""
    vals = sorted_values(F.col("WafermapDict"))
    return (maps.withColumn("_vals", vals)
            .withColumn("median", median_of_sorted(F.col("_vals")))
            .withColumn("cmin", F.try_element_at("_vals", F.lit(1)) - F.col("median"))
            .withColumn("cmax", F.try_element_at("_vals", F.lit(-1)) - F.col("median"))
            .drop("_vals"))


def _entries(maps: DataFrame, *extra: str) -> DataFrame:
    e = maps.select(*RUN_KEY, *extra, F.explode("WafermapDict").alias("k", "value"))
    return e.select(*RUN_KEY, *extra, F.col("k.X_OnWafer").alias("x"), F.col("k.Y_OnWafer").alias("y"), "value")


def normalized_value(c: Column, lo: Column, hi: Column) -> Column:
    """(c - lo) / (hi - lo), all 0.0 when the bounds coincide; no clipping."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((c - lo) / (hi - lo))


def median_center(maps: DataFrame) -> DataFrame:
    """One row per entry of each usable map: value and value minus the run's exact median."""
    e = _entries(with_run_center(usable_maps(maps)), "median")
    return e.select(*RUN_KEY, "x", "y", "value", (F.col("value") - F.col("median")).alias("centered"))


def normalize(maps: DataFrame, vmin: float | None = None, vmax: float | None = None,
              out_col: str = "normalized") -> DataFrame:
    """Median-centered values scaled by fixed bounds or the run's own least/greatest centered value."""
    e = _entries(with_run_center(usable_maps(maps)), "median", "cmin", "cmax")
    c = F.col("value") - F.col("median")
    lo = F.col("cmin") if vmin is None else F.lit(float(vmin))
    hi = F.col("cmax") if vmax is None else F.lit(float(vmax))
    return e.select(*RUN_KEY, "x", "y", "value", normalized_value(c, lo, hi).alias(out_col))


def approx_median_center(maps: DataFrame) -> DataFrame:
    """Center readings on a middle reading of their run instead of its exact median.

    The value is the lower of the two middle ones, found inside the map's own
    row, so nothing is shuffled.
    """
    values = F.array_sort(F.map_values("WafermapDict"))
    middle = F.element_at(values, F.ceil(F.size("WafermapDict") / 2).cast("int"))
    e = _entries(usable_maps(maps).withColumn("middle", middle), "middle")
    return e.select(*RUN_KEY, "x", "y", "value", (F.col("value") - F.col("middle")).alias("centered"))


def global_normalization_bounds(maps: DataFrame) -> DataFrame:
    """Per chip: usable runs and the least and greatest median-centered reading over all of them."""
    r = with_run_center(usable_maps(maps))
    return (r.groupBy("Chip")
            .agg(F.count(F.lit(1)).alias("runs"), F.min("cmin").alias("vmin"), F.max("cmax").alias("vmax")))


def stacked_site_map(maps: DataFrame) -> DataFrame:
    """Per chip and site: runs probing it and the mean of their per-run normalized values."""
    n = normalize(maps)
    return (n.groupBy("Chip", "x", "y")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("normalized").alias("mean_normalized")))


def run_map_statistics(maps: DataFrame) -> DataFrame:
    """Per stored map: entries, NaN count and least, greatest, mean and median of the other values."""
    m = F.col("WafermapDict")
    vals = F.coalesce(F.map_values(m), F.array().cast("array<double>"))
    finite = F.filter(F.array_sort(vals), lambda v: ~F.isnan(v) & v.isNotNull())
    k = F.size(finite)
    total = F.aggregate(finite, F.lit(0.0), lambda acc, v: acc + v)
    return maps.select(
        *RUN_KEY,
        F.size(vals).cast("long").alias("entries"),
        F.size(F.filter(vals, lambda v: F.isnan(v))).cast("long").alias("nan_values"),
        F.when(k > 0, F.try_element_at(finite, F.lit(1))).alias("min_value"),
        F.when(k > 0, F.try_element_at(finite, F.lit(-1))).alias("max_value"),
        F.when(k > 0, total / k).alias("mean_value"),
        median_of_sorted(finite).alias("median_value"))


def unusable_runs(maps: DataFrame, geometry: Mapping[str, ChipGeometry] = DEFAULT_GEOMETRY) -> DataFrame:
    """Stored maps that cannot be rendered, with the first failed check."""
    reason = unusable_reason(F.col("WafermapDict"), F.col("Chip"), tuple(geometry))
    return maps.select(*RUN_KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def sites_outside_limits(maps: DataFrame, geometry: Mapping[str, ChipGeometry] = DEFAULT_GEOMETRY) -> DataFrame:
    """Per map of a known chip: sites, sites beyond the grid limits, and the sites' bounding box."""
    g = geometry_lookup(F.col("Chip"), geometry)
    keys = F.coalesce(F.map_keys(F.col("WafermapDict")), F.array().cast("array<struct<X_OnWafer:int,Y_OnWafer:int>>"))

    def beyond(k):
        bx = (k["X_OnWafer"] < g["x0"]) | (k["X_OnWafer"] > g["x1"])
        by = (k["Y_OnWafer"] < g["y0"]) | (k["Y_OnWafer"] > g["y1"])
        return F.coalesce(bx, F.lit(False)) | F.coalesce(by, F.lit(False))
    xs = F.transform(keys, lambda k: k["X_OnWafer"])
    ys = F.transform(keys, lambda k: k["Y_OnWafer"])
    return (maps.where(F.col("Chip").isin(list(geometry)))
            .select(*RUN_KEY, F.size(keys).cast("long").alias("sites"),
                    F.size(F.filter(keys, beyond)).cast("long").alias("outside"),
                    F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
                    F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y")))


def chip_grid(maps: DataFrame, geometry: Mapping[str, ChipGeometry] = DEFAULT_GEOMETRY) -> DataFrame:
    """Every integer node of each known chip present in the maps; row 0 is the lowest y."""
    chips = maps.select("Chip").where(F.col("Chip").isin(list(geometry))).distinct()
    g = geometry_lookup(F.col("Chip"), geometry)
    nodes = (chips.withColumn("g", g)
             .withColumn("y", F.explode(F.sequence(F.col("g.y0"), F.col("g.y1"))))
             .withColumn("x", F.explode(F.sequence(F.col("g.x0"), F.col("g.x1")))))
    return nodes.select("Chip", "x", "y", (F.col("x") - F.col("g.x0")).alias("col_no"),
                        (F.col("y") - F.col("g.y0")).alias("row_no"))


# Expected-result SQL (DuckDB dialect) over a view ``wafer_maps``, stating what the
# map-level queries above return.

MAP_ROWS_CTE = """
runs AS (
  SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip, WafermapDict AS m,
         list_sort(map_values(WafermapDict)) AS vals
  FROM wafer_maps
),
entries AS (
  SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip,
         e.key.X_OnWafer AS x, e.key.Y_OnWafer AS y, e.value AS value
  FROM (SELECT *, unnest(map_entries(m)) AS e FROM runs)
),
site_checks AS (
  SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip,
         count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS null_xy,
         count(*) FILTER (WHERE value IS NULL OR isnan(value) OR isinf(value)) AS bad_values,
         count(*) AS n,
         arg_min(x, (x, y)) AS ax, arg_min(y, (x, y)) AS ay, arg_max(x, (x, y)) AS bx, arg_max(y, (x, y)) AS by
  FROM entries GROUP BY ALL
),
usable AS (
  SELECT r.WaferNr, r.MeasurementSession, r.MeasurementSeries, r.MeasurementName, r.Chip, r.vals,
         (r.vals[(len(r.vals) + 1) // 2] + r.vals[len(r.vals) // 2 + 1]) / 2.0 AS median
  FROM runs r JOIN site_checks c
    ON r.WaferNr IS NOT DISTINCT FROM c.WaferNr AND r.MeasurementSession IS NOT DISTINCT FROM c.MeasurementSession
   AND r.MeasurementSeries IS NOT DISTINCT FROM c.MeasurementSeries
   AND r.MeasurementName IS NOT DISTINCT FROM c.MeasurementName AND r.Chip IS NOT DISTINCT FROM c.Chip
  WHERE r.Chip IN ('Castor', 'Pollux', 'Helena', 'Monsun') AND c.null_xy = 0 AND c.bad_values = 0 AND c.n >= 3
    AND EXISTS (SELECT 1 FROM entries e
                WHERE e.WaferNr IS NOT DISTINCT FROM r.WaferNr
                  AND e.MeasurementSession IS NOT DISTINCT FROM r.MeasurementSession
                  AND e.MeasurementSeries IS NOT DISTINCT FROM r.MeasurementSeries
                  AND e.MeasurementName IS NOT DISTINCT FROM r.MeasurementName
                  AND e.Chip IS NOT DISTINCT FROM r.Chip
                  AND (c.bx - c.ax)::DOUBLE * (e.y - c.ay) - (c.by - c.ay)::DOUBLE * (e.x - c.ax) <> 0)
),
centered AS (
  SELECT e.*, e.value - u.median AS c, u.vals[1] - u.median AS cmin, u.vals[len(u.vals)] - u.median AS cmax
  FROM entries e JOIN usable u
    ON e.WaferNr IS NOT DISTINCT FROM u.WaferNr AND e.MeasurementSession IS NOT DISTINCT FROM u.MeasurementSession
   AND e.MeasurementSeries IS NOT DISTINCT FROM u.MeasurementSeries
   AND e.MeasurementName IS NOT DISTINCT FROM u.MeasurementName AND e.Chip IS NOT DISTINCT FROM u.Chip
)"""

WAFER_MAP_ENTRIES_SQL = "WITH " + MAP_ROWS_CTE + """
SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip,
       x::DOUBLE AS x, y::DOUBLE AS y, value FROM entries"""

MEDIAN_CENTER_SQL = "WITH " + MAP_ROWS_CTE + """
SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip, x, y, value, c AS centered
FROM centered"""

NORMALIZE_PER_RUN_SQL = "WITH " + MAP_ROWS_CTE + """
SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip, x, y, value,
       CASE WHEN cmax = cmin THEN 0.0 ELSE (c - cmin) / (cmax - cmin) END AS normalized
FROM centered"""

NORMALIZE_FIXED_BOUNDS_SQL = "WITH " + MAP_ROWS_CTE + """
SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip, x, y, value,
       (c - -4.0) / (4.0 - -4.0) AS normalized
FROM centered"""

GLOBAL_NORMALIZATION_BOUNDS_SQL = "WITH " + MAP_ROWS_CTE + """
SELECT Chip, count(*)::BIGINT AS runs, min(vals[1] - median) AS vmin, max(vals[len(vals)] - median) AS vmax
FROM usable GROUP BY Chip"""

STACKED_SITE_MAP_SQL = "WITH " + MAP_ROWS_CTE + """
SELECT Chip, x, y, count(*)::BIGINT AS runs,
       avg(CASE WHEN cmax = cmin THEN 0.0 ELSE (c - cmin) / (cmax - cmin) END) AS mean_normalized
FROM centered GROUP BY ALL"""

RUN_MAP_STATISTICS_SQL = """
SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip,
       coalesce(cardinality(WafermapDict), 0)::BIGINT AS entries,
       coalesce(len(list_filter(map_values(WafermapDict), lambda v: isnan(v))), 0)::BIGINT AS nan_values,
       f[1] AS min_value, f[len(f)] AS max_value, list_avg(f) AS mean_value,
       (f[(len(f) + 1) // 2] + f[len(f) // 2 + 1]) / 2.0 AS median_value
FROM (SELECT *, list_sort(list_filter(map_values(WafermapDict), lambda v: NOT isnan(v))) AS f FROM wafer_maps)"""

SITES_OUTSIDE_LIMITS_SQL = """
WITH lim(Chip, x0, x1, y0, y1) AS (
  VALUES ('Castor', 10, 232, -5, 439), ('Pollux', 4, 224, 8, 444), ('Helena', 6, 250, 6, 336), ('Monsun', 2, 107, 0, 170)
), k AS (
  SELECT w.WaferNr, w.MeasurementSession, w.MeasurementSeries, w.MeasurementName, w.Chip, l.x0, l.x1, l.y0, l.y1,
         coalesce(map_keys(w.WafermapDict), []) AS keys
  FROM wafer_maps w JOIN lim l ON w.Chip = l.Chip
)
SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip, len(keys)::BIGINT AS sites,
       len(list_filter(keys, lambda p: coalesce(p.X_OnWafer < x0 OR p.X_OnWafer > x1, false)
                               OR coalesce(p.Y_OnWafer < y0 OR p.Y_OnWafer > y1, false)))::BIGINT AS outside,
       list_min([p.X_OnWafer for p in keys]) AS min_x, list_max([p.X_OnWafer for p in keys]) AS max_x,
       list_min([p.Y_OnWafer for p in keys]) AS min_y, list_max([p.Y_OnWafer for p in keys]) AS max_y
FROM k"""

CHIP_GRID_SQL = """
WITH lim(Chip, x0, x1, y0, y1) AS (
  VALUES ('Castor', 10, 232, -5, 439), ('Pollux', 4, 224, 8, 444), ('Helena', 6, 250, 6, 336), ('Monsun', 2, 107, 0, 170)
), c AS (SELECT l.* FROM lim l WHERE l.Chip IN (SELECT Chip FROM wafer_maps))
SELECT Chip, x::INT AS x, y::INT AS y, (x - x0)::INT AS col_no, (y - y0)::INT AS row_no
FROM c, range(x0, x1 + 1) AS rx(x), range(y0, y1 + 1) AS ry(y)"""

UNUSABLE_RUNS_SQL = """
WITH r AS (
  SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip, WafermapDict AS m,
         map_keys(WafermapDict) AS keys
  FROM wafer_maps
)
SELECT * FROM (
  SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip,
    CASE
      WHEN m IS NULL THEN 'null_map'
      WHEN cardinality(m) = 0 THEN 'empty_map'
      WHEN Chip IS NULL OR Chip NOT IN ('Castor', 'Pollux', 'Helena', 'Monsun') THEN 'unknown_chip'
      WHEN len(list_filter(keys, lambda p: p.X_OnWafer IS NULL OR p.Y_OnWafer IS NULL)) > 0 THEN 'null_coordinate'
      WHEN len(list_filter(map_values(m), lambda v: v IS NULL OR isnan(v) OR isinf(v))) > 0 THEN 'non_finite_value'
      WHEN cardinality(m) < 3 THEN 'too_few_sites'
      WHEN len(list_filter(keys, lambda p: (keys[2].X_OnWafer - keys[1].X_OnWafer)::DOUBLE * (p.Y_OnWafer - keys[1].Y_OnWafer)
                                    - (keys[2].Y_OnWafer - keys[1].Y_OnWafer)::DOUBLE * (p.X_OnWafer - keys[1].X_OnWafer) <> 0)) = 0
        THEN 'collinear'
    END AS reason
  FROM r
) WHERE reason IS NOT NULL"""
