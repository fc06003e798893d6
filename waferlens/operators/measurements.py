"""Selection of raw probe readings and data-quality reports on it.

The measurement table is the largest input; every operator here is a scan
with pushed-down filters followed by at most one aggregation, whose partial
(map-side) phase shrinks the data before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferlens.config import DEFAULT_GEOMETRY, RAW_RUN_KEY, RUN_KEY, SelectionConfig
from waferlens.functions.selection import first_failed_reason, selected, selection_steps
from waferlens.operators.normalize import geometry_lookup

# Raw column -> canonical column of the selected-readings table, in order.
CANONICAL_COLUMNS = (
    ("InputSubstrateName", "WaferNr"),
    ("SerialNumber", "Serial"),
    ("MeasurementSession", "MeasurementSession"),
    ("MeasurementSeries", "MeasurementSeries"),
    ("SeriesSuffix", "SeriesSuffix"),
    ("MeasurementName", "MeasurementName"),
    ("Product", "Chip"),
    ("X_InputSubstrate", "X_OnWafer"),
    ("Y_InputSubstrate", "Y_OnWafer"),
    ("ValueReal", "RhMeasurement"),
    ("MeasurementSeriesStartTime", "MeasurementSeriesStartTime"),
)


def filter_measurements(raw: DataFrame, cfg: SelectionConfig = SelectionConfig()) -> DataFrame:
    """Rows passing every selection step, raw columns kept."""
    return raw.where(selected(cfg))


def rename_measurements(df: DataFrame) -> DataFrame:
    """Canonical projection: 11 renamed columns; Process and IngestedAt dropped."""
    return df.select(*[F.col(src).alias(dst) for src, dst in CANONICAL_COLUMNS])


def select_measurements(raw: DataFrame, cfg: SelectionConfig = SelectionConfig()) -> DataFrame:
    """The readings that feed wafer maps, under canonical names. Repeats stay."""
    return rename_measurements(filter_measurements(raw, cfg))


def selection_funnel(raw: DataFrame, cfg: SelectionConfig = SelectionConfig()) -> DataFrame:
    """Rows left after each cumulative selection step, from one scan.

    A single global aggregate of conditional counts; only one partial row per
    task is shuffled.
    """
    steps = selection_steps(cfg)
    aggs, cond = [F.count(F.lit(1)).alias("s0")], None
    for i, (_, pred) in enumerate(steps, start=1):
        cond = pred if cond is None else cond & pred
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"s{i}"))
    counts = raw.agg(*aggs)
    names = ["input"] + [n for n, _ in steps]
    rows = [F.struct(F.lit(i).alias("step_no"), F.lit(n).alias("step"), F.col(f"s{i}").alias("rows"))
            for i, n in enumerate(names)]
    return (counts.select(F.explode(F.array(*rows)).alias("r"))
            .select(F.col("r.step_no").cast("int").alias("step_no"), F.col("r.step"),
                    F.col("r.rows").cast("long").alias("rows")))


def rejected_measurements(raw: DataFrame, cfg: SelectionConfig = SelectionConfig()) -> DataFrame:
    """Every raw reading selection drops, with the first test it fails."""
    return raw.withColumn("reason", first_failed_reason(cfg)).where(F.col("reason").isNotNull())


def _run_columns() -> list:
    return [F.col(src).alias(dst) for src, dst in zip(RAW_RUN_KEY, RUN_KEY)]


def conflicting_sites(raw: DataFrame, cfg: SelectionConfig = SelectionConfig()) -> DataFrame:
    """Coordinates of a run holding two or more distinct readings (NaN equal to NaN)."""
    sel = filter_measurements(raw, cfg)
    return (sel.groupBy(*_run_columns(), F.col("X_InputSubstrate").alias("X_OnWafer"),
                        F.col("Y_InputSubstrate").alias("Y_OnWafer"))
            .agg(F.count_distinct("ValueReal").alias("distinct_values"),
                 F.min("ValueReal").alias("min_value"), F.max("ValueReal").alias("max_value"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("distinct_values") >= 2))


def late_arrivals(raw: DataFrame, cfg: SelectionConfig = SelectionConfig(),
                  delay_seconds: int = 30 * 86400) -> DataFrame:
    """Runs with readings that landed more than ``delay_seconds`` after their series start."""
    sel = filter_measurements(raw, cfg)
    delay_us = F.unix_micros("IngestedAt") - F.unix_micros("MeasurementSeriesStartTime")
    return (sel.groupBy(*_run_columns())
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay_us > F.lit(delay_seconds * 1_000_000)).alias("late_rows"),
                 F.max(delay_us).alias("max_delay_us"))
            .where(F.col("late_rows") > 0))


def run_start_spread(raw: DataFrame, cfg: SelectionConfig = SelectionConfig()) -> DataFrame:
    """Runs whose readings disagree on the series start time."""
    sel = filter_measurements(raw, cfg)
    return (sel.groupBy(*_run_columns())
            .agg(F.count_distinct("MeasurementSeriesStartTime").alias("start_times"),
                 F.min("MeasurementSeriesStartTime").alias("first_start"),
                 F.max("MeasurementSeriesStartTime").alias("last_start"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("start_times") >= 2))


def value_quantiles_by_chip(raw: DataFrame, cfg: SelectionConfig = SelectionConfig(),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of selected, non-NaN readings per chip.

    ``percentile_approx`` keeps a bounded sketch per group, so a chip holding
    most of the rows costs no more memory than a small one; its rank error is
    at most rows / ``accuracy``.
    """
    sel = filter_measurements(raw, cfg).where(~F.isnan("ValueReal"))
    q = F.percentile_approx("ValueReal", [0.01, 0.5, 0.99], accuracy)
    return (sel.groupBy(F.col("Product").alias("Chip"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("Chip", "rows", F.col("q")[0].alias("q01"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q99")))



def run_health(raw: DataFrame, cfg: SelectionConfig = SelectionConfig(), geometry=None,
               delay_seconds: int = 30 * 86400) -> DataFrame:
    """One data-quality row per selected run, before any map is built.

    Counts, per run: selected rows, re-delivered copies, distinct sites, sites
    holding conflicting readings, sites with a NaN reading, late rows,
    distinct start times, and sites beyond the chip's grid limits. Two
    aggregations, by (run, site) then by run, so a run holding a large share
    of all rows is spread over many tasks by its coordinates.
    """
    geometry = geometry or DEFAULT_GEOMETRY
    sel = filter_measurements(raw, cfg)
    delay_us = F.unix_micros("IngestedAt") - F.unix_micros("MeasurementSeriesStartTime")
    # Equal readings of a site are counted first, NULL equal to NULL.
    readings = (sel.groupBy(*_run_columns(), F.col("X_InputSubstrate").alias("x"), F.col("Y_InputSubstrate").alias("y"),
                            "ValueReal", "MeasurementSeriesStartTime", "SerialNumber")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(delay_us > F.lit(delay_seconds * 1_000_000)).alias("late_rows")))
    sites = (readings.groupBy(*RUN_KEY, "x", "y")
             .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                  (~F.min("ValueReal").eqNullSafe(F.max("ValueReal"))).alias("conflicting"),
                  F.bool_or(F.isnan("ValueReal")).alias("has_nan"), F.sum("late_rows").alias("late_rows"),
                  F.collect_set("MeasurementSeriesStartTime").alias("starts")))
    g = geometry_lookup(F.col("Chip"), geometry)
    beyond = (F.coalesce((F.col("x") < g["x0"]) | (F.col("x") > g["x1"]), F.lit(False))
              | F.coalesce((F.col("y") < g["y0"]) | (F.col("y") > g["y1"]), F.lit(False)))
    return (sites.groupBy(*RUN_KEY)
            .agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") - F.col("distinct_rows")).alias("copies"),
                 F.count(F.lit(1)).alias("sites"), F.count_if("conflicting").alias("conflicting_sites"),
                 F.count_if(F.col("has_nan")).alias("nan_sites"), F.sum("late_rows").alias("late_rows"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("starts")))).cast("long").alias("start_times"),
                 F.count_if(beyond).alias("sites_beyond_limits")))

# Expected-result SQL (DuckDB dialect) over views named like the input tables, stating
# what the queries above return; the tests compare each query with it.

def exact_avg_sql(x: str, places: int) -> str:
    """Mean of ``x`` taken exactly on each value's shortest decimal form, rounded half up.

    Values without such a form (NaN, infinite, huge) fall back to the double mean.
    """
    dec = f"TRY_CAST({x}::VARCHAR AS DECIMAL(38,18))"
    return (f"CASE WHEN count({x}) FILTER (WHERE {dec} IS NULL) > 0 THEN round(avg({x}), {places}) "
            f"ELSE round(avg({dec}), {places})::DOUBLE END")


def exact_mean_sql(x: str) -> str:
    """Exact decimal mean of ``x`` as a double; the double mean where a value has no decimal form."""
    dec = f"TRY_CAST({x}::VARCHAR AS DECIMAL(38,18))"
    return f"CASE WHEN count({x}) FILTER (WHERE {dec} IS NULL) > 0 THEN avg({x}) ELSE avg({dec})::DOUBLE END"


# Readings that pass selection, as a reusable common table expression.
SELECTED_READINGS_CTE = """
sel AS (
  SELECT * FROM probe_measurements
  WHERE ValueReal IS NOT NULL
    AND Product IN ('Castor', 'Pollux')
    AND Process = 'Prober'
    AND SeriesSuffix = 'L3'
    AND ((Product = 'Castor' AND MeasurementName = 'CSR_40_01_01')
      OR (Product = 'Pollux' AND MeasurementName = 'PLX_40_01_01'))
    AND MeasurementSeriesStartTime >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
)"""

SELECTED_MEASUREMENTS_SQL = "WITH " + SELECTED_READINGS_CTE + """
SELECT InputSubstrateName AS WaferNr, SerialNumber AS Serial, MeasurementSession, MeasurementSeries,
       SeriesSuffix, MeasurementName, Product AS Chip, X_InputSubstrate AS X_OnWafer,
       Y_InputSubstrate AS Y_OnWafer, ValueReal AS RhMeasurement, MeasurementSeriesStartTime
FROM sel"""

SELECTION_FUNNEL_SQL = """
WITH t AS (
  SELECT
    ValueReal IS NOT NULL AS s1,
    coalesce(Product IN ('Castor', 'Pollux'), false) AS s2,
    coalesce(Process = 'Prober', false) AS s3,
    coalesce(SeriesSuffix = 'L3', false) AS s4,
    coalesce((Product = 'Castor' AND MeasurementName = 'CSR_40_01_01')
          OR (Product = 'Pollux' AND MeasurementName = 'PLX_40_01_01'), false) AS s5,
    coalesce(MeasurementSeriesStartTime >= TIMESTAMPTZ '2026-01-01 00:00:00+00', false) AS s6
  FROM probe_measurements
)
SELECT * FROM (
  SELECT 0 AS step_no, 'input' AS step, count(*)::BIGINT AS rows FROM t
  UNION ALL SELECT 1, 'value_present', count(*) FILTER (WHERE s1) FROM t
  UNION ALL SELECT 2, 'known_product', count(*) FILTER (WHERE s1 AND s2) FROM t
  UNION ALL SELECT 3, 'process', count(*) FILTER (WHERE s1 AND s2 AND s3) FROM t
  UNION ALL SELECT 4, 'suffix', count(*) FILTER (WHERE s1 AND s2 AND s3 AND s4) FROM t
  UNION ALL SELECT 5, 'measurement_name', count(*) FILTER (WHERE s1 AND s2 AND s3 AND s4 AND s5) FROM t
  UNION ALL SELECT 6, 'since', count(*) FILTER (WHERE s1 AND s2 AND s3 AND s4 AND s5 AND s6) FROM t
)"""

REJECTED_MEASUREMENTS_SQL = """
SELECT * FROM (
  SELECT *,
    CASE
      WHEN ValueReal IS NULL THEN 'value_missing'
      WHEN NOT coalesce(Product IN ('Castor', 'Pollux'), false) THEN 'unknown_product'
      WHEN NOT coalesce(Process = 'Prober', false) THEN 'wrong_process'
      WHEN NOT coalesce(SeriesSuffix = 'L3', false) THEN 'wrong_suffix'
      WHEN NOT coalesce((Product = 'Castor' AND MeasurementName = 'CSR_40_01_01')
                     OR (Product = 'Pollux' AND MeasurementName = 'PLX_40_01_01'), false) THEN 'wrong_measurement'
      WHEN NOT coalesce(MeasurementSeriesStartTime >= TIMESTAMPTZ '2026-01-01 00:00:00+00', false) THEN 'before_cutoff'
    END AS reason
  FROM probe_measurements
) WHERE reason IS NOT NULL"""

CONFLICTING_SITES_SQL = "WITH " + SELECTED_READINGS_CTE + """
SELECT InputSubstrateName AS WaferNr, MeasurementSession, MeasurementSeries, MeasurementName,
       Product AS Chip, X_InputSubstrate AS X_OnWafer, Y_InputSubstrate AS Y_OnWafer,
       count(DISTINCT ValueReal)::BIGINT AS distinct_values, min(ValueReal) AS min_value,
       max(ValueReal) AS max_value, count(*)::BIGINT AS rows
FROM sel GROUP BY ALL HAVING count(DISTINCT ValueReal) >= 2"""

LATE_ARRIVALS_SQL = "WITH " + SELECTED_READINGS_CTE + """
SELECT InputSubstrateName AS WaferNr, MeasurementSession, MeasurementSeries, MeasurementName,
       Product AS Chip, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(IngestedAt) - epoch_us(MeasurementSeriesStartTime) > 2592000000000)::BIGINT
         AS late_rows,
       max(epoch_us(IngestedAt) - epoch_us(MeasurementSeriesStartTime))::BIGINT AS max_delay_us
FROM sel GROUP BY ALL
HAVING count(*) FILTER (WHERE epoch_us(IngestedAt) - epoch_us(MeasurementSeriesStartTime) > 2592000000000) > 0"""

RUN_START_SPREAD_SQL = "WITH " + SELECTED_READINGS_CTE + """
SELECT InputSubstrateName AS WaferNr, MeasurementSession, MeasurementSeries, MeasurementName,
       Product AS Chip, count(DISTINCT MeasurementSeriesStartTime)::BIGINT AS start_times,
       min(MeasurementSeriesStartTime) AS first_start, max(MeasurementSeriesStartTime) AS last_start,
       count(*)::BIGINT AS rows
FROM sel GROUP BY ALL HAVING count(DISTINCT MeasurementSeriesStartTime) >= 2"""
