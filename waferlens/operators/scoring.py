"""Per-run statistics, placeholder scoring and daily yield summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferlens.config import MAX_PASS_RANGE, PLACEHOLDER_MODEL_VERSION, RUN_KEY
from waferlens.functions.scoring import exact_mean_rounded, quality_score, wafer_status
from waferlens.operators.maps import SITE_ENTRY, entries_to_map
from waferlens.operators.measurements import SELECTED_READINGS_CTE, exact_avg_sql, exact_mean_sql

PREDICTION_PASSTHROUGH = ("substrate_id", "serial", "measurement_session", "series_suffix",
                          "measurement_name", "wafermap", "wafermap_normalized")


def _normalized_entries(entries: Column, lo: Column, hi: Column) -> Column:
    """(v - lo) / (hi - lo) per entry; all 0.0 for a flat run; NaN bounds give NaN."""
    nan = F.lit(float("nan"))

    def scale(e):
        v = (F.when(F.isnan(lo) | F.isnan(hi), nan)
             .when(hi == lo, F.lit(0.0))
             .otherwise((e["value"] - lo) / (hi - lo)))
        return F.struct(e["X_OnWafer"], e["Y_OnWafer"], v.alias("value"))
    return F.transform(entries, scale)


def wafer_statistics(summaries: DataFrame) -> DataFrame:
    """The statistics table scoring reads: one row per non-conflicted run.

    Raw and min-max normalized maps travel with mean, least, greatest and count
    of the entry values, plus the earliest series start.
    """
    s = summaries.where(~F.col("conflicted"))
    lo, hi = F.col("min_value"), F.col("max_value")
    return s.select(
        F.col("WaferNr").alias("substrate_id"), F.col("serial"),
        F.col("MeasurementSession").alias("measurement_session"),
        F.col("MeasurementSeries").alias("measurement_series"),
        F.col("series_suffix"), F.col("MeasurementName").alias("measurement_name"),
        F.col("Chip").alias("chip"),
        entries_to_map(F.col(SITE_ENTRY)).alias("wafermap"),
        entries_to_map(_normalized_entries(F.col(SITE_ENTRY), lo, hi)).alias("wafermap_normalized"),
        "mean_value", "min_value", "max_value",
        F.col("MeasurementCount").alias("measurement_count"),
        F.col("MeasurementSeriesStartTime").alias("measurement_series_start_time"))


def predict(stats: DataFrame, model_version: str = PLACEHOLDER_MODEL_VERSION, as_of=None,
            max_range: float = MAX_PASS_RANGE, passthrough: Sequence[str] = PREDICTION_PASSTHROUGH) -> DataFrame:
    """Score each statistics row: status, quality score, model version and stamp.

    A single projection: no shuffle, fully inside whole-stage codegen.
    ``as_of`` (a literal or a column) replaces the scoring time, so a recompute
    can score by series start and keep its dates.
    """
    lo, hi = F.col("min_value"), F.col("max_value")
    ts = F.current_timestamp() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    return stats.select(
        *passthrough,
        wafer_status(lo, hi, max_range).alias("wafer_status"),
        quality_score(lo, hi).alias("quality_score"),
        "mean_value", "min_value", "max_value", "measurement_count",
        F.lit(model_version).alias("model_version"),
        ts.cast("timestamp").alias("prediction_timestamp"),
        F.lit("gold").alias("layer"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def daily_summary(predictions: DataFrame, time_col: str = "prediction_timestamp",
                  by: Sequence[str] = (), date_col: str = "prediction_date") -> DataFrame:
    """Per UTC date (and ``by`` columns): counts and rounded averages.

    ``total_substrates`` counts non-NULL ids, not distinct ones. Averages are
    exact on the values' decimal forms, then rounded half up. One hash
    aggregation with a partial phase; the result has one row per day.
    """
    return (predictions.groupBy(utc_date(F.col(time_col)).alias(date_col), *by)
            .agg(F.count("substrate_id").alias("total_substrates"),
                 F.count_if(F.col("wafer_status") == "PASS").alias("passed"),
                 F.count_if(F.col("wafer_status") == "FAIL").alias("failed"),
                 exact_mean_rounded(F.col("quality_score"), 2).alias("avg_quality_score"),
                 exact_mean_rounded(F.col("mean_value"), 2).alias("avg_measurement_value"),
                 exact_mean_rounded(F.col("measurement_count"), 0).alias("avg_points_per_wafer")))


def newest_first(summary: DataFrame, date_col: str = "prediction_date") -> DataFrame:
    """Sort newest date first, NULL date last."""
    return summary.orderBy(F.col(date_col).desc_nulls_last())


def approx_daily_distinct_substrates(predictions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per UTC scoring date and an estimate of distinct wafers (HyperLogLog++).

    The sketch per day is a fixed few kilobytes, so a day holding most rows
    costs one small state, and partial sketches merge before the shuffle.
    """
    return (predictions.groupBy(utc_date(F.col("prediction_timestamp")).alias("prediction_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("substrate_id", rsd).alias("distinct_substrates")))


def stats_map_consistency(stats: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Check each statistics row against its own raw map (NULL equal to NULL, NaN to NaN).

    Row-local array expressions: the map's count, least, greatest and mean.
    """
    m = F.col("wafermap")
    vals = F.map_values(m)
    n = F.size(vals)
    least = F.array_min(vals)
    greatest = F.array_max(vals)
    total = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v)
    mean = F.when(n > 0, F.try_divide(total, n))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a.eqNullSafe(b), F.lit(False))

    mv = F.col("mean_value")
    close = (F.abs(mv - mean) <= F.lit(rel_tol) * F.greatest(F.abs(mv), F.abs(mean)))
    mean_ok = (F.when(mv.isNull() | mean.isNull(), mv.isNull() & mean.isNull())
               .when(F.isnan(mv) | F.isnan(mean), F.isnan(mv) & F.isnan(mean))
               .otherwise(F.coalesce(close | (mv == mean), F.lit(False))))
    return (stats.where(m.isNotNull())
            .select("substrate_id", "measurement_session", "measurement_name",
                    same(F.col("measurement_count"), n.cast("long")).alias("count_ok"),
                    same(F.col("min_value"), least).alias("min_ok"),
                    same(F.col("max_value"), greatest).alias("max_ok"),
                    mean_ok.alias("mean_ok")))


def run_scores(summaries: DataFrame, max_range: float = MAX_PASS_RANGE) -> DataFrame:
    """Score each non-conflicted run straight from its raw statistics."""
    lo, hi = F.col("min_value"), F.col("max_value")
    return (summaries.where(~F.col("conflicted"))
            .select(*RUN_KEY, "min_value", "max_value", "mean_value",
                    F.col("MeasurementCount").alias("measurement_count"),
                    wafer_status(lo, hi, max_range).alias("wafer_status"),
                    quality_score(lo, hi).alias("quality_score")))


# Expected-result SQL (DuckDB dialect) over views named like the input tables, stating
# what the queries above return; the tests compare each query with it.

# Per non-conflicted run: least, greatest, mean, count of its distinct sites' values.
SCORED_RUNS_CTE = SELECTED_READINGS_CTE + """,
site AS (
  SELECT InputSubstrateName, MeasurementSession, MeasurementSeries, MeasurementName, Product,
         X_InputSubstrate, Y_InputSubstrate, min(ValueReal) AS lo, max(ValueReal) AS hi,
         min(MeasurementSeriesStartTime) AS start
  FROM sel GROUP BY ALL
),
run AS (
  SELECT InputSubstrateName AS WaferNr, MeasurementSession, MeasurementSeries, MeasurementName,
         Product AS Chip, min(lo) AS min_value, max(lo) AS max_value, avg(lo) AS mean_value,
         count(*) AS measurement_count, min(start) AS start,
         bool_or(NOT coalesce(lo = hi, false)) AS conflicted
  FROM site GROUP BY ALL
),
scored AS (
  SELECT *, CASE WHEN max_value - min_value < 10 THEN 'PASS' ELSE 'FAIL' END AS wafer_status,
         coalesce(round(TRY_CAST((CASE WHEN max_value > 0 THEN min_value / max_value * 100 ELSE 0.0 END)::VARCHAR
                                 AS DECIMAL(38,18)), 2)::DOUBLE,
                  CASE WHEN max_value > 0 THEN min_value / max_value * 100 ELSE 0.0 END) AS quality_score
  FROM run WHERE NOT conflicted
)"""

RUN_SCORES_SQL = "WITH " + SCORED_RUNS_CTE + """
SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip, min_value, max_value,
       mean_value, measurement_count::BIGINT AS measurement_count, wafer_status, quality_score
FROM scored"""

WAFER_HISTORY_SQL = "WITH " + SCORED_RUNS_CTE + """
SELECT WaferNr, count(*)::BIGINT AS runs, count(*) FILTER (WHERE wafer_status = 'PASS')::BIGINT AS passed,
       count(*) FILTER (WHERE wafer_status = 'FAIL')::BIGINT AS failed,
       min(start) AS first_start, max(start) AS last_start
FROM scored GROUP BY WaferNr"""

YIELD_BY_CHIP_AND_DAY_SQL = "WITH " + SCORED_RUNS_CTE + """
SELECT CAST(start AT TIME ZONE 'UTC' AS DATE) AS start_date, Chip, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE wafer_status = 'PASS')::BIGINT AS passed,
       count(*) FILTER (WHERE wafer_status = 'FAIL')::BIGINT AS failed,
       (count(*) FILTER (WHERE wafer_status = 'PASS'))::DOUBLE / count(*) AS pass_rate
FROM scored GROUP BY ALL"""

# Exact decimal means of the scores and of each run's exact mean, per run start date.
MEASUREMENTS_TO_DAILY_YIELD_SQL = "WITH " + SCORED_RUNS_CTE.replace(
    "avg(lo) AS mean_value", exact_mean_sql("lo") + " AS mean_value") + """
SELECT CAST(start AT TIME ZONE 'UTC' AS DATE) AS prediction_date, count(*)::BIGINT AS total_substrates,
       count(*) FILTER (WHERE wafer_status = 'PASS')::BIGINT AS passed,
       count(*) FILTER (WHERE wafer_status = 'FAIL')::BIGINT AS failed,
       """ + exact_avg_sql("quality_score", 2) + """ AS avg_quality_score,
       """ + exact_avg_sql("mean_value", 2) + """ AS avg_measurement_value,
       round(avg(measurement_count::DECIMAL(38,0)), 0)::DOUBLE AS avg_points_per_wafer
FROM scored GROUP BY ALL"""

DAILY_YIELD_SUMMARY_SQL = """
SELECT CAST(prediction_timestamp AT TIME ZONE 'UTC' AS DATE) AS prediction_date,
       count(substrate_id)::BIGINT AS total_substrates,
       count(*) FILTER (WHERE wafer_status = 'PASS')::BIGINT AS passed,
       count(*) FILTER (WHERE wafer_status = 'FAIL')::BIGINT AS failed,
       """ + exact_avg_sql("quality_score", 2) + """ AS avg_quality_score,
       """ + exact_avg_sql("mean_value", 2) + """ AS avg_measurement_value,
       round(avg(measurement_count::DECIMAL(38,0)), 0)::DOUBLE AS avg_points_per_wafer
FROM wafer_predictions GROUP BY 1"""

DAILY_YIELD_BY_MODEL_SQL = """
SELECT CAST(prediction_timestamp AT TIME ZONE 'UTC' AS DATE) AS prediction_date, model_version,
       count(substrate_id)::BIGINT AS total_substrates,
       count(*) FILTER (WHERE wafer_status = 'PASS')::BIGINT AS passed,
       count(*) FILTER (WHERE wafer_status = 'FAIL')::BIGINT AS failed,
       """ + exact_avg_sql("quality_score", 2) + """ AS avg_quality_score,
       """ + exact_avg_sql("mean_value", 2) + """ AS avg_measurement_value,
       round(avg(measurement_count::DECIMAL(38,0)), 0)::DOUBLE AS avg_points_per_wafer
FROM wafer_predictions GROUP BY 1, 2"""
