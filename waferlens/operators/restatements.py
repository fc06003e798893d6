"""How the yield of past days was restated as further readings landed.

A run's standing changes only on days when some of its readings land. So each
run has one row per such day, and each change adds to or takes from the counts
of its start date; summed up in order, these changes are the yield as known on
every day. No state is rebuilt day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferlens.config import RAW_RUN_KEY, RUN_KEY, SelectionConfig
from waferlens.functions.scoring import wafer_status
from waferlens.operators.maps import null_safe_join_on
from waferlens.operators.measurements import SELECTED_READINGS_CTE, filter_measurements
from waferlens.operators.scoring import utc_date

_SITE = [*RUN_KEY, "x", "y"]
_COUNTS = ("runs", "passed", "failed")


def _conflict_days(readings: DataFrame) -> DataFrame:
    """Per conflicted run: the first day on which one of its sites had two different readings."""
    landed = readings.groupBy(*_SITE, "value").agg(F.min("day").alias("day"))
    several = landed.groupBy(*_SITE).count().where("count > 1").drop("count")
    # Sites with several readings are few; the second of them to land makes the conflict.
    there = landed.join(several, null_safe_join_on(landed, several, _SITE), "left_semi")
    second = there.groupBy(*_SITE).agg(F.array_sort(F.collect_list("day"))[1].alias("day"))
    return second.groupBy(*RUN_KEY).agg(F.min("day").alias("conflict_day"))


def yield_restatements(raw: DataFrame, cfg: SelectionConfig = SelectionConfig()) -> DataFrame:
    """``start_date, known_date, runs, passed, failed``: one row whenever a start date's counts changed.

    A run counts from the day its first reading landed until one of its sites
    has two different readings. It may change its verdict, or its start date if
    an earlier start becomes known.
    """
    keys = [F.col(a).alias(b) for a, b in zip(RAW_RUN_KEY, RUN_KEY)]
    readings = filter_measurements(raw, cfg).select(
        *keys, F.col("X_InputSubstrate").alias("x"), F.col("Y_InputSubstrate").alias("y"), F.col("ValueReal").alias("value"),
        utc_date(F.col("IngestedAt")).alias("day"), F.col("MeasurementSeriesStartTime").alias("start"))
    days = readings.groupBy(*RUN_KEY, "day").agg(F.min("value").alias("least"), F.max("value").alias("greatest"), F.min("start").alias("start"))
    conflicts = _conflict_days(readings)
    days = days.join(conflicts.withColumnsRenamed({k: f"_{k}" for k in RUN_KEY}),
                     [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in RUN_KEY], "left")
    order = Window.partitionBy(*RUN_KEY).orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    status = wafer_status(F.min("least").over(so_far), F.max("greatest").over(so_far))
    standing = F.when(F.col("conflict_day").isNull() | (F.col("day") < F.col("conflict_day")),
                      F.struct(utc_date(F.min("start").over(so_far)).alias("start_date"), status.alias("status")))
    changes = days.select(*RUN_KEY, "day", standing.alias("now")).select("day", "now", F.lag("now").over(order).alias("before"))
    changes = changes.where(~F.col("now").eqNullSafe(F.col("before")))
    counted = changes.select("day", F.explode(F.array(F.struct(F.col("now").alias("at"), F.lit(1).alias("by")),
                                                      F.struct(F.col("before").alias("at"), F.lit(-1).alias("by")))).alias("c")).where("c.at IS NOT NULL")
    by = F.col("c.by")
    moved = counted.groupBy(F.col("c.at.start_date").alias("start_date"), F.col("day").alias("known_date")).agg(
        F.sum(by).alias("runs"), *[F.sum(F.when(F.col("c.at.status") == s, by).otherwise(0)).alias(c) for s, c in (("PASS", "passed"), ("FAIL", "failed"))])
    known = Window.partitionBy("start_date").orderBy("known_date").rowsBetween(Window.unboundedPreceding, 0)
    changed = moved.where(" OR ".join(f"{c} <> 0" for c in _COUNTS))
    return changed.select("start_date", "known_date", *[F.sum(c).over(known).alias(c) for c in _COUNTS])


# All runs as known on every day, compared day by day.
YIELD_RESTATEMENTS_SQL = "WITH " + SELECTED_READINGS_CTE + """,
days AS (SELECT DISTINCT CAST(IngestedAt AT TIME ZONE 'UTC' AS DATE) AS d FROM sel),
site AS (
  SELECT d, InputSubstrateName, MeasurementSession, MeasurementSeries, MeasurementName, Product, X_InputSubstrate, Y_InputSubstrate,
         min(ValueReal) AS lo, max(ValueReal) AS hi, min(MeasurementSeriesStartTime) AS start
  FROM sel JOIN days ON CAST(IngestedAt AT TIME ZONE 'UTC' AS DATE) <= d GROUP BY ALL
),
run AS (
  SELECT d, InputSubstrateName, MeasurementSession, MeasurementSeries, MeasurementName, Product,
         min(lo) AS least, max(hi) AS greatest, min(start) AS start, bool_or(NOT coalesce(lo = hi, false)) AS conflicted
  FROM site GROUP BY ALL
),
counts AS (
  SELECT CAST(start AT TIME ZONE 'UTC' AS DATE) AS s, d, count(*) AS runs, count(*) FILTER (WHERE greatest - least < 10) AS passed
  FROM run WHERE NOT conflicted GROUP BY ALL
),
grid AS (
  SELECT s, d, coalesce(runs, 0) AS runs, coalesce(passed, 0) AS passed
  FROM (SELECT DISTINCT s FROM counts) CROSS JOIN days LEFT JOIN counts USING (s, d)
)
SELECT s AS start_date, d AS known_date, runs::BIGINT AS runs, passed::BIGINT AS passed, (runs - passed)::BIGINT AS failed
FROM (SELECT *, lag(runs, 1, 0) OVER w AS runs_before, lag(passed, 1, 0) OVER w AS passed_before FROM grid WINDOW w AS (PARTITION BY s ORDER BY d))
WHERE runs <> runs_before OR passed <> passed_before"""
