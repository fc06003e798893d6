"""Control charts: runs whose typical reading leaves the limits set by the time before them.

A run's baseline are all runs of its chip and measurement that started in the
preceding 30 days. Whole days are summed up once, as moments that merge without
loss of precision; only a baseline's first and last day are looked at run by
run. So a task holds one day of one chip at most, and every run is read twice,
however many runs a baseline has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferlens.config import RUN_KEY
from waferlens.functions.maps import median_of_sorted, sorted_values
from waferlens.operators.normalize import MAP_ROWS_CTE, usable_maps

BASELINE_DAYS = 30
#: Standard deviations that a run may lie off its baseline's mean, and what counts as rounding.
SIGMAS, ROUNDING = 3.0, 1e-6
_DAY = 86_400_000_000
_SERIES = ["Chip", "MeasurementName"]


def _moments(level: Column, window: Window | None = None) -> Column:
    """Count, mean, and sum of squared distances from the mean."""
    over = (lambda c: c.over(window)) if window is not None else (lambda c: c)
    n = over(F.count(level))
    return F.struct(n.alias("n"), F.coalesce(over(F.avg(level)), F.lit(0.0)).alias("mean"),
                    F.coalesce(over(F.var_pop(level)) * n, F.lit(0.0)).alias("squares"))


def control_chart(maps: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Per usable run: its median reading as ``level``, its baseline, and whether it is ``out_of_control``.

    Runs that start together are not in each other's baseline. With fewer than
    two baseline runs, its mean, deviation and verdict are NULL.
    """
    runs = usable_maps(maps).select(*RUN_KEY, median_of_sorted(sorted_values(F.col("WafermapDict"))).alias("level"),
                                    F.unix_micros("MeasurementSeriesStartTime").alias("t"))
    day = F.floor(F.col("t") / _DAY).alias("day")
    daily = runs.groupBy(*_SERIES, day).agg(_moments(F.col("level")).alias("moments"))
    between = (daily.select(*_SERIES, F.explode(F.sequence(F.col("day") + 1, F.col("day") + days - 1)).alias("day"), "moments")
               .groupBy(*_SERIES, "day").agg(F.collect_list("moments").alias("between")))
    # A run leaves the baselines after ``days``: until then it counts on that day too.
    leaving = runs.select(*_SERIES, "level", (F.col("t") + days * _DAY).alias("t"), F.lit(True).alias("leaving"))
    events = runs.withColumn("leaving", F.lit(False)).unionByName(leaving, allowMissingColumns=True).withColumn("day", day)
    one_day = Window.partitionBy(*_SERIES, "day")
    earlier = one_day.orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    not_left = one_day.orderBy(F.col("t").desc()).rangeBetween(Window.unboundedPreceding, 0)
    parts = F.array(_moments(F.when(~F.col("leaving"), F.col("level")), earlier), _moments(F.when(F.col("leaving"), F.col("level")), not_left))
    found = events.withColumn("parts", parts).where("NOT leaving").join(between, [*_SERIES, "day"], "left").withColumn(
        "parts", F.when(F.col("t").isNull(), F.slice("parts", 1, 0)).otherwise(F.concat("parts", F.coalesce("between", F.slice("parts", 1, 0)))))
    total = lambda of: F.aggregate("parts", F.lit(0.0), lambda acc, p: acc + of(p))
    n, mean, sd = F.col("baseline_runs"), F.col("baseline_mean"), F.col("baseline_sd")
    found = found.withColumn("baseline_runs", total(lambda p: p["n"].cast("double")).cast("long"))
    found = found.withColumn("baseline_mean", F.when(n > 1, total(lambda p: p["n"] * p["mean"]) / n))
    spread = total(lambda p: p["squares"] + p["n"] * (p["mean"] - mean) * (p["mean"] - mean))
    found = found.withColumn("baseline_sd", F.when(n > 1, F.sqrt(spread / (n - 1))))
    return found.select(*RUN_KEY, "level", "baseline_runs", "baseline_mean", "baseline_sd",
                        (F.abs(F.col("level") - mean) > SIGMAS * sd + ROUNDING).alias("out_of_control"))


CONTROL_CHART_SQL = "WITH " + MAP_ROWS_CTE + """,
started AS (
  SELECT u.WaferNr, u.MeasurementSession, u.MeasurementSeries, u.MeasurementName, u.Chip, u.median AS level,
         epoch_us(w.MeasurementSeriesStartTime) AS t
  FROM usable u JOIN wafer_maps w
    ON u.WaferNr = w.WaferNr AND u.MeasurementSession IS NOT DISTINCT FROM w.MeasurementSession
   AND u.MeasurementSeries = w.MeasurementSeries AND u.MeasurementName = w.MeasurementName AND u.Chip = w.Chip
),
chart AS (
  SELECT a.*, count(b.level)::BIGINT AS baseline_runs, avg(b.level) AS mean, stddev_samp(b.level) AS sd
  FROM started a LEFT JOIN started b
    ON a.Chip = b.Chip AND a.MeasurementName = b.MeasurementName AND b.t < a.t AND a.t - b.t <= 2592000000000
  GROUP BY ALL
)
SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip, level, baseline_runs,
       CASE WHEN baseline_runs > 1 THEN mean END AS baseline_mean, CASE WHEN baseline_runs > 1 THEN sd END AS baseline_sd,
       CASE WHEN baseline_runs > 1 THEN abs(level - mean) > 3 * sd + 0.000001 END AS out_of_control
FROM chart"""
