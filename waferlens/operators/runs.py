"""Reports on whole runs: sites that block a pass, drift between runs, early failure, and repair.

Values at one run's sites are compared inside the run's own row, by array
expressions that pass once over its sorted sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferlens.config import MAX_PASS_RANGE, RUN_KEY
from waferlens.functions.maps import median_of_sorted
from waferlens.functions.scoring import wafer_status
from waferlens.operators.maps import SITE_ENTRY, entries_to_map, stamp
from waferlens.operators.scoring import SCORED_RUNS_CTE
from waferlens.operators.measurements import SELECTED_READINGS_CTE

#: A wafer's runs that differ in nothing but the session follow each other.
SERIES_KEY = tuple(k for k in RUN_KEY if k != "MeasurementSession")


def _is_finite(v: Column) -> Column:
    return ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))


def sites_blocking_pass(summaries: DataFrame, max_range: float = MAX_PASS_RANGE) -> DataFrame:
    """Per failing run: the fewest sites to take away so that the rest would pass.

    The sites that may stay are the longest stretch of sorted finite values
    whose range is below ``max_range``. One pass finds its length: the stretch
    ends at each value in turn and its start moves on only when the range is
    too wide, so that it never gets shorter.
    """
    failing = summaries.where(~F.col("conflicted") & (wafer_status(F.col("min_value"), F.col("max_value"), max_range) == "FAIL"))
    finite = F.array_sort(F.filter(F.transform(SITE_ENTRY, lambda e: e["value"]), _is_finite))
    runs = failing.select(*RUN_KEY, F.col("MeasurementCount").alias("sites"), finite.alias("finite"))

    def advance(acc: Column, value: Column) -> Column:
        fits = value - F.get(acc["finite"], acc["start"]) < F.lit(max_range)
        return F.struct(acc["finite"].alias("finite"), (acc["start"] + F.when(fits, 0).otherwise(1)).alias("start"))

    first = F.struct(F.col("finite"), F.lit(0).alias("start"))
    stay = F.size("finite") - F.aggregate("finite", first, advance, lambda acc: acc["start"])
    return (runs.select(*RUN_KEY, "sites", (F.col("sites") - stay).alias("blocking_sites"))
            .withColumn("blocking_share", F.col("blocking_sites") / F.col("sites")))


def run_to_run_drift(summaries: DataFrame) -> DataFrame:
    """Compare each run with the same wafer's previous run, at the sites they share.

    ``summaries`` should be a stored table, because it is read three times. Runs
    are put in order by their keys alone: a reference wafer with very many runs
    puts only narrow rows into one task, and its maps are joined by run.
    """
    runs = summaries.where(~F.col("conflicted"))
    order = Window.partitionBy(*SERIES_KEY).orderBy("MeasurementSeriesStartTime", "MeasurementSession")
    follows = (runs.select(*RUN_KEY, F.lag("MeasurementSession").over(order).alias("previous_session"),
                           F.row_number().over(order).alias("_nth")).where("_nth > 1").drop("_nth"))

    def sites(name: str, session: str) -> DataFrame:
        """Usable sites of all runs, under key columns of their own."""
        usable = F.filter(SITE_ENTRY, lambda e: e["X_OnWafer"].isNotNull() & e["Y_OnWafer"].isNotNull() & _is_finite(e["value"]))
        tagged = F.transform(usable, lambda e: F.struct(
            e["X_OnWafer"].alias("x"), e["Y_OnWafer"].alias("y"), F.lit(name == "current").alias("current"), e["value"].alias("value")))
        keys = [F.col(k).alias(f"_{session if k == 'MeasurementSession' else k}") for k in RUN_KEY]
        return runs.select(*keys, tagged.alias(name))

    def matching(right: DataFrame, session: str) -> Column:
        on = follows[session].eqNullSafe(right[f"_{session}"])
        for k in SERIES_KEY:
            on = on & follows[k].eqNullSafe(right[f"_{k}"])
        return on

    current, previous = sites("current", "MeasurementSession"), sites("previous", "previous_session")
    pairs = (follows.join(current, matching(current, "MeasurementSession"))
             .select(*[follows[c] for c in follows.columns], "current"))
    pairs = (pairs.join(previous, matching(previous, "previous_session"))
             .select(*[follows[c] for c in follows.columns], F.array_sort(F.concat("previous", "current")).alias("both")))
    # In sorted order, a site's previous value stands just before its current one.
    rest = F.greatest(F.size("both") - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice("both", F.lit(1), rest).alias("a"), F.slice("both", F.lit(2), rest).alias("b"))
    shared = F.filter(neighbours, lambda n: (n["a"]["x"] == n["b"]["x"]) & (n["a"]["y"] == n["b"]["y"]))
    changes = F.array_sort(F.transform(shared, lambda n: n["b"]["value"] - n["a"]["value"]))
    return (pairs.select(*follows.columns, changes.alias("changes"))
            .select(*follows.columns, F.size("changes").cast("long").alias("shared_sites"),
                    median_of_sorted(F.col("changes")).alias("median_change"),
                    F.array_max(F.transform("changes", F.abs)).alias("max_abs_change")))


def repaired_runs(readings: DataFrame, as_of=None) -> DataFrame:
    """Maps of conflicted runs in which each site's latest reading stands.

    ``readings`` are the selected rows of conflicted runs with their
    ``IngestedAt``. A run stays ``conflicted`` if a site's latest readings differ
    among themselves, or if readings without a full coordinate differ: these may
    come from different sites.
    """
    v = F.col("RhMeasurement")
    # Greatest and least of the latest readings; NaN ranks highest, so the least one is looked for among numbers first.
    highest = F.max(F.struct("IngestedAt", v.alias("value")))
    lowest = F.max(F.struct("IngestedAt", (~F.isnan(v)).alias("number"), (-v).alias("negative")))
    sites = (readings.groupBy(*RUN_KEY, "X_OnWafer", "Y_OnWafer")
             .agg(highest["value"].alias("value"), (-lowest["negative"]).alias("least"),
                  (~F.min(v).eqNullSafe(F.max(v))).alias("replaced"),
                  F.min("MeasurementSeriesStartTime").alias("start")))
    no_site = F.col("X_OnWafer").isNull() | F.col("Y_OnWafer").isNull()
    open_site = ~F.col("value").eqNullSafe(F.col("least")) | (no_site & F.col("replaced"))
    runs = (sites.groupBy(*RUN_KEY)
            .agg(F.array_sort(F.collect_list(F.struct("X_OnWafer", "Y_OnWafer", "value"))).alias(SITE_ENTRY),
                 F.count(F.lit(1)).alias("MeasurementCount"), F.count_if("replaced").alias("replaced_sites"),
                 F.min("start").alias("MeasurementSeriesStartTime"), F.bool_or(open_site).alias("conflicted")))
    maps = runs.select(*RUN_KEY, entries_to_map(F.col(SITE_ENTRY)).alias("WafermapDict"), "MeasurementCount",
                       "replaced_sites", "MeasurementSeriesStartTime", "conflicted")
    return stamp(maps, "silver", "GeneratedAt", as_of)


# Expected-result SQL (DuckDB dialect) over views named like the input tables, stating
# what the queries above return; the tests compare each query with it.

SITES_BLOCKING_PASS_SQL = "WITH " + SCORED_RUNS_CTE + """,
failing AS (
  SELECT s.* FROM site s JOIN scored r
    ON s.InputSubstrateName = r.WaferNr AND s.MeasurementSession IS NOT DISTINCT FROM r.MeasurementSession
   AND s.MeasurementSeries = r.MeasurementSeries AND s.MeasurementName = r.MeasurementName AND s.Product = r.Chip
  WHERE r.wafer_status = 'FAIL'
),
-- For each value as the least one that stays: the sites that could stay with it.
stay AS (
  SELECT a.InputSubstrateName, a.MeasurementSession, a.MeasurementSeries, a.MeasurementName, a.Product, a.lo,
         count(*) AS sites
  FROM (SELECT DISTINCT * EXCLUDE (X_InputSubstrate, Y_InputSubstrate, hi, start) FROM failing WHERE isfinite(lo)) a
  JOIN failing b
    ON a.InputSubstrateName = b.InputSubstrateName AND a.MeasurementSession IS NOT DISTINCT FROM b.MeasurementSession
   AND a.MeasurementSeries = b.MeasurementSeries AND a.MeasurementName = b.MeasurementName AND a.Product = b.Product
   AND isfinite(b.lo) AND b.lo >= a.lo AND b.lo - a.lo < 10
  GROUP BY ALL
),
most AS (
  SELECT * EXCLUDE (lo, sites), max(sites) AS stay FROM stay GROUP BY ALL
)
SELECT f.InputSubstrateName AS WaferNr, f.MeasurementSession, f.MeasurementSeries, f.MeasurementName,
       f.Product AS Chip, count(*)::BIGINT AS sites,
       (count(*) - coalesce(any_value(stay), 0))::BIGINT AS blocking_sites,
       (count(*) - coalesce(any_value(stay), 0)) / count(*) AS blocking_share
FROM failing f LEFT JOIN most m
  ON f.InputSubstrateName = m.InputSubstrateName AND f.MeasurementSession IS NOT DISTINCT FROM m.MeasurementSession
 AND f.MeasurementSeries = m.MeasurementSeries AND f.MeasurementName = m.MeasurementName AND f.Product = m.Product
GROUP BY 1, 2, 3, 4, 5"""

RUN_TO_RUN_DRIFT_SQL = "WITH " + SCORED_RUNS_CTE + """,
ordered AS (
  SELECT *, lag(MeasurementSession) OVER w AS previous_session, row_number() OVER w AS nth FROM scored
  WINDOW w AS (PARTITION BY WaferNr, MeasurementSeries, MeasurementName, Chip
               ORDER BY start, MeasurementSession NULLS FIRST)
),
change AS (
  SELECT c.InputSubstrateName, c.MeasurementSession, c.MeasurementSeries, c.MeasurementName, c.Product,
         p.MeasurementSession AS previous_session, c.lo - p.lo AS change
  FROM site c JOIN site p USING (InputSubstrateName, MeasurementSeries, MeasurementName, Product,
                                 X_InputSubstrate, Y_InputSubstrate)
  WHERE isfinite(c.lo) AND isfinite(p.lo)
)
SELECT o.WaferNr, o.MeasurementSession, o.MeasurementSeries, o.MeasurementName, o.Chip, o.previous_session,
       count(change)::BIGINT AS shared_sites, median(change) AS median_change, max(abs(change)) AS max_abs_change
FROM ordered o LEFT JOIN change c
  ON o.WaferNr = c.InputSubstrateName AND o.MeasurementSession IS NOT DISTINCT FROM c.MeasurementSession
 AND o.MeasurementSeries = c.MeasurementSeries AND o.MeasurementName = c.MeasurementName AND o.Chip = c.Product
 AND o.previous_session IS NOT DISTINCT FROM c.previous_session
WHERE o.nth > 1 GROUP BY 1, 2, 3, 4, 5, 6"""

EARLY_FAIL_ALERTS_SQL = "WITH " + SELECTED_READINGS_CTE + """,
landed AS (
  SELECT InputSubstrateName AS WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Product AS Chip,
         IngestedAt, min(ValueReal) OVER w AS least_value, max(ValueReal) OVER w AS greatest_value
  FROM sel
  WINDOW w AS (PARTITION BY InputSubstrateName, MeasurementSession, MeasurementSeries, MeasurementName, Product
               ORDER BY IngestedAt RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip, min(IngestedAt) AS failed_at,
       arg_min(least_value, IngestedAt) AS least_value, arg_min(greatest_value, IngestedAt) AS greatest_value
FROM landed WHERE NOT coalesce(greatest_value - least_value < 10, false) GROUP BY ALL"""
