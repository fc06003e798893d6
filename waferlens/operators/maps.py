"""Assembly of selected readings into one sparse wafer map per run.

Assembly runs in two aggregations. The first groups by run and coordinate: its
partial phase drops re-delivered copies before any shuffle, and its shuffle
spreads even a run holding a large share of all rows over many tasks, because
the coordinate is part of the hash. The second folds each run's distinct sites
into its map; a run has at most one row per probed site, a number the wafer
geometry bounds.

A run whose coordinate carries two different readings (NaN equal to NaN) is
conflicted: it gets no map and goes to quarantine with its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferlens.config import RUN_KEY
from waferlens.functions.scoring import exact_mean

SITE_ENTRY = "entries"


def run_sites(selected: DataFrame, labels: bool = False) -> DataFrame:
    """One row per run and distinct coordinate (NULL equal to NULL).

    ``lo``/``hi`` are the least and greatest reading there (NaN ranks highest);
    they differ only at a conflicting site. ``labels`` adds serial and series
    suffix, which only statistics need: Spark sorts the readings to find the
    least of a text, and hashes them otherwise.
    """
    texts = [F.min("Serial").alias("serial"), F.min("SeriesSuffix").alias("series_suffix")] if labels else []
    return (selected.groupBy(*RUN_KEY, "X_OnWafer", "Y_OnWafer")
            .agg(F.min("RhMeasurement").alias("lo"), F.max("RhMeasurement").alias("hi"),
                 F.min("MeasurementSeriesStartTime").alias("start"), *texts))


def _site_conflicts(lo: Column, hi: Column) -> Column:
    return ~F.coalesce(lo.eqNullSafe(hi), F.lit(False))


def run_summaries(sites: DataFrame) -> DataFrame:
    """One row per run: its sorted site entries, conflict flag and raw statistics.

    Statistics are over entry values (one per distinct site), not rows. Labels
    are there if the sites have them.
    """
    labels = [F.min(c).alias(c) for c in ("serial", "series_suffix") if c in sites.columns]
    entry = F.struct(F.col("X_OnWafer"), F.col("Y_OnWafer"), F.col("lo").alias("value"))
    return (sites.groupBy(*RUN_KEY)
            .agg(F.array_sort(F.collect_list(entry)).alias(SITE_ENTRY),
                 F.bool_or(_site_conflicts(F.col("lo"), F.col("hi"))).alias("conflicted"),
                 F.count(F.lit(1)).alias("MeasurementCount"),
                 F.min("start").alias("MeasurementSeriesStartTime"),
                 *labels, F.min("lo").alias("min_value"), F.max("lo").alias("max_value"),
                 exact_mean(F.col("lo")).alias("mean_value")))


def entries_to_map(entries: Column) -> Column:
    """Sorted (x, y, value) entries -> map<struct<X_OnWafer, Y_OnWafer>, double>."""
    return F.map_from_entries(F.transform(
        entries, lambda e: F.struct(F.struct(e["X_OnWafer"], e["Y_OnWafer"]).alias("k"), e["value"].alias("v"))))


def stamp(df: DataFrame, layer: str, time_col: str = "GeneratedAt", as_of=None) -> DataFrame:
    """Add the processing time and a constant ``layer`` tag."""
    ts = F.current_timestamp() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    return df.withColumn(time_col, ts.cast("timestamp")).withColumn("layer", F.lit(layer))


def maps_from_summaries(summaries: DataFrame, as_of=None) -> DataFrame:
    """Wafer-map table rows of the runs that are not conflicted."""
    maps = (summaries.where(~F.col("conflicted"))
            .select(*RUN_KEY, entries_to_map(F.col(SITE_ENTRY)).alias("WafermapDict"),
                    "MeasurementCount", "MeasurementSeriesStartTime"))
    return stamp(maps, "silver", "GeneratedAt", as_of)


def assemble_maps(selected: DataFrame, as_of=None) -> DataFrame:
    """Selected readings -> one current wafer map per non-conflicted run."""
    return maps_from_summaries(run_summaries(run_sites(selected)), as_of)


def null_safe_join_on(left: DataFrame, right: DataFrame, key=RUN_KEY) -> Column:
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def conflicted_rows(selected: DataFrame, summaries: DataFrame) -> DataFrame:
    """Selected rows of conflicted runs, for quarantine.

    A shuffle semi-join on the run key: the conflicted key set is not bounded
    by anything but the data, so it is never broadcast unchecked; adaptive
    execution turns it into a broadcast at run time when it is small.
    """
    bad = summaries.where(F.col("conflicted")).select(*RUN_KEY)
    return selected.join(bad, null_safe_join_on(selected, bad), "left_semi")


def quarantine_rows(selected: DataFrame, stored_summaries: DataFrame) -> DataFrame:
    """Like :func:`conflicted_rows`, skipping the second pass over the readings when no run conflicts.

    ``stored_summaries`` should be a stored or persisted table, so the check
    reads only its conflict flags.
    """
    if stored_summaries.where(F.col("conflicted")).limit(1).count() == 0:
        return selected.limit(0)
    return conflicted_rows(selected, stored_summaries)


def wafer_map_entries(maps: DataFrame) -> DataFrame:
    """One sample row per map entry with coordinates as doubles. NULL and empty maps give nothing."""
    e = maps.select(*RUN_KEY, F.explode("WafermapDict").alias("k", "value"))
    return e.select(*RUN_KEY, F.col("k.X_OnWafer").cast("double").alias("x"),
                    F.col("k.Y_OnWafer").cast("double").alias("y"), "value")
