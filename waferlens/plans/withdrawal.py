"""Take faulty readings back out of the stored maps and of everything computed from them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferlens.config import RUN_KEY, STATS_RUN_KEY
from waferlens.operators import maps as M
from waferlens.operators import measurements as MS
from waferlens.operators import scoring as SC
from waferlens.sources.locations import load
from waferlens.sources.tables import materialize, new_workspace, read_current, write_changes

#: The upload that ``withdraw_readings`` takes back: readings that landed from the first time up to the second.
FAULTY_FROM, FAULTY_TO = (datetime(2026, month, 1, tzinfo=timezone.utc) for month in (3, 4))


def _without(runs: DataFrame, kept: DataFrame) -> DataFrame:
    return runs.join(kept, M.null_safe_join_on(runs, kept), "left_anti")


def store_runs(readings: DataFrame, runs: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Assemble ``runs`` (distinct run keys) again from ``readings``, and store them in every layer of ``out_dir``.

    Maps, quarantine, statistics and predictions are maintained tables: only
    the given runs are written, as batch ``batch_id``, and those that no longer
    have a row are deleted. A repeated batch replaces itself. The daily summary
    is small and is replaced. Returns the current maps.
    """
    spark = readings.sparkSession
    own = readings.join(runs, M.null_safe_join_on(readings, runs), "left_semi")
    summaries = M.run_summaries(M.run_sites(own, labels=True)).persist()
    try:
        mapped = summaries.where(~F.col("conflicted")).select(*RUN_KEY)
        gone = _without(runs, mapped)
        gone_stats = gone.select(*[F.col(a).alias(b) for a, b in zip(RUN_KEY, STATS_RUN_KEY)])
        maps, stats = M.maps_from_summaries(summaries), SC.wafer_statistics(summaries)
        # Dated by start, a prediction keeps its day when its run is scored again.
        predictions = SC.predict(stats, as_of=F.col("measurement_series_start_time"), passthrough=(*STATS_RUN_KEY, "serial", "series_suffix"))
        write_changes(maps, f"{out_dir}/wafer_maps", batch_id, deletes=gone)
        conflicted = summaries.where(F.col("conflicted")).select(*RUN_KEY)
        write_changes(M.quarantine_rows(own, summaries), f"{out_dir}/quarantine", batch_id, deletes=_without(runs, conflicted))
        write_changes(stats, f"{out_dir}/wafer_stats", batch_id, deletes=gone_stats)
        write_changes(predictions, f"{out_dir}/wafer_predictions", batch_id, deletes=gone_stats)
    finally:
        summaries.unpersist()
    scored = read_current(spark, f"{out_dir}/wafer_predictions", STATS_RUN_KEY, predictions.schema)
    materialize(SC.daily_summary(scored), f"{out_dir}/daily_yield")
    return read_current(spark, f"{out_dir}/wafer_maps", RUN_KEY, maps.schema)


def withdraw(readings: DataFrame, faulty: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Bring all layers in line after ``faulty`` readings were taken out; ``readings`` are all that stay.

    Only runs that lose rows are written. A run without any other reading goes,
    and one whose conflict is withdrawn gets its map back.
    """
    return store_runs(readings, faulty.select(*RUN_KEY).distinct(), out_dir, batch_id)


def withdraw_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all layers, take one month's upload back out of them, and return the maps."""
    out = new_workspace(spark, "withdraw_readings")
    raw = load(spark, base_dir, "probe_measurements")
    faulty = (F.col("IngestedAt") >= F.lit(FAULTY_FROM)) & (F.col("IngestedAt") < F.lit(FAULTY_TO))
    everything = MS.select_measurements(raw)
    store_runs(everything, everything.select(*RUN_KEY).distinct(), out, 0)
    return withdraw(MS.select_measurements(raw.where(~faulty)), MS.select_measurements(raw.where(faulty)), out, 1)
