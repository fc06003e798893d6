"""Multi-layer jobs: incremental map merges and a full refresh of every layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferlens.config import RUN_KEY, SelectionConfig
from waferlens.operators import maps as M
from waferlens.operators import measurements as MS
from waferlens.operators import raster as R
from waferlens.operators import scoring as SC
from waferlens.sources.locations import load
from waferlens.sources.tables import materialize, new_workspace, read_current, write_changes

MERGE_CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def _semi(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(keys, M.null_safe_join_on(df, keys), "left_semi")


def _map_rows(maps: DataFrame) -> DataFrame:
    """Stored maps back to selected-reading rows (one per entry)."""
    e = maps.select(*RUN_KEY, "MeasurementSeriesStartTime", F.explode("WafermapDict").alias("k", "v"))
    return e.select(*RUN_KEY, F.lit(None).cast("string").alias("Serial"),
                    F.lit(None).cast("string").alias("SeriesSuffix"),
                    F.col("k.X_OnWafer").alias("X_OnWafer"), F.col("k.Y_OnWafer").alias("Y_OnWafer"),
                    F.col("v").alias("RhMeasurement"), "MeasurementSeriesStartTime")


def merge_readings(spark: SparkSession, new: DataFrame, readings: DataFrame, maps_path: str, quarantine_path: str,
                   batch_id: int) -> None:
    """Merge newly selected readings into a maintained maps table, as its batch ``batch_id`` (the first is 0).

    Only runs touched by the new rows are assembled again, from their stored
    entries (or quarantined rows) and the new rows, so the table equals a full
    recompute. Runs that became conflicted are deleted from the maps and
    quarantined with all their rows of ``readings``, as they landed; untouched
    runs keep their rows and GeneratedAt.

    Both tables are read as they stood before the batch. A merge that stopped
    halfway can therefore be repeated with the same ``batch_id``.
    """
    touched = new.select(*RUN_KEY).distinct()
    combined = new.select(*M_SELECTED_COLUMNS)
    schema = M.maps_from_summaries(M.run_summaries(M.run_sites(new))).schema
    stored = read_current(spark, maps_path, RUN_KEY, schema, before=batch_id)
    held = read_current(spark, quarantine_path, RUN_KEY, combined.schema, before=batch_id)
    combined = combined.unionByName(_map_rows(_semi(stored, touched))).unionByName(_semi(held, touched))
    summaries = M.run_summaries(M.run_sites(combined)).persist()
    try:
        bad = summaries.where(F.col("conflicted")).select(*RUN_KEY)
        write_changes(M.maps_from_summaries(summaries), maps_path, batch_id, deletes=bad)
        write_changes(M.quarantine_rows(readings.select(*M_SELECTED_COLUMNS), summaries), quarantine_path, batch_id)
    finally:
        summaries.unpersist()


M_SELECTED_COLUMNS = ("WaferNr", "MeasurementSession", "MeasurementSeries", "MeasurementName", "Chip",
                      "Serial", "SeriesSuffix", "X_OnWafer", "Y_OnWafer", "RhMeasurement",
                      "MeasurementSeriesStartTime")


def incremental_map_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build maps from rows landed before the cutoff, then merge the later rows as an upsert."""
    out = new_workspace(spark, "incremental_map_upsert")
    raw = load(spark, base_dir, "probe_measurements")
    maps_path, quarantine_path = f"{out}/wafer_maps", f"{out}/quarantine"
    landed = F.col("IngestedAt") < F.lit(MERGE_CUTOFF)
    early, everything = MS.select_measurements(raw.where(landed)), MS.select_measurements(raw)
    merge_readings(spark, early, early, maps_path, quarantine_path, 0)
    merge_readings(spark, MS.select_measurements(raw.where(~landed)), everything, maps_path, quarantine_path, 1)
    schema = M.maps_from_summaries(M.run_summaries(M.run_sites(everything))).schema
    return read_current(spark, maps_path, RUN_KEY, schema)


def refresh_layers(spark: SparkSession, raw: DataFrame, out_dir: str, cfg: SelectionConfig = SelectionConfig(),
                   score_as_of=None) -> DataFrame:
    """Refresh maps, rasters, statistics, predictions and the daily summary in dependency order.

    Each layer is stored and read back before the next one is built, so every
    layer is computed once and lineage stays short. Run summaries are stored
    once and feed both the maps and the statistics.
    """
    selected = MS.select_measurements(raw, cfg)
    summaries = materialize(M.run_summaries(M.run_sites(selected, labels=True)), f"{out_dir}/run_summaries")
    materialize(M.quarantine_rows(selected, summaries), f"{out_dir}/quarantine")
    maps = materialize(M.maps_from_summaries(summaries), f"{out_dir}/wafer_maps")
    materialize(R.rasterize(maps), f"{out_dir}/wafer_rasters")
    stats = materialize(SC.wafer_statistics(summaries), f"{out_dir}/wafer_stats")
    preds = materialize(SC.predict(stats, as_of=score_as_of), f"{out_dir}/wafer_predictions")
    return SC.newest_first(materialize(SC.daily_summary(preds), f"{out_dir}/summary"))


def refresh_all_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One call refreshing every layer from the raw readings; returns the daily summary."""
    return refresh_layers(spark, load(spark, base_dir, "probe_measurements"),
                          new_workspace(spark, "refresh_all_layers"))


#: The tables of ``store_named_layers`` in the order in which they are built, and their layers.
LAYER_TABLES = {
    "silver_wafermap_raw": "silver",
    "silver_wafermap_rasterized": "silver",
    "bronze_wafermap_normalized": "bronze",
    "gold_wafermap_predictions": "gold",
    "gold_wafermap_summary": "gold",
}


def store_named_layers(spark: SparkSession, raw: DataFrame, names: Sequence[str] = tuple(LAYER_TABLES),
                       cfg: SelectionConfig = SelectionConfig(), folder: str | None = None) -> DataFrame:
    """Store maps, images, statistics, predictions and daily summary as catalog tables with the given names.

    Each table is replaced as a whole, and images, predictions and summary are
    built from the stored tables before them. ``folder`` names a place for the
    files; without it the catalog chooses one. Returns ``table_name, layer, rows``
    as read back by name.
    """
    def store(df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name, path=folder and f"{folder}/{name}")

    maps, images, statistics, predictions, summary = names
    summaries = M.run_summaries(M.run_sites(MS.select_measurements(raw, cfg), labels=True)).persist()
    try:
        stored_maps = store(M.maps_from_summaries(summaries), maps)
        stored_statistics = store(SC.wafer_statistics(summaries), statistics)
    finally:
        summaries.unpersist()
    store(R.png_column(stored_maps), images)
    store(SC.daily_summary(store(SC.predict(stored_statistics), predictions)), summary)
    counts = [spark.read.table(name).agg(F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), F.count(F.lit(1)).alias("rows"))
              for name, layer in zip(names, LAYER_TABLES.values())]
    return reduce(DataFrame.unionAll, counts)


def named_layer_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every layer under its usual table name and count the rows of each."""
    return store_named_layers(spark, load(spark, base_dir, "probe_measurements"),
                              folder=new_workspace(spark, "named_layer_tables"))
