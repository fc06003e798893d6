"""Streaming jobs, each taking (spark, base_dir).

Each job reads its input table as a stream with a declared schema, keeps its
progress (and any state) in a checkpoint below a fresh workspace in the shared
checkpoint folder, processes everything available, and returns a scan of the
table it maintains. Running the same job again on the same workspace resumes
from the checkpoint: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waferlens.config import RUN_KEY, STATS_RUN_KEY
from waferlens.operators import maps as M
from waferlens.operators import measurements as MS
from waferlens.operators import raster as R
from waferlens.operators import scoring as SC
from waferlens.schemas import WAFER_MAPS
from waferlens.sources.locations import load, load_stream
from waferlens.sources.tables import fold_changes, new_workspace, path_exists, read_current
from waferlens.streaming import runs as ST


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """A batch view of what the stream's handlers summarize; used for its schema, never run."""
    return ST.changed_summaries(ST.run_state(load(spark, base_dir, "probe_measurements")), labels=True)


def start_maps_stream(spark: SparkSession, base_dir: str, out_dir: str, every: str = "1 minute",
                      rasters: bool = False) -> StreamingQuery:
    """Start a long-running stream keeping the maps (and optionally the images) current.

    Runs a micro-batch every ``every`` until stopped; returns the running query.
    Restarting with the same ``out_dir`` resumes from its checkpoint.
    """
    raw = load_stream(spark, base_dir, "probe_measurements")
    also = ST.rasters_also(f"{out_dir}/wafer_rasters") if rasters else None
    handler = ST.maps_handler(f"{out_dir}/wafer_maps", f"{out_dir}/quarantine", MS.select_measurements(load(spark, base_dir, "probe_measurements")),
                              also=also)
    return (ST.run_state(raw).writeStream.outputMode("update").foreachBatch(handler)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/maps")
            .trigger(processingTime=every).start())


def selected_measurements_stream(spark: SparkSession, base_dir: str, out_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Append selected, renamed readings to a Parquet table (exactly once via the file sink log)."""
    raw = load_stream(spark, base_dir, "probe_measurements", max_files_per_trigger)
    writer = MS.select_measurements(raw).writeStream.format("parquet").option("path", f"{out_dir}/selected")
    _run(writer.outputMode("append"), f"{out_dir}/_checkpoints/selected")
    return spark.read.parquet(f"{out_dir}/selected")


def maps_stream(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
                rasters: bool = False, tables_dir: str | None = None) -> DataFrame:
    """Keep one current map per run; optionally re-rasterize only changed runs.

    Progress is kept below ``out_dir``, and so are the tables, unless
    ``tables_dir`` names another place for them, such as where they were folded to.
    """
    tables_dir = tables_dir or out_dir
    raw = load_stream(spark, base_dir, "probe_measurements", max_files_per_trigger)
    also = ST.rasters_also(f"{tables_dir}/wafer_rasters") if rasters else None
    handler = ST.maps_handler(f"{tables_dir}/wafer_maps", f"{tables_dir}/quarantine",
                              MS.select_measurements(load(spark, base_dir, "probe_measurements")), also=also)
    writer = ST.run_state(raw).writeStream.outputMode("update").foreachBatch(handler)
    _run(writer, f"{out_dir}/_checkpoints/maps")
    if rasters:
        return read_current(spark, f"{tables_dir}/wafer_rasters", RUN_KEY, R.rasterize(_maps(spark, base_dir)).schema)
    return current_maps(spark, base_dir, tables_dir)


def _maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """A batch view of the maps, used for its schema."""
    return M.maps_from_summaries(_summaries(spark, base_dir))


def current_maps(spark: SparkSession, base_dir: str, tables_dir: str) -> DataFrame:
    """The maps that a stream or merge maintains in ``tables_dir``, as they stand now."""
    return read_current(spark, f"{tables_dir}/wafer_maps", RUN_KEY, _maps(spark, base_dir).schema)


def fold_maps(spark: SparkSession, base_dir: str, from_dir: str, to_dir: str) -> None:
    """Fold the maps and quarantine tables of ``from_dir`` into ``to_dir``, one stored version per run.

    Stop the stream first. Readers keep using ``from_dir`` until this returns;
    the stream then resumes from its checkpoint with ``tables_dir=to_dir``.
    """
    readings = MS.select_measurements(load(spark, base_dir, "probe_measurements"))
    fold_changes(spark, f"{from_dir}/quarantine", f"{to_dir}/quarantine", RUN_KEY, readings.schema)
    fold_changes(spark, f"{from_dir}/wafer_maps", f"{to_dir}/wafer_maps", RUN_KEY, _maps(spark, base_dir).schema)


def statistics_stream(spark: SparkSession, base_dir: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one current statistics row per run."""
    raw = load_stream(spark, base_dir, "probe_measurements", max_files_per_trigger)
    writer = ST.run_state(raw).writeStream.outputMode("update").foreachBatch(
        ST.statistics_handler(f"{out_dir}/wafer_stats"))
    _run(writer, f"{out_dir}/_checkpoints/stats")
    schema = SC.wafer_statistics(_summaries(spark, base_dir)).schema
    return read_current(spark, f"{out_dir}/wafer_stats", STATS_RUN_KEY, schema)


def alerts_stream(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one current alert per run whose landed readings rule out a pass."""
    raw = load_stream(spark, base_dir, "probe_measurements", max_files_per_trigger)
    writer = ST.fail_alerts(raw).writeStream.outputMode("update").foreachBatch(ST.alerts_handler(f"{out_dir}/alerts"))
    _run(writer, f"{out_dir}/_checkpoints/alerts")
    schema = ST.fail_alerts(raw).schema
    return read_current(spark, f"{out_dir}/alerts", RUN_KEY, schema)


def scoring_stream(spark: SparkSession, base_dir: str, out_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Score statistics rows as they arrive and append them to the predictions table."""
    stats = load_stream(spark, base_dir, "wafer_stats", max_files_per_trigger)
    writer = SC.predict(stats).writeStream.format("parquet").option("path", f"{out_dir}/wafer_predictions")
    _run(writer.outputMode("append"), f"{out_dir}/_checkpoints/predictions")
    return spark.read.parquet(f"{out_dir}/wafer_predictions")


def daily_yield_stream_job(spark: SparkSession, base_dir: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily summary current while scored runs arrive."""
    preds = load_stream(spark, base_dir, "wafer_predictions", max_files_per_trigger)
    # One state row per UTC scoring date, updated as scored runs arrive.
    writer = SC.daily_summary(preds).writeStream.outputMode("update").foreachBatch(
        ST.summary_handler(f"{out_dir}/summary"))
    _run(writer, f"{out_dir}/_checkpoints/summary")
    schema = SC.daily_summary(load(spark, base_dir, "wafer_predictions")).schema
    return SC.newest_first(read_current(spark, f"{out_dir}/summary", ["prediction_date"], schema))


def evicting_maps_stream(spark: SparkSession, base_dir: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Maps keyed with their start time: state past the 30-day watermark is evicted, late rows dropped.

    A run's map is written once, when the watermark passes its start time;
    runs still inside the delay stay in state until a later trigger.
    """
    raw = load_stream(spark, base_dir, "probe_measurements", max_files_per_trigger)
    writer = ST.run_state(raw, evict=True).writeStream.outputMode("append").foreachBatch(
        ST.evicted_maps_handler(out_dir))
    _run(writer, f"{out_dir}/_checkpoints/evicting")
    path = f"{out_dir}/wafer_maps"
    if not path_exists(spark, path):
        return spark.createDataFrame([], WAFER_MAPS)
    return spark.read.parquet(path).drop("batch_id")


# Entry points over the deployment's tables, each in a fresh workspace.

def select_measurements_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return selected_measurements_stream(spark, base_dir, new_workspace(spark, "select_measurements_stream"))


def wafer_maps_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps_stream(spark, base_dir, new_workspace(spark, "wafer_maps_stream"))


def wafer_rasters_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps_stream(spark, base_dir, new_workspace(spark, "wafer_rasters_incremental"), rasters=True)


def wafer_statistics_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return statistics_stream(spark, base_dir, new_workspace(spark, "wafer_statistics_stream"))


def early_fail_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts_stream(spark, base_dir, new_workspace(spark, "early_fail_alerts_stream"))


def wafer_scoring_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring_stream(spark, base_dir, new_workspace(spark, "wafer_scoring_stream"))


def daily_yield_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_yield_stream_job(spark, base_dir, new_workspace(spark, "daily_yield_stream"))


def wafer_maps_evicting_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return evicting_maps_stream(spark, base_dir, new_workspace(spark, "wafer_maps_evicting_stream"))
