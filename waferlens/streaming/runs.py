"""Structured Streaming operators that keep per-run tables current.

The raw readings stream through the selection filters into one stateful
aggregation keyed by run. Its state per run is the set of distinct
(x, y, value) sites seen so far, plus the earliest start, serial and level, so
re-delivered copies are absorbed and a restart resumes from the checkpoint.
Each micro-batch emits the runs it changed (update mode); a ``foreachBatch``
handler re-summarizes just those runs with the batch code and stores them as
that batch's changes, which a replayed batch replaces.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from waferlens.config import MAX_PASS_RANGE, RAW_RUN_KEY, RUN_KEY, STATS_RUN_KEY, WATERMARK_DELAY, RasterConfig, SelectionConfig
from waferlens.operators import maps as M
from waferlens.operators import measurements as MS
from waferlens.operators import raster as R
from waferlens.operators import scoring as SC
from waferlens.sources.tables import stored_meanwhile, write_changes

STATE_SITES = "site_values"

# Ship this module's functions with the tasks by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_state(raw_stream: DataFrame, cfg: SelectionConfig = SelectionConfig(),
              delay: str = WATERMARK_DELAY, evict: bool = False) -> DataFrame:
    """Stateful per-run aggregation of selected readings.

    The watermark on the series start time is declared as the pipeline always
    did; with the start time outside the key it drops and evicts nothing, so
    late rows, however late, still revise their run. ``evict=True`` puts the
    start time into the key: state is then evicted once the watermark passes
    and later rows for it are dropped (valid only where a run's start time is
    constant).
    """
    sel = MS.select_measurements(raw_stream, cfg).withWatermark("MeasurementSeriesStartTime", delay)
    v = F.col("RhMeasurement")
    site = F.struct(F.col("X_OnWafer"), F.col("Y_OnWafer"), F.isnan(v).alias("nan"),
                    F.when(F.isnan(v), F.lit(0.0)).otherwise(v).alias("v"))
    key = list(RUN_KEY) + (["MeasurementSeriesStartTime"] if evict else [])
    aggs = [F.collect_set(site).alias(STATE_SITES),
            F.min("Serial").alias("Serial"), F.min("SeriesSuffix").alias("SeriesSuffix")]
    if not evict:
        aggs.append(F.min("MeasurementSeriesStartTime").alias("start"))
    out = sel.groupBy(*key).agg(*aggs)
    if evict:
        out = out.withColumn("start", F.col("MeasurementSeriesStartTime")).drop("MeasurementSeriesStartTime")
    return out


def state_rows(changed: DataFrame) -> DataFrame:
    """Changed runs' state -> selected-reading rows (one per distinct site value)."""
    e = changed.select(*RUN_KEY, "Serial", "SeriesSuffix", "start", F.explode(STATE_SITES).alias("s"))
    return e.select(*RUN_KEY, "Serial", "SeriesSuffix",
                    F.col("s.X_OnWafer").alias("X_OnWafer"), F.col("s.Y_OnWafer").alias("Y_OnWafer"),
                    F.when(F.col("s.nan"), F.lit(float("nan"))).otherwise(F.col("s.v")).alias("RhMeasurement"),
                    F.col("start").alias("MeasurementSeriesStartTime"))


def changed_summaries(changed: DataFrame, labels: bool = False) -> DataFrame:
    """Run summaries of the runs a micro-batch changed, by the batch assembly code."""
    return M.run_summaries(M.run_sites(state_rows(changed), labels))


def maps_handler(maps_path: str, quarantine_path: str, readings: DataFrame,
                 also: Callable[[DataFrame, DataFrame, int], None] | None = None):
    """foreachBatch: store changed runs' maps; delete conflicted runs and quarantine their rows.

    ``readings`` is a batch view of the selected readings. Quarantined rows come
    from it as they landed, copies included.
    """

    def handle(changed: DataFrame, batch_id: int) -> None:
        with stored_meanwhile(changed_summaries(changed), "changed_runs") as summaries:
            maps = M.maps_from_summaries(summaries)
            bad = summaries.where(F.col("conflicted")).select(*RUN_KEY)
            write_changes(maps, maps_path, batch_id, deletes=bad)
            write_changes(M.quarantine_rows(readings, summaries), quarantine_path, batch_id)
            if also is not None:
                also(maps, bad, batch_id)
    return handle


def statistics_handler(stats_path: str):
    """foreachBatch: store changed runs' statistics; delete runs that became conflicted."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        summaries = changed_summaries(changed, labels=True).persist()
        try:
            bad = summaries.where(F.col("conflicted")).select(
                *[F.col(a).alias(b) for a, b in zip(RUN_KEY, STATS_RUN_KEY)])
            write_changes(SC.wafer_statistics(summaries), stats_path, batch_id, deletes=bad)
        finally:
            summaries.unpersist()
    return handle


def rasters_also(rasters_path: str, cfg: RasterConfig = RasterConfig()):
    """Extra foreachBatch step: render only the changed maps, once, and store their images."""

    def step(maps: DataFrame, deleted: DataFrame, batch_id: int) -> None:
        write_changes(R.rasterize(maps, cfg), rasters_path, batch_id, deletes=deleted)
    return step


def _records(landed: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """A run's range after each landing time that widened it, up to the first that rules out a pass, if any does."""
    order = np.argsort(landed, kind="stable")
    landed = landed[order]
    # NaN ranks highest: it is a greatest value at once, and a least value only while there is no other.
    least, greatest = np.fmin.accumulate(least[order]), np.maximum.accumulate(greatest[order])
    last = np.append(landed[1:] != landed[:-1], True)
    landed, least, greatest = landed[last], least[last], greatest[last]
    same = lambda x: (x[1:] == x[:-1]) | (np.isnan(x[1:]) & np.isnan(x[:-1]))
    kept = np.insert(~(same(least) & same(greatest)), 0, True)
    landed, least, greatest = landed[kept], least[kept], greatest[kept]
    with np.errstate(invalid="ignore"):
        failed = np.flatnonzero(~(greatest - least < MAX_PASS_RANGE))
    end = failed[0] + 1 if len(failed) else len(landed)
    return landed[:end], least[:end], greatest[:end], len(failed) > 0


def _alert_of_run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new readings into a run's records, and tell when it first failed."""
    records = [np.array(x, dtype) for x, dtype in zip(state.get, ("i8", "f8", "f8"))] if state.exists else [np.empty(0, "i8"), np.empty(0), np.empty(0)]
    failed = False
    for batch in batches:
        value = batch["value"].to_numpy("f8")
        new = batch["landed"].to_numpy("i8"), value, value
        *records, failed = _records(*[np.concatenate(x) for x in zip(records, new)])
    state.update(tuple(x.tolist() for x in records))
    if failed:
        landed, least, greatest = (x[-1] for x in records)
        yield pd.DataFrame([(*key, landed, least, greatest)], columns=[*RUN_KEY, "landed", "least_value", "greatest_value"])


def fail_alerts(raw: DataFrame, cfg: SelectionConfig = SelectionConfig()) -> DataFrame:
    """One alert per run whose landed readings rule out a pass: when they first did, and their range by then.

    ``raw`` is a stream. A run's state holds only the readings that widened its
    range, in order of landing and up to its failure. Repeated rows add nothing
    to it, and an earlier reading that arrives late corrects the alert.
    """
    keys = [F.col(a).alias(b) for a, b in zip(RAW_RUN_KEY, RUN_KEY)]
    rows = MS.filter_measurements(raw, cfg).select(*keys, F.unix_micros("IngestedAt").alias("landed"), F.col("ValueReal").alias("value"))
    runs = ", ".join(f"{k} string" for k in RUN_KEY)
    found = rows.groupBy(*RUN_KEY).applyInPandasWithState(
        _alert_of_run, f"{runs}, landed long, least_value double, greatest_value double",
        "landed array<long>, least array<double>, greatest array<double>", "update", "NoTimeout")
    # On its way from pandas, NaN becomes null.
    values = [F.coalesce(c, F.lit(float("nan"))).alias(c) for c in ("least_value", "greatest_value")]
    return found.select(*RUN_KEY, F.timestamp_micros("landed").alias("failed_at"), *values)


def alerts_handler(alerts_path: str):
    """foreachBatch: store the alerts of changed runs. More readings never take an alert back."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_changes(changed, alerts_path, batch_id)
    return handle


def summary_handler(summary_path: str):
    """foreachBatch: store the dates a micro-batch changed."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_changes(changed, summary_path, batch_id)
    return handle


def evicted_maps_handler(out_dir: str):
    """foreachBatch for the evicting stream: finalized runs are written once, per batch id."""

    def handle(finalized: DataFrame, batch_id: int) -> None:
        finalized = finalized.persist()
        rows = state_rows(finalized)
        summaries = M.run_summaries(M.run_sites(rows)).persist()
        try:
            (M.maps_from_summaries(summaries).write.mode("overwrite")
             .parquet(f"{out_dir}/wafer_maps/batch_id={batch_id}"))
            (M.quarantine_rows(rows, summaries).write.mode("overwrite")
             .parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))
        finally:
            summaries.unpersist()
            finalized.unpersist()
    return handle
