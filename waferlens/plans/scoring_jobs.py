"""Batch jobs of the statistics, prediction and summary layers, each taking (spark, base_dir).

Jobs that store a table replace the one at ``target``, a path or catalog name; without
one they write below a fresh folder in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferlens.operators import annotations as AN
from waferlens.operators import maps as M
from waferlens.operators import measurements as MS
from waferlens.operators import scoring as SC
from waferlens.sources.locations import load
from waferlens.sources.tables import materialize, new_workspace


def statistics_from_raw(raw: DataFrame) -> DataFrame:
    """Selected readings -> the per-run statistics table."""
    return SC.wafer_statistics(M.run_summaries(M.run_sites(MS.select_measurements(raw), labels=True)))


def wafer_statistics(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the statistics table that scoring reads."""
    target = target or f"{new_workspace(spark, 'wafer_statistics')}/wafer_stats"
    return materialize(statistics_from_raw(load(spark, base_dir, "probe_measurements")), target)


def wafer_scoring(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Score every statistics row and replace the stored predictions table."""
    target = target or f"{new_workspace(spark, 'wafer_scoring')}/wafer_predictions"
    return materialize(SC.predict(load(spark, base_dir, "wafer_stats")), target)


def daily_yield_summary(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Replace the stored daily summary; return it newest date first, NULL date last."""
    target = target or f"{new_workspace(spark, 'daily_yield_summary')}/summary"
    return SC.newest_first(materialize(SC.daily_summary(load(spark, base_dir, "wafer_predictions")), target))


def daily_yield_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily summary split by model version."""
    return SC.daily_summary(load(spark, base_dir, "wafer_predictions"), by=["model_version"])


def approx_daily_distinct_substrates(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.approx_daily_distinct_substrates(load(spark, base_dir, "wafer_predictions"))


def stats_map_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.stats_map_consistency(load(spark, base_dir, "wafer_stats"))


def annotation_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.annotation_agreement(load(spark, base_dir, "map_annotations"))


def measurements_to_daily_yield(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw readings to daily yield by run start date, writing every layer.

    Statistics, predictions (scored as of each run's first start, so a full
    recompute keeps its dates) and the summary are stored in turn; each layer is
    read back from storage, which cuts the lineage between layers.
    """
    out = out_dir or new_workspace(spark, "measurements_to_daily_yield")
    stats = materialize(statistics_from_raw(load(spark, base_dir, "probe_measurements")), f"{out}/wafer_stats")
    preds = materialize(SC.predict(stats, as_of=F.col("measurement_series_start_time")),
                        f"{out}/wafer_predictions")
    summary = materialize(SC.daily_summary(preds), f"{out}/summary")
    return SC.newest_first(summary)
