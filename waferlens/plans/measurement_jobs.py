"""Batch jobs over the raw probe readings, each taking (spark, base_dir).

``base_dir`` holds the input tables as ``<name>.parquet``. Jobs that must store
a table write it below a fresh folder in the shared checkpoint folder and
return a scan of what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferlens.config import BACKFILL_PRODUCT_RULES, SelectionConfig
from waferlens.operators import maps as M
from waferlens.operators import measurements as MS
from waferlens.operators import restatements as RS
from waferlens.operators import runs as RN
from waferlens.operators import scoring as SC
from waferlens.sources.locations import load
from waferlens.sources.tables import materialize, new_workspace


def _probe(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "probe_measurements")


def select_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected readings under canonical names."""
    return MS.select_measurements(_probe(spark, base_dir))


def selection_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows left after each selection step."""
    return MS.selection_funnel(_probe(spark, base_dir))


def rejected_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected readings with their first failed test, written to a quarantine table."""
    out = new_workspace(spark, "rejected_measurements")
    return materialize(MS.rejected_measurements(_probe(spark, base_dir)), f"{out}/quarantine")


def conflicting_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return MS.conflicting_sites(_probe(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return MS.late_arrivals(_probe(spark, base_dir))


def run_start_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return MS.run_start_spread(_probe(spark, base_dir))


def run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """One data-quality row per selected run."""
    return MS.run_health(_probe(spark, base_dir))


def value_quantiles_by_chip(spark: SparkSession, base_dir: str) -> DataFrame:
    return MS.value_quantiles_by_chip(_probe(spark, base_dir))


def _summaries(spark: SparkSession, base_dir: str, cfg: SelectionConfig = SelectionConfig()) -> DataFrame:
    return M.run_summaries(M.run_sites(MS.select_measurements(_probe(spark, base_dir), cfg)))


def build_wafer_maps(spark: SparkSession, raw: DataFrame, out_dir: str,
                     cfg: SelectionConfig = SelectionConfig()) -> DataFrame:
    """Replace the maps table under ``out_dir`` from ``raw`` and quarantine conflicted runs.

    Run summaries are computed once and checkpointed, so the maps and the
    quarantine share one aggregation instead of recomputing it.
    """
    selected = MS.select_measurements(raw, cfg)
    summaries = materialize(M.run_summaries(M.run_sites(selected)), f"{out_dir}/run_summaries")
    materialize(M.quarantine_rows(selected, summaries), f"{out_dir}/quarantine")
    return materialize(M.maps_from_summaries(summaries), f"{out_dir}/wafer_maps")


def wafer_maps_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recompute the whole wafer-map table in one batch."""
    return build_wafer_maps(spark, _probe(spark, base_dir), new_workspace(spark, "wafer_maps_batch"))


def wafer_maps_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild maps over all history and all four chips, with no time cutoff."""
    cfg = SelectionConfig(rules=BACKFILL_PRODUCT_RULES, since=None)
    return build_wafer_maps(spark, _probe(spark, base_dir), new_workspace(spark, "wafer_maps_backfill"), cfg)


def repair_conflicted_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the conflicted runs to the stored maps by letting each site's latest reading stand; return their maps.

    Runs whose latest readings still conflict stay in quarantine with their rows.
    """
    out = new_workspace(spark, "repair_conflicted_runs")
    readings = MS.filter_measurements(_probe(spark, base_dir)).select(
        *[F.col(a).alias(b) for a, b in MS.CANONICAL_COLUMNS], "IngestedAt")
    summaries = materialize(M.run_summaries(M.run_sites(readings)), f"{out}/run_summaries")
    repairs = materialize(RN.repaired_runs(M.conflicted_rows(readings, summaries)), f"{out}/repairs")
    materialize(M.quarantine_rows(readings.drop("IngestedAt"), repairs), f"{out}/quarantine")
    repaired = repairs.where(~F.col("conflicted")).drop("conflicted")
    materialize(M.maps_from_summaries(summaries).unionByName(repaired.drop("replaced_sites")), f"{out}/wafer_maps")
    return repaired


def run_to_run_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare each run with the same wafer's previous run, site by site."""
    out = new_workspace(spark, "run_to_run_drift")
    return RN.run_to_run_drift(materialize(_summaries(spark, base_dir), f"{out}/run_summaries"))


def sites_blocking_pass(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per failing run, the fewest sites that stand between it and a pass."""
    return RN.sites_blocking_pass(_summaries(spark, base_dir))


def run_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run scored straight from the raw readings."""
    return SC.run_scores(_summaries(spark, base_dir))


def wafer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wafer: runs, passes, failures, first and last run start."""
    s = _summaries(spark, base_dir).where(~F.col("conflicted"))
    status = SC.wafer_status(F.col("min_value"), F.col("max_value"))
    return (s.groupBy("WaferNr")
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(status == "PASS").alias("passed"),
                 F.count_if(status == "FAIL").alias("failed"),
                 F.min("MeasurementSeriesStartTime").alias("first_start"),
                 F.max("MeasurementSeriesStartTime").alias("last_start")))


def yield_by_chip_and_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily pass and fail counts of runs per chip, by UTC run start date."""
    s = _summaries(spark, base_dir).where(~F.col("conflicted"))
    status = SC.wafer_status(F.col("min_value"), F.col("max_value"))
    return (s.groupBy(SC.utc_date(F.col("MeasurementSeriesStartTime")).alias("start_date"), "Chip")
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(status == "PASS").alias("passed"),
                 F.count_if(status == "FAIL").alias("failed"))
            .withColumn("pass_rate", F.col("passed") / F.col("runs")))


def yield_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a day's yield as further readings landed."""
    return RS.yield_restatements(_probe(spark, base_dir))
