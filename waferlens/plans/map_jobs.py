"""Batch jobs over the stored wafer-map table, each taking (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waferlens.config import RasterConfig
from waferlens.operators import control as CT
from waferlens.operators import maps as M
from waferlens.operators import normalize as N
from waferlens.operators import raster as R
from waferlens.operators import zones as Z
from waferlens.sources.locations import load
from waferlens.sources.tables import materialize, new_workspace

FIXED_VMIN, FIXED_VMAX = -4.0, 4.0


def _maps(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "wafer_maps")


def wafer_map_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.wafer_map_entries(_maps(spark, base_dir))


def run_map_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.run_map_statistics(_maps(spark, base_dir))


def unusable_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.unusable_runs(_maps(spark, base_dir))


def sites_outside_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.sites_outside_limits(_maps(spark, base_dir))


def chip_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.chip_grid(_maps(spark, base_dir))


def median_center(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.median_center(_maps(spark, base_dir))


def approx_median_center(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.approx_median_center(_maps(spark, base_dir))


def normalize_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.normalize(_maps(spark, base_dir))


def normalize_fixed_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.normalize(_maps(spark, base_dir), vmin=FIXED_VMIN, vmax=FIXED_VMAX)


def global_normalization_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.global_normalization_bounds(_maps(spark, base_dir))


def stacked_site_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.stacked_site_map(_maps(spark, base_dir))


def run_control_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose typical reading leaves the limits set by the 30 days before."""
    return CT.control_chart(_maps(spark, base_dir))


def defect_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected zones of deviating sites on each map, where failure analysis should look."""
    return Z.defect_zones(_maps(spark, base_dir))


def interpolate_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.interpolate_grid(_maps(spark, base_dir))


def quantize_raster(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.quantized_grid(_maps(spark, base_dir))


def resize_raster(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.resize_raster(_maps(spark, base_dir))


def png_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.png_column(_maps(spark, base_dir))


def grid_hull_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.grid_hull_coverage(_maps(spark, base_dir))


def raster_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each image changes when fixed normalization bounds replace the run's own."""
    return R.raster_change(_maps(spark, base_dir), RasterConfig(vmin=FIXED_VMIN, vmax=FIXED_VMAX))


def wafer_rasters(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Rasterize every stored map into the image table at ``target``, by default one in a fresh folder."""
    target = target or f"{new_workspace(spark, 'wafer_rasters')}/wafer_rasters"
    return materialize(R.rasterize(_maps(spark, base_dir)), target)
