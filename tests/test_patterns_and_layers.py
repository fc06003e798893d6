"""Pattern learning, incremental map merges and the full refresh."""

from __future__ import annotations

from pyspark.sql import functions as F
from waferlens.plans import measurement_jobs as MJ
from waferlens.plans import refresh as RF
from waferlens.plans import scoring_jobs as SJ
from waferlens.sources.locations import load


def test_incremental_upsert_equals_full_recompute(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    cols = ["WaferNr", "MeasurementSession", "MeasurementSeries", "MeasurementName", "Chip", "MeasurementCount",
            "MeasurementSeriesStartTime", "layer"]

    def rows(df):
        return df.select(*cols, F.to_json(F.map_entries("WafermapDict")).alias("m"))
    merged = RF.incremental_map_upsert(spark, sf)
    full = MJ.wafer_maps_batch(spark, sf)
    assert rows(merged).exceptAll(rows(full)).count() == 0 and rows(full).exceptAll(rows(merged)).count() == 0
    # Runs untouched by the later rows keep the stamp of the first build.
    assert merged.select("GeneratedAt").distinct().count() == 2


def test_refresh_stores_every_layer_as_its_own_job_builds_it(spark, data_dir, tmp_path):
    raw = load(spark, f"{data_dir}/sf0.001", "probe_measurements")
    summary = RF.refresh_layers(spark, raw, str(tmp_path))
    stored = {p.name: spark.read.parquet(str(p)) for p in tmp_path.iterdir() if p.is_dir()}
    want = {"wafer_maps": MJ.wafer_maps_batch(spark, f"{data_dir}/sf0.001"), "wafer_stats": SJ.wafer_statistics(spark, f"{data_dir}/sf0.001")}
    for name, df in want.items():
        times = [f.name for f in df.schema if f.name == "GeneratedAt"]

        def rows(x, times=times):
            return sorted(repr(r) for r in x.drop(*times).collect())
        assert rows(stored[name]) == rows(df) != []
    runs = stored["wafer_stats"].count()
    assert stored["wafer_predictions"].count() == runs == summary.agg(F.sum("total_substrates")).first()[0]
    assert stored["wafer_rasters"].count() == stored["wafer_maps"].count()
