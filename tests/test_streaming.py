"""Streams equal their batch results, survive restarts, and treat late rows as documented."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from waferlens.plans import measurement_jobs as MJ
from waferlens.plans import scoring_jobs as SJ
from waferlens.plans import stream_jobs as STJ
from waferlens.schemas import PROBE_MEASUREMENTS

MAP_COLS = ["WaferNr", "MeasurementSession", "MeasurementSeries", "MeasurementName", "Chip", "MeasurementCount",
            "MeasurementSeriesStartTime", "layer"]


def _split(spark, src, name, parts, workdir):
    """Write table ``name`` as ``parts`` files, in landing order, into ``workdir/<name>.parquet/``."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    order = "IngestedAt" if "IngestedAt" in df.columns else df.columns[0]
    df = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order).asc_nulls_first())))
    for p in range(1, parts + 1):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{workdir}/stage/{name}/{p}")


def _land(spark, workdir, name, part):
    """Move one staged part into the stream's input folder, as a newly landed file."""
    spark.read.parquet(f"{workdir}/stage/{name}/{part}").coalesce(1).write.mode("append") \
        .parquet(f"{workdir}/in/{name}.parquet")


def _maps_rows(df):
    return df.select(*MAP_COLS, F.to_json(F.map_entries("WafermapDict")).alias("m"))


def _comparable(names):
    """Map columns as text: Spark can't compare rows that hold maps."""
    return [F.to_json(F.map_entries(c)).alias(c) if c.startswith("wafermap") else c for c in names]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="waferlens-stream-")


def test_maps_and_stats_streams_equal_batch_after_restart(spark, data_dir, workdir):
    src = f"{data_dir}/sf0.01"
    _split(spark, src, "probe_measurements", 3, workdir)
    out = f"{workdir}/out"
    _land(spark, workdir, "probe_measurements", 1)
    _land(spark, workdir, "probe_measurements", 2)
    STJ.maps_stream(spark, f"{workdir}/in", out, max_files_per_trigger=1)
    STJ.statistics_stream(spark, f"{workdir}/in", out, max_files_per_trigger=1)
    _land(spark, workdir, "probe_measurements", 3)
    # Restart on the same checkpoints: only the new file is read.
    maps = STJ.maps_stream(spark, f"{workdir}/in", out, max_files_per_trigger=1)
    stats = STJ.statistics_stream(spark, f"{workdir}/in", out, max_files_per_trigger=1)
    # A replayed run over the same checkpoint changes nothing.
    maps_again = STJ.maps_stream(spark, f"{workdir}/in", out)
    batch = MJ.wafer_maps_batch(spark, src)
    assert _maps_rows(maps).exceptAll(_maps_rows(batch)).count() == 0
    assert _maps_rows(batch).exceptAll(_maps_rows(maps)).count() == 0
    assert maps_again.count() == batch.count()
    bstats = SJ.wafer_statistics(spark, src)
    cols = _comparable(bstats.columns)
    assert stats.select(cols).exceptAll(bstats.select(cols)).count() == 0
    assert bstats.select(cols).exceptAll(stats.select(cols)).count() == 0


def test_selected_and_scoring_streams_lose_and_double_nothing(spark, data_dir, workdir):
    src = f"{data_dir}/sf0.01"
    _split(spark, src, "probe_measurements", 2, workdir)
    _split(spark, src, "wafer_stats", 2, workdir)
    out = f"{workdir}/out"
    for part in (1, 2):
        _land(spark, workdir, "probe_measurements", part)
        _land(spark, workdir, "wafer_stats", part)
        sel = STJ.selected_measurements_stream(spark, f"{workdir}/in", out)
        preds = STJ.scoring_stream(spark, f"{workdir}/in", out)
    want = MJ.select_measurements(spark, src)
    assert sel.exceptAll(want).count() == 0 and want.exceptAll(sel).count() == 0
    scored = SJ.wafer_scoring(spark, src)
    # Each job stamps its rows with its own time.
    cols = _comparable(f.name for f in scored.schema if f.dataType.typeName() != "timestamp")
    assert len(cols) > 3 and scored.count() > 0
    assert preds.select(cols).exceptAll(scored.select(cols)).count() == 0
    assert scored.select(cols).exceptAll(preds.select(cols)).count() == 0


def test_daily_summary_stream_equals_batch(spark, data_dir, workdir):
    src = f"{data_dir}/odd"
    _split(spark, src, "wafer_predictions", 3, workdir)
    out = f"{workdir}/out"
    for part in (1, 2, 3):
        _land(spark, workdir, "wafer_predictions", part)
        got = STJ.daily_yield_stream_job(spark, f"{workdir}/in", out)
    want = SJ.daily_yield_summary(spark, src)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _reading(wafer, session, x, start, landed):
    # Made-up readings for the test.
    return (wafer, "S1", session, "RH", "L3", "CSR_40_01_01", "Castor", "Prober", x, 1, 40.0 + x, start, landed)


def test_late_rows_revise_by_default_and_are_dropped_when_evicting(spark, workdir):
    utc = timezone.utc
    a, b = datetime(2026, 1, 2, tzinfo=utc), datetime(2026, 6, 1, tzinfo=utc)
    landings = [[_reading("A", "P1", 1, a, a)], [_reading("B", "P2", 1, b, b)], [_reading("B", "P2", 2, b, b)],
                [_reading("A", "P1", 2, a, b)]]
    for i, rows in enumerate(landings):
        spark.createDataFrame(rows, PROBE_MEASUREMENTS).coalesce(1).write.mode("append") \
            .parquet(f"{workdir}/in/probe_measurements.parquet")
        maps = STJ.maps_stream(spark, f"{workdir}/in", f"{workdir}/keep")
        evicted = STJ.evicting_maps_stream(spark, f"{workdir}/in", f"{workdir}/evict")
    counts = {r.WaferNr: r.MeasurementCount for r in maps.collect()}
    assert counts == {"A": 2, "B": 2}
    finalized = {r.WaferNr: r.MeasurementCount for r in evicted.collect()}
    assert finalized == {"A": 1}


def test_long_running_maps_stream_resumes(spark, data_dir, workdir):
    src = f"{data_dir}/sf0.001"
    _split(spark, src, "probe_measurements", 2, workdir)
    _land(spark, workdir, "probe_measurements", 1)
    q = STJ.start_maps_stream(spark, f"{workdir}/in", f"{workdir}/live", every="1 second")
    q.processAllAvailable()
    q.stop()
    _land(spark, workdir, "probe_measurements", 2)
    q = STJ.start_maps_stream(spark, f"{workdir}/in", f"{workdir}/live", every="1 second")
    q.processAllAvailable()
    q.stop()
    from waferlens.config import RUN_KEY
    from waferlens.sources.tables import read_current
    want = MJ.wafer_maps_batch(spark, src)
    got = read_current(spark, f"{workdir}/live/wafer_maps", RUN_KEY, want.schema)
    assert _maps_rows(got).exceptAll(_maps_rows(want)).count() == 0
    assert _maps_rows(want).exceptAll(_maps_rows(got)).count() == 0


def test_materialize_catalog_table_with_comment(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    from waferlens.sources.tables import materialize
    out = materialize(df, "waferlens_test_table", comment="per-run test table")
    assert out.count() == 1
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED waferlens_test_table").collect()}
    assert info.get("Comment") == "per-run test table"
    spark.sql("DROP TABLE waferlens_test_table")
