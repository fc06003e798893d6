"""Tables kept current by batches of changes: streams and merges against the batch jobs.

The odd tables hold sites that carry two different readings.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from waferlens.config import RUN_KEY
from waferlens.operators import maps as M
from waferlens.operators import measurements as MS
from waferlens.plans import refresh as RF
from waferlens.plans import stream_jobs as STJ
from waferlens.sources.locations import load
from waferlens.sources.tables import fold_changes, read_current, write_changes
from waferlens.streaming.runs import _records


def _comparable(df):
    return df.select(*[(F.map_entries(c) if kind.startswith("map") else F.col(c)).alias(c) for c, kind in sorted(df.dtypes)])


def _same(a, b) -> bool:
    a, b = _comparable(a), _comparable(b)
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def _batch_results(readings):
    summaries = M.run_summaries(M.run_sites(readings))
    return M.maps_from_summaries(summaries).drop("GeneratedAt"), M.conflicted_rows(readings, summaries)


def test_latest_batch_wins_and_replays_change_nothing(spark, tmp_path):
    path, schema = f"{tmp_path}/t", "k int, v string"
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    assert read_current(spark, path, ["k"], rows((1, "a")).schema).count() == 0
    batches = [(rows((1, "a"), (None, "n"), (3, "c")), None), (rows((1, "b"), (1, "b2")), rows((3, None)).select("k"))]
    for order in ((0, 1), (1,)):
        for i in order:
            write_changes(batches[i][0], path, i, deletes=batches[i][1])
        got = read_current(spark, path, ["k"], rows((1, "a")).schema).collect()
        assert sorted(map(tuple, got), key=repr) == [(1, "b"), (1, "b2"), (None, "n")]


def test_stream_quarantines_the_original_rows(spark, data_dir, tmp_path):
    maps = STJ.maps_stream(spark, f"{data_dir}/odd", str(tmp_path))
    want_maps, want_rows = _batch_results(MS.select_measurements(load(spark, f"{data_dir}/odd", "probe_measurements")))
    assert want_rows.count() > 0
    assert _same(maps.drop("GeneratedAt"), want_maps)
    assert _same(read_current(spark, f"{tmp_path}/quarantine", RUN_KEY, want_rows.schema), want_rows)


def test_merge_quarantines_runs_that_only_later_rows_make_conflicted(spark, data_dir, tmp_path):
    readings = MS.select_measurements(load(spark, f"{data_dir}/odd", "probe_measurements"))
    # The greater readings of conflicting sites land later, so that no run conflicts at first.
    least = F.min("RhMeasurement").over(Window.partitionBy(*RUN_KEY, "X_OnWafer", "Y_OnWafer"))
    marked = readings.withColumn("early", F.col("RhMeasurement").eqNullSafe(least))
    marked.write.parquet(f"{tmp_path}/in")
    stored = spark.read.parquet(f"{tmp_path}/in")
    early, late, everything = stored.where("early").drop("early"), stored.where("NOT early").drop("early"), stored.drop("early")
    paths = f"{tmp_path}/maps", f"{tmp_path}/quarantine"
    RF.merge_readings(spark, early, early, *paths, 0)
    want_maps, want_rows = _batch_results(everything)
    assert read_current(spark, paths[1], RUN_KEY, want_rows.schema).count() == 0
    RF.merge_readings(spark, late, everything, *paths, 1)
    got = read_current(spark, paths[0], RUN_KEY, M.maps_from_summaries(M.run_summaries(M.run_sites(everything))).schema)
    assert _same(got.drop("GeneratedAt"), want_maps)
    assert want_rows.count() > 0 and _same(read_current(spark, paths[1], RUN_KEY, want_rows.schema), want_rows)


@pytest.mark.parametrize("job", [STJ.wafer_maps_stream, STJ.wafer_statistics_stream, STJ.wafer_rasters_incremental,
                                 RF.incremental_map_upsert, STJ.daily_yield_stream])
def test_nothing_selected_gives_an_empty_table(spark, data_dir, tmp_path, job):
    for name in ("probe_measurements", "wafer_predictions"):
        load(spark, f"{data_dir}/sf0.001", name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    got = job(spark, str(tmp_path))
    assert got.count() == 0 and len(got.columns) > 3


def test_null_serials_are_not_copies(spark, data_dir):
    raw = load(spark, f"{data_dir}/sf0.001", "probe_measurements")
    row = MS.filter_measurements(raw).where("X_InputSubstrate IS NOT NULL").limit(1)
    two = row.withColumn("SerialNumber", F.lit(None).cast("string")).withColumn("X_InputSubstrate", F.explode(F.array(F.lit(1), F.lit(2))))
    health = MS.run_health(two).first()
    assert (health.rows, health.copies, health.sites) == (2, 0, 2)
    assert MS.run_health(two.unionByName(two)).first().copies == 2


def test_merge_repeated_after_a_crash_equals_a_full_recompute(spark, data_dir, tmp_path, monkeypatch):
    readings = MS.select_measurements(load(spark, f"{data_dir}/odd", "probe_measurements"))
    least = F.min("RhMeasurement").over(Window.partitionBy(*RUN_KEY, "X_OnWafer", "Y_OnWafer"))
    readings.withColumn("early", F.col("RhMeasurement").eqNullSafe(least)).write.parquet(f"{tmp_path}/in")
    stored = spark.read.parquet(f"{tmp_path}/in")
    early, late, everything = stored.where("early").drop("early"), stored.where("NOT early").drop("early"), stored.drop("early")
    want_maps, want_rows = _batch_results(everything)
    for crash_after in (1, 2):
        paths = f"{tmp_path}/maps{crash_after}", f"{tmp_path}/quarantine{crash_after}"
        RF.merge_readings(spark, early, early, *paths, 0)
        done = []

        def write_then_crash(*args, **named):
            write_changes(*args, **named)
            done.append(args)
            if len(done) == crash_after:
                raise InterruptedError

        with monkeypatch.context() as patched:
            patched.setattr(RF, "write_changes", write_then_crash)
            with pytest.raises(InterruptedError):
                RF.merge_readings(spark, late, everything, *paths, 1)
        RF.merge_readings(spark, late, everything, *paths, 1)
        got = read_current(spark, paths[0], RUN_KEY, M.assemble_maps(everything).schema)
        assert _same(got.drop("GeneratedAt"), want_maps)
        assert _same(read_current(spark, paths[1], RUN_KEY, want_rows.schema), want_rows)


def test_folded_tables_keep_their_rows_and_their_stream(spark, data_dir, tmp_path):
    raw, base = load(spark, f"{data_dir}/odd", "probe_measurements"), str(tmp_path)
    part = F.pmod(F.xxhash64("InputSubstrateName", "X_InputSubstrate", "ValueReal"), F.lit(4))
    land = lambda *parts: raw.where(part.isin(*parts)).repartition(2).write.mode("append").parquet(f"{base}/probe_measurements.parquet")
    land(0, 1)
    before = STJ.maps_stream(spark, base, base, max_files_per_trigger=1)
    STJ.fold_maps(spark, base, base, f"{base}/folded")
    folded = STJ.current_maps(spark, base, f"{base}/folded")
    assert _same(folded, before) and before.count() == spark.read.parquet(f"{base}/folded/wafer_maps").count() > 0
    land(2, 3)
    after = STJ.maps_stream(spark, base, base, max_files_per_trigger=1, tables_dir=f"{base}/folded")
    want_maps, want_rows = _batch_results(MS.select_measurements(raw))
    assert _same(after.drop("GeneratedAt"), want_maps)
    assert _same(read_current(spark, f"{base}/folded/quarantine", RUN_KEY, want_rows.schema), want_rows)


def test_a_repeated_batch_comes_after_folded_rows(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v string")
    schema = rows((1, "a")).schema
    write_changes(rows((1, "a"), (2, "b")), f"{tmp_path}/t", 0)
    write_changes(rows((1, "c")), f"{tmp_path}/t", 1)
    fold_changes(spark, f"{tmp_path}/t", f"{tmp_path}/u", ["k"], schema)
    write_changes(rows((1, "c")), f"{tmp_path}/u", 1)
    assert sorted(map(tuple, read_current(spark, f"{tmp_path}/u", ["k"], schema).collect())) == [(1, "c"), (2, "b")]
    assert read_current(spark, f"{tmp_path}/t", ["k"], schema, before=1).count() == 2


def test_alert_records_are_few_and_correct_themselves():
    rng = np.random.default_rng(4)
    for _ in range(300):
        n = int(rng.integers(1, 30))
        landed, value = rng.integers(0, 12, n), rng.choice([1.0, 3.0, 5.0, 8.0, 12.0, np.nan, np.inf], n, p=[.3, .2, .2, .15, .05, .05, .05])
        order, records = rng.permutation(n), [np.empty(0, "i8"), np.empty(0), np.empty(0)]
        for part in np.array_split(order, 3):
            for _ in range(2):  # each part is delivered twice
                if len(part):
                    *records, failed = _records(*[np.concatenate(x) for x in zip(records, (landed[part], value[part], value[part]))])
        want = None
        for t in sorted(set(landed)):
            seen = value[landed <= t]
            low, high = np.fmin.reduce(seen), np.maximum.reduce(seen)
            with np.errstate(invalid="ignore"):
                if not high - low < 10:
                    want = (t, low, high)
                    break
        assert failed == (want is not None)
        if want:
            assert np.array_equal([x[-1] for x in records], want, equal_nan=True)
        assert len(records[0]) <= 12
