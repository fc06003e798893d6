"""Map assembly, statistics, scoring and daily summaries."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waferlens.operators import maps as M
from waferlens.operators import scoring as SC
from waferlens.operators import annotations as AN
from waferlens.plans import measurement_jobs as MJ
from waferlens.plans import scoring_jobs as SJ
from waferlens.schemas import SELECTED_MEASUREMENTS, WAFER_PREDICTIONS

JOBS = [
    (MJ.run_scores, SC.RUN_SCORES_SQL),
    (MJ.wafer_history, SC.WAFER_HISTORY_SQL),
    (MJ.yield_by_chip_and_day, SC.YIELD_BY_CHIP_AND_DAY_SQL),
    (SJ.measurements_to_daily_yield, SC.MEASUREMENTS_TO_DAILY_YIELD_SQL),
    (SJ.daily_yield_summary, SC.DAILY_YIELD_SUMMARY_SQL),
    (SJ.daily_yield_by_model, SC.DAILY_YIELD_BY_MODEL_SQL),
    (SJ.annotation_agreement, AN.ANNOTATION_AGREEMENT_SQL),
]


T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)


def _sel(wafer, session, x, y, v, start=T0, serial="S1"):
    # Made-up selected readings for the test.
    return (wafer, serial, session, "RH", "L3", "CSR_40_01_01", "Castor", x, y, v, start)


def test_assembly_conflicts_copies_and_sessions(spark):
    rows = [
        _sel("A", "P1", 1, 1, 40.0), _sel("A", "P1", 1, 1, 40.0),          # exact copy: absorbed
        _sel("A", "P1", 2, 1, 41.0, start=datetime(2026, 1, 5, tzinfo=timezone.utc)),
        _sel("A", "P2", 1, 1, 42.0),                                       # second session: own run
        _sel("B", "P1", 1, 1, 40.0), _sel("B", "P1", 1, 1, 45.0),          # conflict
        _sel("C", "P1", 1, 1, float("nan")), _sel("C", "P1", 1, 1, float("nan")),  # NaN equals NaN
        _sel("D", "P1", None, 1, 40.0), _sel("D", "P1", None, 1, 40.0),    # NULL equals NULL
    ]
    sel = spark.createDataFrame(rows, SELECTED_MEASUREMENTS)
    summaries = M.run_summaries(M.run_sites(sel))
    maps = {(r.WaferNr, r.MeasurementSession): r for r in M.maps_from_summaries(summaries).collect()}
    assert set(maps) == {("A", "P1"), ("A", "P2"), ("C", "P1"), ("D", "P1")}
    a = maps[("A", "P1")]
    assert a.MeasurementCount == 2 and a.layer == "silver"
    assert a.MeasurementSeriesStartTime == datetime(2026, 1, 5)
    assert {(k.X_OnWafer, k.Y_OnWafer): v for k, v in a.WafermapDict.items()} == {(1, 1): 40.0, (2, 1): 41.0}
    assert maps[("D", "P1")].MeasurementCount == 1
    quarantined = M.conflicted_rows(sel, summaries).collect()
    assert len(quarantined) == 2 and {r.WaferNr for r in quarantined} == {"B"}


def test_statistics_from_sites(spark):
    rows = [_sel("A", "P1", 1, 1, 40.0, serial="S9"), _sel("A", "P1", 2, 1, 44.0, serial="S2"),
            _sel("A", "P1", 3, 1, 46.0), _sel("A", "P1", 3, 1, 46.0),
            _sel("N", "P1", 1, 1, 40.0), _sel("N", "P1", 2, 1, float("nan"))]
    stats = {r.substrate_id: r for r in
             SC.wafer_statistics(M.run_summaries(M.run_sites(spark.createDataFrame(rows, SELECTED_MEASUREMENTS), labels=True)))
             .collect()}
    a = stats["A"]
    assert (a.min_value, a.max_value, a.measurement_count, a.serial) == (40.0, 46.0, 3, "S1")
    assert a.mean_value == pytest.approx(130.0 / 3)
    norm = {(k.X_OnWafer, k.Y_OnWafer): v for k, v in a.wafermap_normalized.items()}
    assert norm == {(1, 1): 0.0, (2, 1): 4.0 / 6.0, (3, 1): 1.0}
    n = stats["N"]
    assert n.min_value == 40.0 and str(n.max_value) == "nan" and str(n.mean_value) == "nan"
    assert all(str(v) == "nan" for v in n.wafermap_normalized.values())


SCORING_CASES = [
    (40.0, 49.5, "PASS", 80.81), (40.0, 50.0, "FAIL", 80.0), (5.0, 5.0, "PASS", 100.0),
    (0.0, 0.0, "PASS", 0.0), (-5.0, -1.0, "PASS", 0.0), (-2.0, 4.0, "PASS", -50.0),
    (None, None, "FAIL", 0.0), (None, 4.0, "FAIL", None), (1.005, 100.0, "FAIL", 1.01),
]


def test_scoring_rules(spark):
    df = spark.createDataFrame([(lo, hi) for lo, hi, _, _ in SCORING_CASES], "min_value double, max_value double")
    got = df.select(SC.wafer_status(F.col("min_value"), F.col("max_value")).alias("s"),
                    SC.quality_score(F.col("min_value"), F.col("max_value")).alias("q")).collect()
    assert [(r.s, r.q) for r in got] == [(s, q) for _, _, s, q in SCORING_CASES]


def test_predict_passes_rows_through(spark, data_dir):
    stats = spark.read.parquet(f"{data_dir}/odd/wafer_stats.parquet")
    preds = SC.predict(stats, as_of=datetime(2026, 3, 1, tzinfo=timezone.utc))
    assert preds.count() == stats.count()
    assert preds.columns[:7] == ["substrate_id", "serial", "measurement_session", "series_suffix",
                                 "measurement_name", "wafermap", "wafermap_normalized"]
    assert {r.model_version for r in preds.select("model_version").distinct().collect()} == {"PLACEHOLDER_MODEL_V1"}


def test_summary_counts_ids_not_distinct(spark):
    ts = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
    # Made-up scored rows: wafer A passing, wafer A failing, a NULL id passing.
    rows = [("A", "PASS", 90.0, 41.0, 10, ts), ("A", "FAIL", 80.0, 42.0, 11, ts), (None, "PASS", 70.0, 43.0, 12, ts)]
    full = [(s, None, None, "L3", "CSR_40_01_01", st, q, m, None, None, c, "V1", t, "gold")
            for s, st, q, m, c, t in rows]
    out = SC.daily_summary(spark.createDataFrame(full, WAFER_PREDICTIONS)).collect()
    assert [(r.total_substrates, r.passed, r.failed, r.avg_quality_score, r.avg_points_per_wafer) for r in out] \
        == [(2, 2, 1, 80.0, 11.0)]


def test_summary_sorted_newest_first_null_last(spark, data_dir):
    rows = SJ.daily_yield_summary(spark, f"{data_dir}/odd").collect()
    dates = [r.prediction_date for r in rows]
    assert dates[-1] is None
    assert dates[:-1] == sorted(dates[:-1], reverse=True)


def test_stats_map_consistency_flags(spark, data_dir):
    out = SJ.stats_map_consistency(spark, f"{data_dir}/odd")
    stats = spark.read.parquet(f"{data_dir}/odd/wafer_stats.parquet").where(F.col("wafermap").isNotNull())
    assert out.count() == stats.count()
    nan = float("nan")
    # Made-up rows for the test: count, least, greatest and mean beside the map's own values.
    cases = [((2, 1.0, 3.0, 2.0), [1.0, 3.0], "1111"), ((3, 1.0, 3.0, 2.0), [1.0, 3.0], "0111"),
             ((2, 1.5, 3.0, 2.0), [1.0, 3.0], "1011"), ((2, 1.0, None, 2.1), [1.0, 3.0], "1100"),
             ((0, None, None, None), [], "1111"), ((2, 1.0, nan, nan), [1.0, nan], "1111"), ((None, 1.0, 1.0, nan), [1.0], "0110")]
    kind = stats.schema["wafermap"].dataType
    site = kind.keyType.names
    rows = [(str(i), "s", "n", *given, {tuple([j] * len(site)): v for j, v in enumerate(values)}) for i, (given, values, _) in enumerate(cases)]
    names = ["substrate_id", "measurement_session", "measurement_name", "measurement_count", "min_value", "max_value", "mean_value", "wafermap"]
    made_up = spark.createDataFrame(rows, StructType([stats.schema[n] for n in names]))
    got = {r.substrate_id: "".join(str(int(x)) for x in r[3:]) for r in SC.stats_map_consistency(made_up).collect()}
    assert got == {str(i): want for i, (_, _, want) in enumerate(cases)}


def test_hot_run_with_many_copies_assembles_once(spark):
    # Made-up readings: one run re-delivered 2000 times at the same 3 sites, plus a small run.
    hot = [_sel("HOT", "P1", x, 1, 40.0 + x) for x in (1, 2, 3)] * 2000
    rows = hot + [_sel("SMALL", "P1", 1, 1, 41.0), _sel("SMALL", "P1", 2, 2, 42.0)]
    sel = spark.createDataFrame(rows, SELECTED_MEASUREMENTS).repartition(16)
    maps = {r.WaferNr: r.MeasurementCount for r in M.assemble_maps(sel).collect()}
    assert maps == {"HOT": 3, "SMALL": 2}
