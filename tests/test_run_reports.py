"""Blocking sites, drift, early alerts, repairs, named tables and image changes."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest

from waferlens.config import RUN_KEY
from waferlens.operators import control as CT
from waferlens.operators import restatements as RS
from waferlens.operators import runs as RN
from waferlens.plans import map_jobs as MP
from waferlens.plans import measurement_jobs as MJ
from waferlens.plans import refresh as RF
from waferlens.plans import stream_jobs as STJ
from waferlens.schemas import SELECTED_MEASUREMENTS
from waferlens.sources.locations import load

JOBS = [
    (MJ.sites_blocking_pass, RN.SITES_BLOCKING_PASS_SQL),
    (MJ.run_to_run_drift, RN.RUN_TO_RUN_DRIFT_SQL),
    (STJ.early_fail_alerts_stream, RN.EARLY_FAIL_ALERTS_SQL),
    (MP.run_control_chart, CT.CONTROL_CHART_SQL),
    (MJ.yield_restatements, RS.YIELD_RESTATEMENTS_SQL),
]


def test_latest_reading_of_a_site_stands(spark):
    def row(wafer, x, value, day):
        # Made-up readings for the test.
        return (wafer, "S", "P1", "RH", "L3", "CSR_40_01_01", "Castor", x, 1, value,
                datetime(2026, 2, 1, tzinfo=timezone.utc), datetime(2026, 3, day, tzinfo=timezone.utc))

    nan = float("nan")
    rows = [row("A", 1, 40.0, 2), row("A", 1, 41.0, 1), row("A", 1, 40.0, 2), row("A", 2, 50.0, 1),
            row("B", 1, 40.0, 2), row("B", 1, 41.0, 2),        # two readings share the latest time
            row("C", None, 40.0, 1), row("C", None, 41.0, 2),  # maybe two different sites
            row("D", 1, nan, 2), row("D", 1, 41.0, 2),
            row("E", 1, nan, 2), row("E", 1, 41.0, 1)]
    schema = SELECTED_MEASUREMENTS.__class__(list(SELECTED_MEASUREMENTS.fields)).add("IngestedAt", "timestamp")
    got = {r.WaferNr: r for r in RN.repaired_runs(spark.createDataFrame(rows, schema)).collect()}
    assert {w for w, r in got.items() if r.conflicted} == {"B", "C", "D"}
    assert [v for _, v in sorted((k.X_OnWafer, v) for k, v in got["A"].WafermapDict.items())] == [40.0, 50.0]
    assert (got["A"].MeasurementCount, got["A"].replaced_sites) == (2, 1)
    assert np.isnan(list(got["E"].WafermapDict.values())[0])


def test_repaired_runs_are_those_that_the_maps_lack(spark, data_dir):
    sf = f"{data_dir}/odd"
    repaired = MJ.repair_conflicted_runs(spark, sf)
    assert repaired.count() > 0
    conflicted = MJ.conflicting_sites(spark, sf)
    sites = {tuple(r)[:5]: r[5] for r in conflicted.groupBy(*RUN_KEY).count().collect()}
    for r in repaired.select(*RUN_KEY, "replaced_sites").collect():
        assert sites[tuple(r)[:5]] == r.replaced_sites


def test_named_tables_are_replaced_as_a_whole(spark, data_dir):
    names = [f"layers_test_{i}" for i in range(5)]
    raw = load(spark, f"{data_dir}/sf0.001", "probe_measurements")
    maps = MJ.wafer_maps_batch(spark, f"{data_dir}/sf0.001").count()
    assert [r.rows for r in RF.store_named_layers(spark, raw, names).collect()] == [maps] * 4 + [1]
    assert [r.rows for r in RF.store_named_layers(spark, raw.limit(0), names).collect()] == [0] * 5
