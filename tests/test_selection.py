"""Selection of raw readings and its data-quality reports."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from waferlens.operators import measurements as MS
from waferlens.plans import measurement_jobs as MJ
from waferlens.schemas import PROBE_MEASUREMENTS

JOBS = [
    (MJ.select_measurements, MS.SELECTED_MEASUREMENTS_SQL),
    (MJ.selection_funnel, MS.SELECTION_FUNNEL_SQL),
    (MJ.rejected_measurements, MS.REJECTED_MEASUREMENTS_SQL),
    (MJ.conflicting_sites, MS.CONFLICTING_SITES_SQL),
    (MJ.late_arrivals, MS.LATE_ARRIVALS_SQL),
    (MJ.run_start_spread, MS.RUN_START_SPREAD_SQL),
]


def _row(**kw):
    # Made-up readings for the test, on a valid Castor run by default.
    base = dict(InputSubstrateName="W1", SerialNumber="S1", MeasurementSession="P1", MeasurementSeries="RH",
                SeriesSuffix="L3", MeasurementName="CSR_40_01_01", Product="Castor", Process="Prober",
                X_InputSubstrate=10, Y_InputSubstrate=20, ValueReal=41.0,
                MeasurementSeriesStartTime=datetime(2026, 2, 1, tzinfo=timezone.utc),
                IngestedAt=datetime(2026, 2, 2, tzinfo=timezone.utc))
    base.update(kw)
    return tuple(base[f.name] for f in PROBE_MEASUREMENTS.fields)


def test_boundaries_and_rules(spark):
    rows = [
        _row(MeasurementSeriesStartTime=datetime(2026, 1, 1, tzinfo=timezone.utc)),              # kept
        _row(MeasurementSeriesStartTime=datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)),
        _row(Product="Pollux"),                                                                  # wrong name
        _row(Product="castor"),                                                                  # case
        _row(Process=None),
        _row(ValueReal=None),
        _row(ValueReal=float("nan")),                                                            # kept
        _row(Product="Pollux", MeasurementName="PLX_40_01_01"),                                  # kept
        _row(SeriesSuffix="L3 "),                                                                # space
    ]
    raw = spark.createDataFrame(rows, PROBE_MEASUREMENTS)
    kept = MS.select_measurements(raw).collect()
    assert len(kept) == 3
    reasons = sorted(r.reason for r in MS.rejected_measurements(raw).collect())
    assert reasons == sorted(["before_cutoff", "wrong_measurement", "unknown_product", "wrong_process",
                              "value_missing", "wrong_suffix"])
    funnel = [r.rows for r in MS.selection_funnel(raw).orderBy("step_no").collect()]
    assert funnel == sorted(funnel, reverse=True) and funnel[0] == 9 and funnel[-1] == 3


def test_run_health_counts(spark):
    # Made-up readings: a copy, a conflict, a NaN site, a late row, two start times, a site beyond the limits.
    late = datetime(2026, 6, 1, tzinfo=timezone.utc)
    rows = [_row(), _row(), _row(X_InputSubstrate=11, ValueReal=41.0), _row(X_InputSubstrate=11, ValueReal=42.0),
            _row(X_InputSubstrate=12, ValueReal=float("nan")), _row(X_InputSubstrate=13, IngestedAt=late),
            _row(X_InputSubstrate=14, MeasurementSeriesStartTime=datetime(2026, 2, 3, tzinfo=timezone.utc)),
            _row(X_InputSubstrate=500)]
    r = MS.run_health(spark.createDataFrame(rows, PROBE_MEASUREMENTS)).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.rows, r.copies, r.sites, r.conflicting_sites, r.nan_sites, r.late_rows, r.start_times,
            r.sites_beyond_limits) == (8, 1, 6, 1, 1, 1, 2, 1)
