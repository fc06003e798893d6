"""Withdrawn readings leave every layer as if they had never landed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from waferlens.config import RUN_KEY
from waferlens.operators import maps as M
from waferlens.operators import measurements as MS
from waferlens.plans import withdrawal as WD
from waferlens.sources.locations import load
from waferlens.sources.tables import read_current


def _rows(df, *without):
    return sorted((repr(sorted(r.asDict(recursive=False).items(), key=lambda x: x[0])) for r in df.drop(*without).collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layers_equal_a_recompute_without_the_readings(spark, data_dir, tmp_path, folder):
    raw = load(spark, f"{data_dir}/{folder}", "probe_measurements")
    faulty = F.col("IngestedAt").between(F.lit(WD.FAULTY_FROM), F.lit(WD.FAULTY_TO))
    everything, stays, goes = (MS.select_measurements(x) for x in (raw, raw.where(~faulty), raw.where(faulty)))
    first = {tuple(r[k] for k in RUN_KEY): r.GeneratedAt for r in
             WD.store_runs(everything, everything.select(*RUN_KEY).distinct(), f"{tmp_path}/a", 0).collect()}
    for _ in range(2):  # a repeated batch changes nothing
        got = WD.withdraw(stays, goes, f"{tmp_path}/a", 1)
    want = WD.store_runs(stays, stays.select(*RUN_KEY).distinct(), f"{tmp_path}/b", 0)
    assert _rows(got, "GeneratedAt") == _rows(want, "GeneratedAt") != []
    assert _rows(got, "GeneratedAt") == _rows(M.assemble_maps(stays), "GeneratedAt")
    touched = {tuple(r) for r in goes.select(*RUN_KEY).distinct().collect()}
    assert touched and all(r.GeneratedAt == first[k] for r in got.collect() if (k := tuple(r[c] for c in RUN_KEY)) not in touched)
    a, b = (spark.read.parquet(f"{tmp_path}/{x}/daily_yield") for x in "ab")
    assert _rows(a) == _rows(b)
    a, b = (read_current(spark, f"{tmp_path}/{x}/quarantine", RUN_KEY, stays.schema) for x in "ab")
    assert _rows(a) == _rows(b)
