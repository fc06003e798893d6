"""Column predicates that decide which raw readings feed the wafer maps.

Each step is a plain Catalyst expression, so the null, IN, equality and range
tests reach the Parquet scan as pushed filters. Text compares exactly (case and
spaces matter) and a NULL in any tested column fails the step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from waferlens.config import SelectionConfig


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone."""
    return F.lit(f"{text.strip()}Z").cast("timestamp")


def measurement_rule(rules, product: str = "Product", name: str = "MeasurementName") -> Column:
    """Product and measurement name form one of the configured pairs."""
    pairs = [(F.col(product) == F.lit(p)) & (F.col(name) == F.lit(n)) for p, n in rules.items()]
    return reduce(lambda a, b: a | b, pairs)


def selection_steps(cfg: SelectionConfig) -> list[tuple[str, Column]]:
    """The selection tests in order, as (step name, predicate) pairs."""
    steps = [
        ("value_present", F.col("ValueReal").isNotNull()),
        ("known_product", F.col("Product").isin(list(cfg.rules.keys()))),
        ("process", F.col("Process") == F.lit(cfg.process)),
        ("suffix", F.col("SeriesSuffix") == F.lit(cfg.suffix)),
        ("measurement_name", measurement_rule(cfg.rules)),
    ]
    if cfg.since is not None:
        steps.append(("since", F.col("MeasurementSeriesStartTime") >= utc_timestamp(cfg.since)))
    return steps


# Reason reported for a raw reading that fails a step, in step order.
REJECT_REASONS = {
    "value_present": "value_missing",
    "known_product": "unknown_product",
    "process": "wrong_process",
    "suffix": "wrong_suffix",
    "measurement_name": "wrong_measurement",
    "since": "before_cutoff",
}


def selected(cfg: SelectionConfig) -> Column:
    """All selection steps at once."""
    return reduce(lambda a, b: a & b, [p for _, p in selection_steps(cfg)])


def first_failed_reason(cfg: SelectionConfig) -> Column:
    """Reason of the first failed step, NULL for a selected reading."""
    expr = None
    for name, pred in selection_steps(cfg):
        passed = F.coalesce(pred, F.lit(False))
        expr = F.when(~passed, F.lit(REJECT_REASONS[name])) if expr is None \
            else expr.when(~passed, F.lit(REJECT_REASONS[name]))
    return expr
