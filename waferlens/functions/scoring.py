"""Scoring rules and exact rounded means, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waferlens.config import MAX_PASS_RANGE

# Exact decimal form used for means: 20 integer and 18 fractional digits hold
# the shortest decimal form of any reading the prober produces.
EXACT_DECIMAL = "decimal(38,18)"


def wafer_status(lo: Column, hi: Column, max_range: float = MAX_PASS_RANGE) -> Column:
    """'PASS' if the range is strictly below ``max_range``; NULL and NaN fail."""
    return F.when((hi - lo) < F.lit(max_range), F.lit("PASS")).otherwise(F.lit("FAIL"))


def quality_score(lo: Column, hi: Column) -> Column:
    """min / max × 100 when max > 0, else 0.0, rounded half up to 2 places.

    Spark rounds a double on its shortest decimal form, so 1.005 gives 1.01.
    NaN ranks above every number, so a NaN max counts as positive.
    """
    return F.round(F.when(hi > F.lit(0), lo / hi * F.lit(100)).otherwise(F.lit(0.0)), 2)


def as_exact(c: Column) -> Column:
    """The exact decimal of a double's shortest form; NULL if not representable."""
    return c.try_cast(EXACT_DECIMAL)


def exact_mean_rounded(c: Column, scale: int) -> Column:
    """Aggregate: mean of the non-NULL values of ``c``, rounded half up.

    The mean is taken exactly on each value's shortest decimal form. A value
    without such a form (NaN, infinite, beyond the decimal range) or a sum
    overflow falls back to the double mean, so NaN gives NaN. A mean over no
    values is NULL. Returns a double.
    """
    dec_mean = F.try_avg(as_exact(c))
    not_exact = F.count_if(c.isNotNull() & as_exact(c).isNull())
    exact = F.round(dec_mean, scale).cast("double")
    fallback = F.round(F.avg(c), scale)
    return F.when((not_exact > 0) | (dec_mean.isNull() & (F.count(c) > 0)), fallback).otherwise(exact)


def exact_mean(c: Column) -> Column:
    """Aggregate: exact mean of the values' decimal forms, as a double.

    Falls back to the double mean where a value has no decimal form (NaN,
    infinite, out of range), so a NaN makes the mean NaN.
    """
    dec_mean = F.try_avg(as_exact(c))
    not_exact = F.count_if(c.isNotNull() & as_exact(c).isNull())
    return F.when((not_exact > 0) | (dec_mean.isNull() & (F.count(c) > 0)), F.avg(c)) \
        .otherwise(dec_mean.cast("double"))
