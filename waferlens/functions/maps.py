"""Row-local expressions over a wafer-map column.

A wafer map is one row holding all sites of a run, so its statistics — median,
least and greatest value, usability — are array expressions evaluated inside
the row, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waferlens.config import DEFAULT_GEOMETRY


def sorted_values(m: Column) -> Column:
    """Map values ascending; NaN sorts last, as Spark ranks it highest."""
    return F.array_sort(F.map_values(m))


def median_of_sorted(vals: Column) -> Column:
    """Median of a sorted array: the middle value, or the mean of the two middle ones."""
    k = F.size(vals)
    lo = F.try_element_at(vals, F.floor((k + 1) / 2).cast("int"))
    hi = F.try_element_at(vals, F.floor(k / 2).cast("int") + 1)
    return F.when(k > 0, (lo + hi) / F.lit(2.0))


def has_null_coordinate(m: Column) -> Column:
    return F.exists(F.map_keys(m), lambda k: k["X_OnWafer"].isNull() | k["Y_OnWafer"].isNull())


def has_non_finite_value(m: Column) -> Column:
    return F.exists(F.map_values(m),
                    lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf"))) | v.isNull())


def all_collinear(m: Column) -> Column:
    """All sites on one straight line (exact for coordinates below about 9e7)."""
    keys = F.map_keys(m)
    p0, p1 = F.try_element_at(keys, F.lit(1)), F.try_element_at(keys, F.lit(2))
    dx = p1["X_OnWafer"].cast("double") - p0["X_OnWafer"].cast("double")
    dy = p1["Y_OnWafer"].cast("double") - p0["Y_OnWafer"].cast("double")
    return F.forall(keys, lambda k: dx * (k["Y_OnWafer"].cast("double") - p0["Y_OnWafer"].cast("double"))
                    - dy * (k["X_OnWafer"].cast("double") - p0["X_OnWafer"].cast("double")) == F.lit(0.0))


def unusable_reason(m: Column, chip: Column, chips=tuple(DEFAULT_GEOMETRY)) -> Column:
    """First reason a map cannot be rendered, NULL for a usable map."""
    return (F.when(m.isNull(), F.lit("null_map"))
            .when(F.size(m) == 0, F.lit("empty_map"))
            .when(chip.isNull() | ~chip.isin(list(chips)), F.lit("unknown_chip"))
            .when(has_null_coordinate(m), F.lit("null_coordinate"))
            .when(has_non_finite_value(m), F.lit("non_finite_value"))
            .when(F.size(m) < 3, F.lit("too_few_sites"))
            .when(all_collinear(m), F.lit("collinear")))


def is_usable(m: Column, chip: Column, chips=tuple(DEFAULT_GEOMETRY)) -> Column:
    return unusable_reason(m, chip, chips).isNull()


def with_row_scalars(arr: Column, **scalars: Column) -> Column:
    """Pair each element of ``arr`` with per-row scalars: array<struct<e, s: struct<...>>>.

    A lambda that referred to a per-row expression directly could have it
    inlined and evaluated once per element; carried this way, each scalar is
    evaluated once per row.
    """
    rep = F.array_repeat(F.struct(*[v.alias(k) for k, v in scalars.items()]), F.size(arr))
    return F.arrays_zip(arr.alias("e"), rep.alias("s"))
