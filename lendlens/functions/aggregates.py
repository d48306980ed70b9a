"""Aggregate expressions that return null when undefined, instead of raising or returning floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def share(condition: Column, among: Column | None = None) -> Column:
    """Return the fraction of rows that satisfy ``condition``, ignoring rows where it is null."""
    return mean_where(condition.cast("double"), F.lit(True) if among is None else among)


def mean_where(value: Column, condition: Column) -> Column:
    """Return the mean of ``value`` over the rows that satisfy ``condition``."""
    return F.avg(F.when(condition, value))


def has_multiple_values(value: Column) -> Column:
    """Check for at least two distinct values. The computed variance of a constant is not reliably zero."""
    return F.min(value) < F.max(value)


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null mode from pre-aggregated counts, breaking ties by the smallest value."""
    return F.min(
        F.when(
            value.isNotNull(), F.struct((-count).alias("rarity"), value.alias("value"))
        )
    )["value"]


def _mask_incomplete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    return F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over complete pairs, or null if either column is constant over them."""
    x, y = _mask_incomplete_pairs(x, y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def slope(x: Column, y: Column) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null if ``x`` has fewer than two distinct values."""
    x, y = _mask_incomplete_pairs(x, y)
    return F.when(
        has_multiple_values(x),
        F.when(
            has_multiple_values(y), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
        ).otherwise(0.0),
    )


def intercept(x: Column, y: Column) -> Column:
    """Return the least-squares intercept of ``y`` on ``x``; see ``slope``."""
    paired_x, paired_y = _mask_incomplete_pairs(x, y)
    return F.avg(paired_y) - slope(x, y) * F.avg(paired_x)
