"""Overflow-safe mean, standard deviation and correlation.

A 300-digit value is a finite double, but its square overflows, and one such value would turn the statistics of the
whole column into NaN. Each aggregate is therefore also computed on scaled-down values, as a fallback.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_SAFE_MAGNITUDE = 1e100
_OVERFLOW_SCALE = 2.0**600


def mean(value: Column) -> Column:
    """Compute the mean of the non-null values."""
    return _aggregate_without_overflow(
        value, lambda scaled, scale: F.avg(scaled) * scale
    )


def standard_deviation(value: Column) -> Column:
    """Compute the population standard deviation of the non-null values."""
    return _aggregate_without_overflow(
        value, lambda scaled, scale: F.stddev_pop(scaled) * scale
    )


def correlation(value: Column, outcome: Column) -> Column:
    """Compute the Pearson correlation over rows where ``value`` is not null.

    Returns null if either column is constant, whereas the built-in ``corr`` raises an error.
    """
    outcome_stddev = F.stddev_pop(F.when(value.isNotNull(), outcome))
    coefficient = _aggregate_without_overflow(
        value,
        lambda scaled, _: F.try_divide(
            F.covar_pop(scaled, outcome), F.stddev_pop(scaled) * outcome_stddev
        ),
    )
    return F.when(F.min(value) < F.max(value), coefficient)


def _aggregate_without_overflow(
    value: Column, aggregate: Callable[[Column, float], Column]
) -> Column:
    in_safe_range = (F.min(value) > -_MAX_SAFE_MAGNITUDE) & (
        F.max(value) < _MAX_SAFE_MAGNITUDE
    )
    return F.when(in_safe_range, aggregate(value, 1.0)).otherwise(
        aggregate(value / _OVERFLOW_SCALE, _OVERFLOW_SCALE)
    )
