"""Aggregate statistics that return null for zero-variance input instead of an error or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    sqrt,
    try_divide,
    var_pop,
    var_samp,
    when,
)


def correlation(x: str, y: str) -> Column:
    """Compute Pearson's r for two non-null columns. The built-in ``corr`` raises on a constant column in ANSI mode."""
    r = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(_has_variance(x) & _has_variance(y), r)


def welch_t(first: Column, second: Column) -> Column:
    """Compute Welch's t-statistic for two samples. Each column must be null on the other sample's rows."""
    standard_error = sqrt(_variance_of_mean(first) + _variance_of_mean(second))
    return when(
        _has_variance(first) | _has_variance(second),
        try_divide(avg(first) - avg(second), standard_error),
    )


def _variance_of_mean(sample: Column) -> Column:
    return try_divide(var_samp(sample), count(sample))


def _has_variance(values: Column | str) -> Column:
    return F.min(values) < F.max(values)
