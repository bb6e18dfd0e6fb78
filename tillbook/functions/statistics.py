"""Least squares and the Pearson test as native aggregates and expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    avg,
    count,
    covar_pop,
    floor,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillbook.functions.arithmetic import (
    ColumnOrName,
    as_double,
    clamp,
    exceeds_with_tolerance,
)

# Where the tail of the Student series is used, each term is under half of the one before.
_TAIL_TERMS = 55


def has_variance(value: ColumnOrName) -> Column:
    """Aggregate: whether the group holds two values that differ by more than rounding."""
    return exceeds_with_tolerance(F.max(value), F.min(value))


def fit_linear_regression(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: ``struct(n, slope, intercept, r)`` of ``y`` on ``x``, over rows that have both.

    There is no line unless ``x`` varies, and no correlation unless ``y`` varies too.
    """
    x, y = as_double(x), as_double(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    x_varies = has_variance(x)
    y_varies = has_variance(y)
    covariance = covar_pop(x, y)
    slope = when(x_varies & y_varies, try_divide(covariance, var_pop(x))).when(
        x_varies, 0.0
    )
    r = try_divide(covariance, sqrt(var_pop(x) * var_pop(y)))
    return struct(
        count(x).cast("int").alias("n"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        when(x_varies & y_varies, clamp(r, -1.0, 1.0)).alias("r"),
    )


def predict_linear(fit: Column, x: Column) -> Column:
    """The value at ``x`` of a line from :func:`line_fit`."""
    return fit["intercept"] + fit["slope"] * x


def pearson_p_value(r: Column, n: Column) -> Column:
    """The two-sided p-value of a correlation ``r`` among ``n`` points, null below three points.

    For whole degrees of freedom, Student's distribution is a power series in ``1 - r^2`` that is
    cut off after about ``n / 2`` terms (Abramowitz and Stegun, 26.7.3 and 26.7.4). The uncut series
    sums to 1, so the p-value is both 1 minus the head and the sum of the tail. Strong correlations
    take the tail, which keeps a tiny p-value accurate. The cost per row grows with ``n``.
    """
    odd = n % 2
    head_terms = floor(n / 2).cast("int") - 1
    strength = F.abs(r)
    rest = (1 - strength) * (1 + strength)

    def state(term: Column, head: Column, tail: Column) -> Column:
        return struct(term.alias("term"), head.alias("head"), tail.alias("tail"))

    def add_term(sums: Column, k: Column) -> Column:
        in_head = (k <= head_terms).cast("double")
        return state(
            sums["term"] * rest * (2 * k + odd - 1) / (2 * k + odd),
            sums["head"] + sums["term"] * in_head,
            sums["tail"] + sums["term"] * (1 - in_head),
        )

    first = state(
        strength * when(odd == 1, sqrt(rest) * (2 / math.pi)).otherwise(1.0),
        odd * asin(strength) * (2 / math.pi),
        lit(0.0),
    )
    p_value = aggregate(
        sequence(lit(1), head_terms + _TAIL_TERMS),
        first,
        add_term,
        lambda sums: when(rest < 0.5, sums["tail"]).otherwise(
            clamp(1 - sums["head"], 0.0, 1.0)
        ),
    )
    return when(n >= 3, p_value)
