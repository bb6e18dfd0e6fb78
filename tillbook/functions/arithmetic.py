"""Sums, means and ratios with consistent null handling across reports.

Monetary amounts are summed as decimals, so totals are exact and independent of partitioning. They
are cast to double only for division or reporting.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, rint, try_divide, when

ColumnOrName = Column | str

# Monetary amounts have four decimal places.
_MONEY_SCALE_FACTOR = 10_000
# Relative differences below this tolerance are treated as floating-point error.
FLOAT_TOLERANCE = 1e-12


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def as_double(value: ColumnOrName) -> Column:
    """Cast the value to double. A named column keeps its name."""
    return as_column(value).cast("double")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(as_double(numerator), as_double(denominator))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return try_divide(as_double(numerator) * 100, as_double(denominator))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def coalesce_one(value: ColumnOrName) -> Column:
    """Replace null with 1.0."""
    return coalesce(value, lit(1.0))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return when(~isnan(value), as_column(value))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Unlike ``least`` and ``greatest``, preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def coalesce_false(condition: Column) -> Column:
    """Treat a null condition as false."""
    return coalesce(condition, lit(False))


def exceeds_with_tolerance(value: Column, threshold: Column) -> Column:
    """Check whether ``value`` exceeds ``threshold`` by more than the floating-point tolerance.

    The mean of equal values can differ from them in the last bit, which must not trigger an alert.
    """
    return coalesce_false(value - threshold > F.abs(threshold) * FLOAT_TOLERANCE)


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate: sum the rows matching ``where``, returning 0 if there are no non-null values."""
    return coalesce_zero(
        F.sum(value if where is None else when(where, as_column(value)))
    )


def money_sum(amount: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Aggregate: return the exact sum of amounts stored as doubles, per group or over a window."""
    scaled_sum = F.sum(rint(as_double(amount) * _MONEY_SCALE_FACTOR))
    return (scaled_sum if over is None else scaled_sum.over(over)) / _MONEY_SCALE_FACTOR


def money_mean(amount: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Aggregate: return the mean of a monetary column as a double, per group or over a window.

    ``avg`` rounds decimals to eight places and accumulates rounding error on doubles. Amounts
    scaled to whole numbers sum exactly, so equal means compare equal and a zero mean is exactly 0.
    """
    scaled_sum = F.sum(rint(as_double(amount) * _MONEY_SCALE_FACTOR))
    count = F.count(amount)
    if over is not None:
        scaled_sum = scaled_sum.over(over)
        count = count.over(over)
    return safe_divide(scaled_sum, count * _MONEY_SCALE_FACTOR)
