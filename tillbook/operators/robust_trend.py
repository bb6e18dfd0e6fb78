"""Outlier-robust linear regression, vectorised across many short series.

Spark has no per-group Huber regression, and a SQL version would cost a shuffle per iteration. Each
series is instead collected into one row, and each Arrow batch of series is solved at once in NumPy.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from tillbook.session import register_module_by_value

register_module_by_value(__name__)

# A fit has converged once its relative duality gap is within this tolerance.
_TOLERANCE = 1e-5
_MAX_STEPS = 20_000


def robust_days_of_supply_trend(
    inventory: DataFrame,
    level_year: int = 2022,
    threshold: float = 90.0,
    min_snapshots: int = 12,
) -> DataFrame:
    """Fit a linear trend to each product's days of supply by minimising the Huber ``loss``.

    ``level`` is the fitted value in December of ``level_year`` and ``slope`` is in days per year.
    The influence of a residual is capped at ``threshold`` days. A product has one snapshot per
    month, so the size of its collected series is bounded by the date range.
    """

    @arrow_udf("struct<level: double, slope: double, loss: double>")
    def fit(x: pa.Array, y: pa.Array) -> pa.Array:
        lengths = x.value_lengths().to_numpy()
        fits = fit_huber_lines(
            x.flatten().to_numpy(), y.flatten().to_numpy(), lengths, threshold
        )
        return pa.StructArray.from_arrays(list(fits), ["level", "slope", "loss"])

    year_offset = col("year") - float(level_year) + (col("month") - 12.0) / 12
    point = struct(year_offset.alias("x"), col("days_of_supply").alias("y"))
    return (
        inventory.filter(F.abs("days_of_supply") < float("inf"))
        .groupBy("product_id")
        .agg(count("*").alias("n"), sort_array(collect_list(point)).alias("points"))
        .filter(col("n") >= min_snapshots)
        .select("product_id", "n", fit("points.x", "points.y").alias("line"))
        .select("product_id", "n", "line.*")
    )


def fit_huber_lines(
    x: np.ndarray, y: np.ndarray, lengths: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the level, slope and loss of each series, given concatenated series of ``lengths``.

    Iteratively reweighted least squares can converge slowly, so step size is not a reliable
    stopping criterion. Instead, each iteration's weighted residuals, scaled to within the
    threshold, are a feasible point of the dual problem and give a lower bound on the loss. A series
    has converged when its loss is within tolerance of that bound. Raises ``RuntimeError`` if any
    series fails to converge.
    """
    fits = np.zeros((3, len(lengths)))
    active_idx = np.arange(len(lengths))
    weights = np.ones_like(y)
    for _ in range(_MAX_STEPS):
        if not len(active_idx):
            return fits
        offsets = np.cumsum(lengths) - lengths
        level, slope = _fit_weighted_lines(x, y, weights, offsets, lengths)
        residuals = y - np.repeat(level, lengths) - np.repeat(slope, lengths) * x
        abs_residuals = np.abs(residuals)
        clipped = np.minimum(abs_residuals, threshold)
        loss = np.add.reduceat(clipped * (abs_residuals - clipped / 2), offsets)
        fits[:, active_idx] = level, slope, loss

        duals = weights * residuals
        dual_scale = np.maximum(np.maximum.reduceat(np.abs(duals), offsets), threshold)
        duals *= np.repeat(threshold / dual_scale, lengths)
        lower_bound = np.add.reduceat(duals * (residuals - duals / 2), offsets)

        unconverged = loss - lower_bound > _TOLERANCE * np.maximum(loss, 1.0)
        mask = np.repeat(unconverged, lengths)
        x = x[mask]
        y = y[mask]
        weights = threshold / np.maximum(abs_residuals[mask], threshold)
        active_idx = active_idx[unconverged]
        lengths = lengths[unconverged]
    raise RuntimeError(
        f"{len(active_idx)} Huber lines were unfinished after {_MAX_STEPS} steps"
    )


def _fit_weighted_lines(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    norm_weights = weights / np.repeat(np.add.reduceat(weights, offsets), lengths)

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(norm_weights * values, offsets)

    mean_x = weighted_mean(x)
    mean_y = weighted_mean(y)
    dx = x - np.repeat(mean_x, lengths)
    dy = y - np.repeat(mean_y, lengths)
    var_x = weighted_mean(dx * dx)
    slope = np.divide(
        weighted_mean(dx * dy), var_x, out=np.zeros_like(var_x), where=var_x > 0
    )
    return mean_y - slope * mean_x, slope
