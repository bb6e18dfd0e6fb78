"""Linear regression with Huber loss, fitted in a few aggregations.

This is Huber's method of modified residuals (Robust Statistics, 1981, section 7.8): clip the
residuals at the threshold, add their least-squares fit to the model, and repeat. Every iteration
lowers the loss, and convergence is fast with few outliers. If it is slow, later iterations switch
to iteratively reweighted least squares (IRLS), which down-weights outliers at the cost of a second
pass but takes much larger steps. MLlib's solver needs a cached copy of all rows as vectors and ten
times as many passes.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

# The fit has converged once a step changes predictions by less than this fraction of the threshold.
_TOLERANCE = 1e-3
_CHEAP_STEPS = 8
_MAX_STEPS = 200
# Pseudoinverse cutoff: input directions with a relative variance below this get zero weight.
_PINV_RCOND = 1e-9


def fit_huber_regression(
    df: DataFrame, inputs: Sequence[Column], target: Column, threshold: float
) -> list[float]:
    """Return the intercept and weights of ``inputs`` that minimize the Huber loss.

    Returns all zeros if ``df`` is empty. Raises ``RuntimeError`` if the fit does not converge.
    """
    names = [f"x{i}" for i in range(len(inputs) + 1)]
    design_df = df.select(lit(1.0), *inputs, target).toDF(*names, "y")
    gram_inverse = _inverse_gram(design_df.withColumn("trust", lit(1.0)), names)

    prediction_sql = " + ".join(
        f"{name} * weights[{i}]" for i, name in enumerate(names)
    )
    huber_weight = threshold / greatest(F.abs("miss"), lit(threshold))
    weights = np.zeros(len(names))
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    for iteration in range(_MAX_STEPS):
        # Use a scalar subquery: literals are inlined by codegen, forcing a recompile per iteration.
        weights_subquery = single_row_df.select(lit(weights.tolist())).scalar()
        residuals_df = design_df.withColumn("weights", weights_subquery).withColumn(
            "miss", expr(f"y - ({prediction_sql})")
        )
        residuals_df = residuals_df.withColumn("trust", huber_weight)
        if iteration >= _CHEAP_STEPS:
            gram_inverse = _inverse_gram(residuals_df, names)
        neg_gradient = _compute_means(
            residuals_df, (f"trust * miss * {name}" for name in names)
        )
        step = gram_inverse @ neg_gradient
        weights += step
        if step @ neg_gradient < (_TOLERANCE * threshold) ** 2:
            return weights.tolist()
    raise RuntimeError(
        f"The Huber regression was still improving after {_MAX_STEPS} steps"
    )


def _inverse_gram(design_df: DataFrame, names: Sequence[str]) -> np.ndarray:
    gram, (first, second) = np.zeros((len(names),) * 2), np.triu_indices(len(names))
    products = (f"trust * {names[i]} * {names[j]}" for i, j in zip(first, second))
    gram[first, second] = gram[second, first] = _compute_means(design_df, products)
    return np.linalg.pinv(gram, _PINV_RCOND)


def _compute_means(df: DataFrame, expressions: Iterable[str]) -> np.ndarray:
    sums_sql = ", ".join(
        f"coalesce(sum({expression}), 0)" for expression in expressions
    )
    sums, count = df.selectExpr(f"array({sums_sql})", "count(*)").first()
    return np.array(sums) / max(count, 1)
