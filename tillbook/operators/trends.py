"""Per-group linear regression and correlation tests."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_union,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_keys,
    sqrt,
    struct,
    try_element_at,
    when,
)

from tillbook.functions.arithmetic import as_double, coalesce_false, coalesce_zero
from tillbook.functions.statistics import (
    predict_linear,
    fit_linear_regression,
    pearson_p_value,
)

PROJECTED_YEARS = (2023, 2024, 2025)


def correlation_test(
    df: DataFrame, keys: Sequence[str], x: str, y: str, alpha: float = 0.05
) -> DataFrame:
    """Run a Pearson test and least-squares fit of ``y`` on ``x`` per key, using non-null pairs.

    Returns ``n``, ``r``, ``p_value``, ``slope``, ``intercept`` and whether the correlation is
    ``significant`` at level ``alpha``. Keys with too few points are kept, with null statistics.
    """
    fitted = (
        df.groupBy(*keys)
        .agg(fit_linear_regression(x, y).alias("fit"))
        .select(*keys, "fit.*")
    )
    p_value = pearson_p_value(col("r"), col("n")).alias("p_value")
    results = fitted.select(*keys, "n", "r", p_value, "slope", "intercept")
    return results.withColumn("significant", coalesce_false(col("p_value") < alpha))


def yearly_trend(
    yearly: DataFrame,
    keys: Sequence[str],
    value_col: str,
    projected_years: Iterable[int],
    start_year: int | None = None,
) -> DataFrame:
    """Fit and extrapolate each key's linear trend of ``value_col`` by ``year`` from ``start_year``.

    Returns a row for each of the key's years and each of ``projected_years``, with the ``actual``
    and ``fitted`` values and the fit's ``slope``, ``r2`` and ``residual_rms``. Actuals are collected
    into a small map in the same aggregation as the fit, so the input is scanned only once.
    """
    year, actual = col("year"), as_double(value_col)
    target = actual if start_year is None else when(year >= start_year, actual)
    series = yearly.groupBy(*keys).agg(
        fit_linear_regression(year, target).alias("fit"),
        map_from_entries(collect_list(struct(year, actual))).alias("actuals"),
        collect_list(struct(year, target.alias("y"))).alias("points"),
    )
    fit = col("fit")
    squared_error = aggregate(
        "points",
        lit(0.0),
        lambda acc, p: acc
        + coalesce_zero((p["y"] - predict_linear(fit, p["year"])) ** 2),
    )
    residual_rms = when(fit["slope"].isNotNull(), sqrt(squared_error / fit["n"]))
    all_years = array_union(
        map_keys("actuals"), lit(list(projected_years)).cast("array<int>")
    )
    return series.withColumn("year", explode(all_years)).select(
        *keys,
        "year",
        try_element_at("actuals", year).alias("actual"),
        predict_linear(fit, year).alias("fitted"),
        "fit.slope",
        (fit["r"] ** 2).alias("r2"),
        residual_rms.alias("residual_rms"),
    )
