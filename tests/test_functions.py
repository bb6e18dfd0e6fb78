"""Test column expressions against hand-computed values and independent calculations."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tillbook.functions.arithmetic import (
    clamp,
    exceeds_with_tolerance,
    money_mean,
    percent,
    total,
)
from tillbook.functions.dates import calendar_columns
from tillbook.functions.statistics import fit_linear_regression, pearson_p_value


def p_value_by_integration(r, n):
    """Integrate the null density of r, proportional to (1 - r^2)^((n - 4) / 2), using r = sin(angle)."""
    points, weights = np.polynomial.legendre.leggauss(200)

    def integrate_tail(angle):
        half_width = (math.pi / 2 - angle) / 2
        return (
            half_width * weights @ np.cos(angle + half_width * (points + 1)) ** (n - 3)
        )

    return integrate_tail(math.asin(abs(r))) / integrate_tail(0)


def compute_line_fit(spark, points):
    return (
        spark.createDataFrame(points, "x double, y double")
        .agg(fit_linear_regression("x", "y"))
        .first()[0]
    )


def compute_calendar_features(spark, date):
    date_df = spark.range(1).select(lit(dt.date.fromisoformat(date)).alias("date"))
    return date_df.withColumns(calendar_columns("date")).first()


def test_p_values_match_numerical_integration_even_when_tiny(spark):
    cases = [
        (r, n)
        for r in (0.0, 0.199, -0.585, 0.7, 0.72, -0.999)
        for n in (3, 4, 5, 11, 12, 25)
    ]
    p_values_df = spark.createDataFrame(cases, "r double, n int").withColumn(
        "p", pearson_p_value(col("r"), col("n"))
    )
    for r, n, p in p_values_df.collect():
        assert p == pytest.approx(p_value_by_integration(r, n), rel=1e-9, abs=0)


@pytest.mark.parametrize(
    "r, n, p", [(1, 5, 0), (-1, 4, 0), (1, 2, None), (None, 9, None)]
)
def test_p_value_edge_cases(spark, r, n, p):
    p_value = pearson_p_value(lit(r).cast("double"), lit(n))
    assert spark.range(1).select(p_value).first()[0] == p


def test_line_fit_ignores_points_with_nulls(spark):
    fit = compute_line_fit(
        spark, [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (9.0, None), (None, 9.0)]
    )
    assert fit.asDict() == pytest.approx(
        {"n": 3, "slope": 0.5, "intercept": 1.0, "r": 0.5}
    )


def test_fit_is_null_for_constant_x_and_correlation_is_null_for_constant_y(spark):
    assert tuple(compute_line_fit(spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)])) == (
        3,
        None,
        None,
        None,
    )
    assert tuple(compute_line_fit(spark, [(1.0, 5.0), (2.0, 5.0)])) == (
        2,
        0.0,
        5.0,
        None,
    )


def test_money_mean_is_exactly_zero_for_offsetting_amounts(spark):
    amounts = [(Decimal(text),) for text in ("0.1", "0.2", "-0.3")]
    assert (
        spark.createDataFrame(amounts, "a decimal(18,4)")
        .agg(money_mean("a"))
        .first()[0]
        == 0
    )


def test_null_handling(spark):
    null_col = lit(None).cast("double")
    result_df = spark.range(1).agg(
        total(null_col),
        percent(lit(1), lit(0)),
        clamp(null_col, 0.0, 1.0),
        exceeds_with_tolerance(null_col, lit(1.0)),
        exceeds_with_tolerance(lit(0.1 + 0.2), lit(0.3)),
    )
    assert tuple(result_df.first()) == (0, None, None, False, False)


def test_payday_and_cyclical_features(spark):
    features = compute_calendar_features(spark, "2023-02-28")
    assert (features.dow, features.yr, features.d1, features.d15) == (1, 11, 4, 13)
    assert features.payday_dow == pytest.approx(8 / 7)
    assert (features.m_s, features.m_c) == (0.866025404, 0.5)


@pytest.mark.parametrize(
    "date, days",
    [("2022-12-31", 333), ("2023-01-01", -21), ("2024-02-10", 0), ("2025-02-01", None)],
)
def test_lunar_new_year_offset_uses_same_calendar_year(spark, date, days):
    assert compute_calendar_features(spark, date).tet == days
