"""Test jobs that produce approximate results against exact reference values."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import collect_sorted_rows, run_sql
from tillbook.operators.customers import category_reach
from tillbook.operators.robust_trend import fit_huber_lines
from tillbook.plans.customers import approx_category_orders_buyers
from tillbook.plans.inventory import robust_days_of_supply_trend

HUBER_THRESHOLD = 90.0


def huber_loss(residuals):
    abs_errors = np.abs(residuals)
    losses = np.where(
        abs_errors <= HUBER_THRESHOLD,
        abs_errors**2 / 2,
        HUBER_THRESHOLD * (abs_errors - HUBER_THRESHOLD / 2),
    )
    return losses.sum(axis=-1)


def find_min_huber_loss(x, y):
    """Find the minimum Huber loss by refining a grid of slopes. Convexity ensures convergence."""
    slopes = np.linspace(-1, 1, 21) * 12 * np.ptp(y)
    for _ in range(12):
        offsets = y - slopes[:, None] * x
        low = offsets.min(axis=1)
        high = offsets.max(axis=1)
        for _ in range(45):
            intercepts = (low + high) / 2
            too_low = (
                np.clip(
                    offsets - intercepts[:, None], -HUBER_THRESHOLD, HUBER_THRESHOLD
                ).sum(axis=1)
                > 0
            )
            low = np.where(too_low, intercepts, low)
            high = np.where(too_low, high, intercepts)
        losses = huber_loss(offsets - intercepts[:, None])
        slopes = slopes[losses.argmin()] + np.linspace(-1, 1, 21) * (
            slopes[1] - slopes[0]
        )
    return losses.min()


def query_to_pandas(sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


@pytest.mark.parametrize("data", ["tiny_data", "awkward_data", "empty_data"])
def test_robust_trend_minimizes_huber_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    snapshots_pdf = query_to_pandas(
        "SELECT * FROM inventory WHERE isfinite(days_of_supply)", data_dir
    )
    series = {
        product_id: rows
        for product_id, rows in snapshots_pdf.groupby("product_id")
        if len(rows) >= 12
    }
    trends = robust_days_of_supply_trend(spark, data_dir).collect()
    assert sorted((trend.product_id, trend.n) for trend in trends) == [
        (product_id, len(rows)) for product_id, rows in series.items()
    ]
    for trend in trends:
        rows = series[trend.product_id]
        x = (rows.year - 2022 + (rows.month - 12) / 12).to_numpy()
        y = rows.days_of_supply.to_numpy()
        assert trend.loss == pytest.approx(
            huber_loss(y - trend.level - trend.slope * x)
        )
        assert trend.loss <= find_min_huber_loss(x, y) * 1.0001 + 0.0001


@settings(deadline=None, max_examples=50, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.floats(0, 1e7), min_size=12, max_size=30), min_size=1, max_size=3
    )
)
def test_huber_fit_minimizes_loss_on_arbitrary_series(series):
    ys = [np.array(values) for values in series]
    xs = [-np.arange(len(y)) / 12 for y in ys]
    sizes = np.array([len(y) for y in ys])
    _, _, losses = fit_huber_lines(
        np.concatenate(xs), np.concatenate(ys), sizes, HUBER_THRESHOLD
    )
    for x, y, loss in zip(xs, ys, losses):
        assert loss <= find_min_huber_loss(x, y) * 1.0001 + 0.0001


def test_huber_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr("tillbook.operators.robust_trend._MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="unfinished"):
        fit_huber_lines(
            np.arange(12.0),
            np.array([0.0] * 11 + [1e6]),
            np.array([12]),
            HUBER_THRESHOLD,
        )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    items_pdf = query_to_pandas(
        "SELECT *, year(order_date) AS year FROM order_items "
        "JOIN shop_orders USING (order_id) JOIN products USING (product_id)",
        data_dir,
    )
    groups = items_pdf[items_pdf.order_status == "delivered"].groupby(
        ["category", "year"]
    )
    estimates = approx_category_orders_buyers(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group = groups.get_group((row.category, row.year))
        assert row.lines == len(group)
        assert row.approx_orders == pytest.approx(
            group.order_id.nunique(), rel=0.05, abs=3
        )
        assert row.approx_buyers == pytest.approx(
            group.customer_id.nunique(), rel=0.05, abs=3
        )


def test_large_distinct_counts_ignore_duplicates_and_row_order(spark):
    order_ids_df = spark.range(60_000, numPartitions=1).toDF("order_id")
    orders_df = order_ids_df.selectExpr(
        "order_id",
        "order_id % 20000 AS customer_id",
        "DATE'2022-01-01' AS order_date",
        "'delivered' AS order_status",
    )
    products_df = spark.createDataFrame(
        [(1, "Outdoor")], "product_id int, category string"
    )
    items_df = order_ids_df.withColumn("product_id", lit(1))
    duplicated_df = items_df.union(items_df.limit(999)).repartition(7)
    baseline_counts, counts_with_duplicates = (
        collect_sorted_rows(
            category_reach(df, orders_df, products_df), "approx_orders", "approx_buyers"
        )
        for df in (items_df, duplicated_df)
    )
    assert (
        baseline_counts
        == counts_with_duplicates
        == [pytest.approx((60_000, 20_000), rel=0.03)]
    )
