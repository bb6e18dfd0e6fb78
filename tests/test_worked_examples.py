"""Unit tests for business rules, using small inputs with hand-calculated results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.datasets import get_date_range
from tests.support import assert_same_rows, collect_sorted_rows, create_source_df
from tillbook.operators import (
    campaigns,
    commerce,
    conversion,
    customers,
    features,
    inventory,
    ledger,
    markdowns,
    profit,
    seasonality,
)
from tillbook.operators.ranking import histogram_quantiles

ORDER_COLUMNS = "order_id customer_id order_date order_status"
ORDER_ITEM_COLUMNS = "order_id product_id quantity unit_price discount_amount"


def create_daily_sales_df(spark, revenue_by_date):
    rows = [(1, date, amount, amount) for date, amount in revenue_by_date.items()]
    return create_source_df(spark, "daily_sales", "store_id date revenue cogs", *rows)


def test_median_gap_pools_customers_and_counts_same_day_orders(spark):
    order_days = [
        (1, 0),
        (1, 10),
        (1, 10),
        (1, 40),
        (2, 0),
        (2, 20),
        (3, 5),
        (None, 0),
        (None, 1),
    ]
    rows = [
        (customer_id, dt.date(2020, 1, 1) + dt.timedelta(day))
        for customer_id, day in order_days
    ]
    gaps_df = customers.order_gaps(
        create_source_df(spark, "shop_orders", "customer_id order_date", *rows)
    )
    assert collect_sorted_rows(
        histogram_quantiles(gaps_df, [], "gap_days", "gaps", {})
    ) == [(4, 15.0)]


def test_orders_per_customer_includes_customers_without_orders(spark):
    customers_df = create_source_df(
        spark, "shop_customers", "customer_id age_group", (1, "18"), (2, "18")
    )
    orders_df = create_source_df(
        spark, "shop_orders", "customer_id", (1,), (1,), (1,), (9,), (None,)
    )
    by_age_df = commerce.orders_per_customer(customers_df, orders_df, "age_group")
    assert collect_sorted_rows(by_age_df) == [("18", 3, 2, 1.5)]


def test_waterfall_counts_delivered_lines_only(spark):
    amounts_df = profit.product_amounts(
        create_source_df(
            spark,
            "order_items",
            ORDER_ITEM_COLUMNS,
            (1, 1, 2, 100, 20),
            (2, 1, 5, 100, 0),
        ),
        create_source_df(
            spark,
            "shop_orders",
            "order_id order_status",
            (1, "delivered"),
            (2, "Delivered"),
        ),
        create_source_df(spark, "products", "product_id cogs", (1, 60)),
    )
    assert collect_sorted_rows(profit.pnl_waterfall(amounts_df)) == [
        (1, "gross", 0, 200, 200),
        (2, "discount", 180, 20, 180),
        (3, "net_revenue", 0, 180, 180),
        (4, "cogs", 60, 120, 60),
        (5, "profit", 0, 60, 60),
    ]


def test_inventory_state_requires_matching_month_and_liquidation_requires_known_cost(
    spark,
):
    lines_df = profit.delivered_lines(
        create_source_df(
            spark,
            "order_items",
            ORDER_ITEM_COLUMNS,
            (1, 1, 1, 5, 1),
            (1, 2, 1, 5, None),
            (2, 1, 1, 5, 1),
        ),
        create_source_df(
            spark,
            "shop_orders",
            ORDER_COLUMNS,
            (1, 1, "2020-03-31", "delivered"),
            (2, 1, "2020-04-01", "delivered"),
        ),
        create_source_df(spark, "products", "product_id cogs", (1, 9)),
    )
    columns = "product_id year month overstock_flag"
    snapshots_df = create_source_df(
        spark, "inventory", columns, (1, 2020, 3, 1), (2, 2020, 3, 1)
    )
    assert collect_sorted_rows(
        profit.promo_by_inventory_state(
            profit.aggregate_by_product_month(lines_df), snapshots_df
        )
    ) == [
        ("healthy", 1, 0, None),
        ("liquidation", 3, 1, 100.0),
        ("overstock", 2, 1, 0.0),
    ]


def test_cohort_is_null_when_first_order_has_no_items(spark):
    order_rows = [(1, 1, None), (2, 1, "2020-01-01"), (3, 1, "2020-01-01")]
    orders_df = create_source_df(
        spark,
        "shop_orders",
        ORDER_COLUMNS,
        *((*order, "delivered") for order in order_rows),
    )
    items_df = create_source_df(
        spark, "order_items", "order_id promo_id", (1, "P"), (3, "P")
    )
    acquisitions_df = customers.acquisition_cohorts(orders_df, items_df)
    assert collect_sorted_rows(acquisitions_df, "order_id", "cohort") == [(2, None)]
    cohorts_df = customers.value_by_cohort(
        customers.customer_values(orders_df, items_df)
    )
    assert collect_sorted_rows(cohorts_df, "cohort", "customers") == [
        ("organic", 0),
        ("promo", 0),
    ]


def test_markdown_sales_are_capped_at_available_stock(spark):
    columns = "product_id year month stock_on_hand units_sold"
    snapshots_df = create_source_df(
        spark, "inventory", columns, (1, 2022, 1, 400, 5), (1, 2022, 2, 600, 15)
    )
    products_df = create_source_df(spark, "products", "product_id cogs", (1, 10))
    position_df = markdowns.stock_position(snapshots_df, [], 2022, products_df)
    outcomes_df = markdowns.markdown_outcomes(position_df, [], markdowns.MARKDOWNS[:2])
    assert_same_rows(
        collect_sorted_rows(
            outcomes_df,
            "scenario",
            "recovered",
            "markdown_loss",
            "holding_cost",
            "net_cash",
        ),
        [("status_quo", 3600, 0, 4428, -828), ("markdown_40", 6000, 4000, 2700, 3300)],
    )


def test_previous_closing_stock_carries_across_year_end_but_not_missing_months(spark):
    columns = "product_id year month stock_on_hand units_received units_sold"
    rows = [(1, 2020, 12, 10, 0, 0), (1, 2021, 1, 12, 5, 2), (1, 2021, 3, 12, 0, 0)]
    balance_df = inventory.opening_stock_balance(
        create_source_df(spark, "inventory", columns, *rows)
    )
    assert [row[3:] for row in collect_sorted_rows(balance_df)] == [
        (10, 10, None, None),
        (9, 14, 10, -1),
        (12, 12, None, None),
    ]


def test_days_of_supply_band_uses_population_stddev_of_residuals(spark):
    rows = [(2020, 100.0), (2021, 300.0), (2022, 200.0), (2022, float("nan"))]
    trend_df = inventory.days_of_supply_trend(
        create_source_df(spark, "inventory", "year days_of_supply", *rows)
    )
    margin = 1.96 * 100 * 0.5**0.5
    assert_same_rows(
        trend_df.where("year = 2025").collect(),
        [(2025, None, 400, 400 - margin, 400 + margin, 0.25, "alert")],
    )


def test_duplicate_returns_count_once_in_purchase_month(spark):
    orders_df = create_source_df(
        spark, "shop_orders", ORDER_COLUMNS, (1, 1, "2020-05-30", "delivered")
    )
    return_row = ("R", 1, "2020-07-02")
    returns_df = create_source_df(
        spark, "order_returns", "return_id order_id return_date", return_row, return_row
    )
    metrics_df = conversion.monthly_sheet(
        [], conversion.monthly_orders(orders_df, returns=returns_df)
    )
    assert collect_sorted_rows(metrics_df, "month", "return_rate") == [(5, 100.0)]


def test_channel_correlation_is_null_with_only_two_months(spark):
    traffic_rows = [(f"2020-0{month}-01", "direct", 10) for month in (1, 2, 3)]
    traffic_rows += [("2020-01-01", "radio", 10), ("2020-02-01", "radio", 30)]
    traffic_df = create_source_df(
        spark, "web_traffic", "date traffic_source sessions", *traffic_rows
    )
    orders_df = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 1)], "month int, orders bigint"
    )
    assert collect_sorted_rows(
        conversion.channel_conversion_correlations(traffic_df, orders_df)
    ) == [
        ("direct", 3, 1.0, 0.0, True, 1),
        ("radio", 2, None, None, False, 2),
    ]


@pytest.mark.parametrize(
    "start, end, running, recurring",
    [("2022-03-18", "2022-04-17", 31, 0), ("2022-11-18", "2022-12-31", 44, 2 * 13)],
)
def test_flags_active_and_recurring_campaign_days(
    spark, start, end, running, recurring
):
    duplicate_promos_df = create_source_df(
        spark, "promotions", "start_date end_date", (start, end), (start, end)
    )
    sales_df = create_daily_sales_df(
        spark, dict.fromkeys(get_date_range("2021-01-01", "2022-12-31"), 1)
    )
    sales_df = campaigns.with_active_campaigns(sales_df, duplicate_promos_df, "date")
    sales_df = campaigns.with_recurring_promo_flag(
        sales_df, duplicate_promos_df, "date"
    )
    counts_df = sales_df.agg(
        count("*"), F.sum("campaigns"), F.sum("in_campaign"), F.sum("is_p")
    )
    assert collect_sorted_rows(counts_df) == [(730, 2 * running, running, recurring)]


def test_open_ended_campaign_expands_only_to_input_dates(spark):
    open_ended_promo_df = create_source_df(
        spark, "promotions", "start_date end_date", ("2022-01-01", "9999-12-31")
    )
    sales_df = create_daily_sales_df(
        spark, dict.fromkeys(["2021-12-31", "2022-01-01", "2500-01-01"], 1)
    )
    assert (
        campaigns.build_campaign_calendar(
            sales_df, open_ended_promo_df, "date"
        ).rows.count()
        == 2
    )
    flagged_df = campaigns.with_active_campaigns(sales_df, open_ended_promo_df, "date")
    assert [
        active_count
        for _, active_count in collect_sorted_rows(flagged_df, "date", "campaigns")
    ] == [0, 1, 1]


def test_growth_baseline_uses_compound_annual_growth_rate(spark):
    sales_df = create_daily_sales_df(
        spark, {"2020-01-01": 100, "2021-01-01": 110, "2022-01-01": 121}
    )
    baseline_df = ledger.growth_baseline(
        sales_df, [], ledger.ForecastConfig(growth_years=2)
    )
    assert_same_rows(
        baseline_df.where("measure = 'cogs' AND year = 2022").collect(),
        [("cogs", 2022, 121, 0.1, 1.1, 121 / 365)],
    )


@pytest.mark.parametrize(
    "method",
    [
        seasonality.DEFAULT_DECOMPOSITION,
        seasonality.ANCHOR_DECOMPOSITION,
        seasonality.REFINED_DECOMPOSITION,
    ],
)
def test_seasonal_factors_are_one_when_sales_are_constant_within_each_year(
    spark, method
):
    dates = get_date_range("2021-01-01", "2022-12-31")
    sales_df = create_daily_sales_df(spark, {date: date.year - 2000 for date in dates})
    factors = (
        seasonality.build_factor_table(sales_df, [], ["revenue"], method)
        .toPandas()
        .factor
    )
    assert len(factors) > 400 and list(factors) == pytest.approx([1] * len(factors))


def test_missing_date_does_not_shift_lag_features(spark):
    sales_df = create_daily_sales_df(spark, {"2022-01-02": 10, "2022-01-04": 30})
    features_df = features.build_lag_features(
        sales_df, ["store_id"], ledger.ForecastConfig(days=3)
    ).where("NOT observed")
    assert [
        lag for _, lag in collect_sorted_rows(features_df, "date", "revenue_lag_364")
    ] == [0.5, 1.0, 1.5]
