"""Standard business metrics for products, orders, returns and payments.

Each operator returns metrics for all groups and leaves ranking to the caller. Null grouping keys
are dropped, rows are not deduplicated, and strings are matched exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tillbook.functions.arithmetic import (
    as_double,
    money_mean,
    percent,
    safe_divide,
    total,
    nan_to_null,
)
from tillbook.functions.retail import gross_amount, list_margin
from tillbook.operators.joins import Dimension, join_dimensions

STANDARD_SIZES = ("S", "M", "L", "XL")


def margin_by_segment(products: DataFrame) -> DataFrame:
    """Return the count of products with a list margin and the unweighted mean margin per segment."""
    margin = list_margin()
    return _group_by_non_null(products, "segment").agg(
        count(margin).alias("products"), avg(margin).alias("avg_gross_margin")
    )


def return_reasons(returns: DataFrame, products: DataFrame, category: str) -> DataFrame:
    """Count return records by reason for products in the given category."""
    category_products = products.filter(col("category") == category).select(
        "product_id"
    )
    category_returns = join_dimensions(
        returns, Dimension(category_products, "product_id")
    )
    return _group_by_non_null(category_returns, "return_reason").agg(
        count("*").alias("reason_count")
    )


def bounce_by_source(traffic: DataFrame) -> DataFrame:
    """Return the mean bounce rate per traffic source, not weighted by sessions."""
    return _group_by_non_null(traffic, "traffic_source").agg(
        avg(nan_to_null("bounce_rate")).alias("avg_bounce_rate")
    )


def promo_line_share(items: DataFrame) -> DataFrame:
    """Return one row with the order line count and the count and percentage with a promotion code."""
    counts = items.agg(
        count("*").alias("total_rows"), count("promo_id").alias("promoted_rows")
    )
    return counts.withColumn("pct", percent("promoted_rows", "total_rows"))


def orders_per_customer(customers: DataFrame, orders: DataFrame, by: str) -> DataFrame:
    """Return the mean orders per customer in each group, including customers with no orders."""
    order_counts = _group_by_non_null(orders, "customer_id").agg(
        count("*").alias("orders")
    )
    group_totals = _group_by_non_null(
        customers.join(order_counts, "customer_id", "left"), by
    ).agg(total("orders").alias("total_orders"), count("*").alias("total_customers"))
    return group_totals.withColumn(
        "avg_orders", safe_divide("total_orders", "total_customers")
    )


def revenue_by_region(
    items: DataFrame, orders: DataFrame, zip_regions: DataFrame
) -> DataFrame:
    """Sum revenue before discounts by delivery region, regardless of order status."""
    order_revenue = _group_by_non_null(items, "order_id").agg(
        F.sum(gross_amount()).alias("revenue")
    )
    zip_revenue = _group_by_non_null(order_revenue.join(orders, "order_id"), "zip").agg(
        F.sum("revenue").alias("revenue")
    )
    return _group_by_non_null(zip_revenue.join(zip_regions, "zip"), "region").agg(
        as_double(total("revenue")).alias("total_revenue")
    )


def cancelled_payment_methods(orders: DataFrame) -> DataFrame:
    """Count cancelled orders by payment method."""
    cancelled_orders = orders.filter(col("order_status") == "cancelled")
    return _group_by_non_null(cancelled_orders, "payment_method").agg(
        count("*").alias("cancelled_count")
    )


def return_rate_by_size(
    items: DataFrame,
    returns: DataFrame,
    products: DataFrame,
    sizes: Sequence[str] = STANDARD_SIZES,
) -> DataFrame:
    """Compute return records per order line for each ordered size, or null if it has no returns."""
    line_counts = _group_by_non_null(items, "product_id").agg(
        count("*").alias("ordered")
    )
    return_counts = _group_by_non_null(returns, "product_id").agg(
        count("*").alias("returned")
    )
    return (
        products.filter(col("size").isin(*sizes))
        .join(line_counts, "product_id", "left")
        .join(return_counts, "product_id", "left")
        .groupBy("size")
        .agg(
            F.sum("ordered").alias("ordered_rows"),
            F.sum("returned").alias("returned_rows"),
        )
        .filter(col("ordered_rows").isNotNull())
        .withColumn("return_rate", safe_divide("returned_rows", "ordered_rows"))
    )


def payment_by_installments(payments: DataFrame) -> DataFrame:
    """Return the mean payment value for each instalment plan."""
    return _group_by_non_null(payments, "installments").agg(
        money_mean("payment_value").alias("avg_payment_value")
    )


def _group_by_non_null(df: DataFrame, key: str) -> GroupedData:
    return df.filter(col(key).isNotNull()).groupBy(key)
