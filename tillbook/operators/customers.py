"""Customer behaviour: repeat purchases, lifetime value and acquisition cohorts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    year,
)

from tillbook.functions.arithmetic import (
    as_double,
    money_mean,
    coalesce_zero,
    percent,
    safe_divide,
    total,
)
from tillbook.functions.retail import is_delivered, net_amount
from tillbook.operators.joins import Dimension, join_dimensions
from tillbook.operators.reshape import reindex_by_labels, explode_records

COHORTS = ("organic", "promo")
# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def order_gaps(orders: DataFrame) -> DataFrame:
    """Return the days between a customer's consecutive orders as ``year``, ``gap_days`` and ``gaps``.

    Each row represents ``gaps`` intervals of ``gap_days`` days ending in ``year``. Orders are
    pre-aggregated by day, so even a reseller adds at most one row per day to its window partition.
    """
    daily_orders = (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("orders"))
    )
    previous_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    cross_day_gap = {"gap_days": col("wait"), "gaps": 1}
    same_day_gaps = {"gap_days": 0, "gaps": col("orders") - 1}
    return (
        daily_orders.withColumn("wait", datediff("order_date", previous_date))
        .select(
            year("order_date").alias("year"),
            explode_records([cross_day_gap, same_day_gaps]),
        )
        .filter(col("gap_days").isNotNull() & (col("gaps") > 0))
    )


def order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Convert each delivered order with a customer ID into a single-order customer history row.

    The cohort is ``promo`` if any order line has a promotion code, ``organic`` if none does, and
    null if the order has no lines.
    """
    order_totals = items.groupBy("order_id").agg(
        F.sum(net_amount()).alias("lifetime_spend"), _cohort_label().alias("cohort")
    )
    return (
        _filter_delivered_customer_orders(orders)
        .join(order_totals, "order_id", "left")
        .select(
            "customer_id",
            lit(1).cast("bigint").alias("lifetime_orders"),
            "lifetime_spend",
            col("order_date").alias("first_order_date"),
            col("order_id").alias("first_order_id"),
            "cohort",
        )
    )


def merge_histories(histories: DataFrame) -> DataFrame:
    """Merge partial histories into one row per customer, using the earliest order's cohort.

    The output has the same columns as the input, so stored histories can be updated incrementally.
    """
    first_order = _first_order_struct("first_order_date", "first_order_id", "cohort")
    merged = histories.groupBy("customer_id").agg(
        F.sum("lifetime_orders").alias("lifetime_orders"),
        total("lifetime_spend").alias("lifetime_spend"),
        first_order.alias("first"),
    )
    return merged.select("*", "first.*").select(*histories.columns)


def customer_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate delivered orders into each customer's order count, net spend, first order and cohort."""
    return merge_histories(order_values(orders, items))


def first_orders(orders: DataFrame) -> DataFrame:
    """Return each customer's first delivered order, by date (nulls last) and then by order ID."""
    first_order = _first_order_struct("order_date", "order_id").alias("first")
    customer_first_orders = (
        _filter_delivered_customer_orders(orders)
        .groupBy("customer_id")
        .agg(first_order)
    )
    return customer_first_orders.select(
        "customer_id", "first.order_id", "first.order_date"
    )


def acquisition_cohorts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each customer's first delivered order and the ``cohort`` derived from its lines."""
    order_cohorts = items.groupBy("order_id").agg(_cohort_label().alias("cohort"))
    customer_first_orders = first_orders(orders)
    return customer_first_orders.join(order_cohorts, "order_id", "left").select(
        *customer_first_orders.columns, "cohort"
    )


def value_by_cohort(lifetime_values: DataFrame) -> DataFrame:
    """Compute each cohort's size, mean order count and mean spend from :func:`customer_values`."""
    cohorts = lifetime_values.groupBy("cohort").agg(
        count("*").alias("customers"),
        avg("lifetime_orders").alias("avg_lifetime_orders"),
        money_mean("lifetime_spend").alias("avg_lifetime_spend"),
    )
    return reindex_by_labels(cohorts, "cohort", COHORTS).withColumn(
        "customers", coalesce_zero("customers")
    )


def retention_curves(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute retention by ``cohort``, ``first_year`` and ``age`` in years, up to the latest order year.

    Only delivered orders with a date are included. They are pre-aggregated by customer and year, so
    even a reseller adds just one row per year to the window that finds the first order.
    """
    first_order = _first_order_struct(
        "first_order_date", "first_order_id", "cohort"
    ).alias("won")
    customer_years = (
        order_values(orders.filter(isnotnull("order_date")), items)
        .groupBy("customer_id", year("first_order_date").alias("year"))
        .agg(
            count("*").alias("orders"),
            total("lifetime_spend").alias("spend"),
            first_order,
        )
        .withColumn("won", F.min("won").over(Window.partitionBy("customer_id")))
    )
    activity = customer_years.groupBy(
        "won.cohort", year("won.first_order_date").alias("first_year"), "year"
    )
    activity = activity.agg(
        count("*").alias("active"),
        *(F.sum(name).alias(name) for name in ("orders", "spend"))
    )
    cohort_window = Window.partitionBy("cohort", "first_year").orderBy("year")
    # Expand each active year to fill in the following years with no orders.
    end_year = coalesce(
        lead("year").over(cohort_window) - 1, F.max("year").over(Window.partitionBy())
    )
    cumulative_cols = {
        "customers": first("active").over(cohort_window),
        "value": F.sum("spend").over(cohort_window),
    }

    def zero_if_inactive(col_name: str) -> Column:
        return when(col("later") == 0, col(col_name)).otherwise(0)

    return (
        activity.withColumns(cumulative_cols | {"until": end_year})
        .filter(isnotnull("cohort"))
        .select(
            "*", explode(sequence(lit(0), col("until") - col("year"))).alias("later")
        )
        .select(
            "cohort",
            "first_year",
            (col("year") + col("later") - col("first_year")).alias("age"),
            "customers",
            zero_if_inactive("active").alias("active_customers"),
            zero_if_inactive("orders").alias("orders"),
            as_double(zero_if_inactive("spend")).alias("spend"),
            percent(zero_if_inactive("active"), "customers").alias("retention_pct"),
            safe_divide("value", "customers").alias("value_per_customer"),
        )
    )


def customers_acquired_by_promo(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count the customers who used each promotion code on their first delivered order."""
    promo_items = items.filter(isnotnull("promo_id"))
    first_order_items = join_dimensions(
        promo_items, Dimension(first_orders(orders).select("order_id"), "order_id")
    )
    return first_order_items.groupBy("promo_id").agg(
        count_distinct("order_id").alias("customers_won")
    )


def category_reach(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Count delivered lines and approximate distinct orders and buyers per category and year.

    HyperLogLog sketches of a few kilobytes merge map-side; exact counts would shuffle every ID.
    """
    delivered_orders = orders.filter(
        is_delivered() & col("order_date").isNotNull()
    ).select("order_id", "customer_id", year("order_date").alias("year"))
    categories = products.select("product_id", "category").dropna()
    order_lines = join_dimensions(
        items,
        Dimension(delivered_orders, "order_id"),
        Dimension(categories, "product_id"),
    )

    def estimate_distinct_count(id_col: str) -> Column:
        # A sketch's estimate depends on input row order until a union is applied.
        sketch = hll_sketch_agg(id_col, _SKETCH_BITS)
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return order_lines.groupBy("category", "year").agg(
        count("*").alias("lines"),
        estimate_distinct_count("order_id").alias("approx_orders"),
        estimate_distinct_count("customer_id").alias("approx_buyers"),
    )


def _filter_delivered_customer_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(is_delivered() & col("customer_id").isNotNull())


def _cohort_label() -> Column:
    return when(count("promo_id") > 0, "promo").otherwise("organic")


def _first_order_struct(date_col: str, order_id_col: str, *extra_cols: str) -> Column:
    # An aggregate combines map-side, whereas a window would shuffle all of a customer's rows to one task.
    return F.min(
        struct(isnull(date_col).alias("undated"), date_col, order_id_col, *extra_cols)
    )
