"""Jobs for customer lifetime value, retention and order frequency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.arithmetic import as_double
from tillbook.operators import customers
from tillbook.operators.ranking import histogram_quantiles
from tillbook.plans.inputs import read_basket_lines, read_customer_orders
from tillbook.sources.tables import SourceTables

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def acquisition_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as promo-acquired or organic based on their first order."""
    tables = SourceTables(spark, data_dir)
    order_promos = tables.read("order_items", "order_id", "promo_id")
    return customers.acquisition_cohorts(read_customer_orders(tables), order_promos)


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime delivered order count and spend after discounts."""
    lifetime_values = _read_customer_values(SourceTables(spark, data_dir))
    return lifetime_values.select(
        "customer_id", "lifetime_orders", as_double("lifetime_spend")
    )


def ltv_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lifetime orders and spend between promo-acquired and organic customers."""
    return customers.value_by_cohort(
        _read_customer_values(SourceTables(spark, data_dir))
    )


def cohort_retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and value over time for each year's organic and promo-acquired cohorts."""
    tables = SourceTables(spark, data_dir)
    return customers.retention_curves(
        read_customer_orders(tables), read_basket_lines(tables)
    )


def approx_order_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly quartiles of the days between a customer's orders, without a global sort.

    Gaps are whole days, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    orders = SourceTables(spark, data_dir).read(
        "shop_orders", "customer_id", "order_date"
    )
    gaps = customers.order_gaps(orders)
    quartiles = histogram_quantiles(gaps, ["year"], "gap_days", "gaps", _QUARTILES)
    return quartiles.select("year", col("n").alias("gaps"), *_QUARTILES)


def approx_category_orders_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of delivered orders and buyers per category and year."""
    tables = SourceTables(spark, data_dir)
    return customers.category_reach(
        tables.read("order_items", "order_id", "product_id"),
        read_customer_orders(tables),
        tables.read("products", "product_id", "category"),
    )


def _read_customer_values(tables: SourceTables) -> DataFrame:
    return customers.customer_values(
        read_customer_orders(tables), read_basket_lines(tables)
    )
