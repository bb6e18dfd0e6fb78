"""Jobs for profitability and discount leakage on delivered orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, year

from tillbook.functions.arithmetic import as_double
from tillbook.operators import ledger, profit
from tillbook.operators.customers import customers_acquired_by_promo
from tillbook.plans.inputs import (
    STORE_KEYS,
    read_customer_orders,
    read_delivered_lines,
    read_snapshots,
)
from tillbook.sources.sinks import overwrite_table
from tillbook.sources.tables import SourceTables
from tillbook.sources.workspace import resolve_output_folder


def delivered_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every delivered order line with its date, revenue, cost and list margin.

    The ``delivered_lines`` table is partitioned by ``order_year``, which is null for undated lines.
    """
    tables = SourceTables(spark, data_dir)
    products = tables.read("products", "product_id", "price", "cogs")
    items = tables.read("order_items")
    orders = read_customer_orders(tables)
    lines = profit.delivered_lines(items, orders, products)
    line_amounts = profit.with_line_amounts(lines).select(
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "quantity",
        "promo_id",
        *map(as_double, ("unit_cost", "gross", "net", "cost", "list_margin")),
        year("order_date").alias("order_year"),
    )
    folder = resolve_output_folder(spark, output_dir, "delivered_lines")
    # Rebalance to avoid small files; otherwise every task writes a file to every year partition.
    line_amounts = line_amounts.hint("rebalance", "order_year")
    return overwrite_table(
        line_amounts, folder, "delivered_lines", ["order_year"]
    ).drop("order_year")


def pnl_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the P&L waterfall from gross revenue to profit across all delivered orders."""
    return profit.pnl_waterfall(_read_product_amounts(SourceTables(spark, data_dir)))


def pnl_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the P&L waterfall for each product category.

    Lines with an unknown category are grouped under null, so categories sum to the overall total.
    """
    return profit.pnl_waterfall(
        _read_product_amounts(SourceTables(spark, data_dir), "category"), ["category"]
    )


def below_cost_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered lines priced below cost before discounts, across all products."""
    return profit.below_cost_split(
        profit.aggregate_lines(read_delivered_lines(SourceTables(spark, data_dir)))
    )


def below_cost_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered lines priced below cost before discounts, per product."""
    lines = read_delivered_lines(SourceTables(spark, data_dir)).filter(
        isnotnull("product_id")
    )
    return profit.below_cost_split(
        profit.aggregate_lines(lines, ["product_id"]), ["product_id"]
    )


def promo_by_inventory_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discount usage across healthy stock, overstock and overstock sold below cost."""
    tables = SourceTables(spark, data_dir)
    monthly_product_sales = profit.aggregate_by_product_month(
        read_delivered_lines(tables, "discount_amount")
    )
    return profit.promo_by_inventory_state(
        monthly_product_sales, read_snapshots(tables, "overstock_flag")
    )


def promo_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum discounts on lines already priced below cost, and on the overstocked subset."""
    tables = SourceTables(spark, data_dir)
    discounted_lines = read_delivered_lines(tables, "discount_amount").filter(
        col("discount_amount") != 0
    )
    snapshots = read_snapshots(tables, "overstock_flag")
    return profit.promo_leakage(
        profit.aggregate_by_product_month(discounted_lines), snapshots
    )


def no_stacking_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute savings per delivered line if discounts were disallowed on below-cost prices."""
    lines = read_delivered_lines(
        SourceTables(spark, data_dir), "promo_id", "discount_amount"
    )
    return profit.apply_no_stacking(lines).select(
        "order_id",
        "product_id",
        "promo_id",
        as_double("discount_amount"),
        "promo_allowed",
        as_double("allowed_discount"),
        as_double("saved"),
    )


def product_loss_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report phantom inventory, underpricing, stacked discounts and their cost per product."""
    tables = SourceTables(spark, data_dir)
    return profit.product_loss_chain(
        read_delivered_lines(tables, "quantity", "discount_amount"),
        read_snapshots(tables, "overstock_flag", "stockout_days"),
    )


def campaign_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total discount, discount on below-cost lines and customers acquired per campaign."""
    tables = SourceTables(spark, data_dir)
    order_promos = tables.read("order_items", "order_id", "promo_id")
    return profit.campaign_leakage(
        read_delivered_lines(tables, "promo_id", "discount_amount"),
        tables.read("promotions", "promo_id", "start_date", "end_date"),
        customers_acquired_by_promo(read_customer_orders(tables), order_promos),
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project yearly revenue per store to 2025 using the trend since the 2016 structural break."""
    sales = SourceTables(spark, data_dir).read(
        "daily_sales", *STORE_KEYS, "date", "revenue"
    )
    return ledger.revenue_trend(sales, STORE_KEYS)


def _read_product_amounts(tables: SourceTables, *product_columns: str) -> DataFrame:
    line_columns = (
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_amount",
    )
    return profit.product_amounts(
        tables.read("order_items", *line_columns),
        tables.read("shop_orders", "order_id", "order_status"),
        tables.read("products", "product_id", "cogs", *product_columns),
    )
