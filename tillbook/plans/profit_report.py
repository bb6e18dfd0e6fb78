"""Job that builds the combined profit and inventory report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tillbook.functions.arithmetic import total
from tillbook.operators import customers, inventory, ledger, markdowns, profit
from tillbook.operators.joins import full_outer_join_all
from tillbook.plans.inputs import (
    read_basket_lines,
    read_customer_orders,
    read_delivered_lines,
)
from tillbook.plans.inventory import CLEARANCE_YEAR
from tillbook.sources.sinks import overwrite_table, publish_all
from tillbook.sources.tables import SourceTables
from tillbook.sources.workspace import materialize, resolve_output_folder

_HEADLINE_YEAR = 2025
_HEADLINE_CATEGORY = "Outdoor"


def profit_inventory_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyse profit lost to pricing, discounts and inventory, and return the headline metrics.

    Each analysis is written as a table. ``headlines`` is derived from those tables and written
    last, so its metrics are always consistent with them. A rerun overwrites every table.
    """
    folder = resolve_output_folder(spark, output_dir, "profit_inventory_report")
    diagnostic_tables = publish_all(
        _build_diagnostic_tables(SourceTables(spark, data_dir)), folder
    )
    return overwrite_table(
        _build_headline_metrics(diagnostic_tables), folder, "headlines"
    )


def _build_diagnostic_tables(tables: SourceTables) -> dict[str, DataFrame]:
    snapshots = tables.read("inventory")
    products = tables.read("products", "product_id", "price", "cogs")
    sales = tables.read("daily_sales", "date", "revenue")
    lifetime_values = customers.customer_values(
        read_customer_orders(tables), read_basket_lines(tables)
    )
    category_keys = ["category"]
    categorised_snapshots = snapshots.filter(isnotnull("category"))
    stock_position = markdowns.stock_position(
        categorised_snapshots, category_keys, CLEARANCE_YEAR, products
    )
    # Four tables share this aggregate, so materialize it to run the order line joins only once.
    delivered_lines = read_delivered_lines(tables, "quantity", "discount_amount")
    monthly_product_sales = materialize(
        profit.aggregate_by_product_month(profit.with_line_amounts(delivered_lines))
    )
    return {
        "pnl_waterfall": profit.pnl_waterfall(monthly_product_sales),
        "below_cost_split": profit.below_cost_split(monthly_product_sales),
        "promo_by_inventory_state": profit.promo_by_inventory_state(
            monthly_product_sales, snapshots
        ),
        "promo_leakage": profit.promo_leakage(monthly_product_sales, snapshots),
        "phantom_inventory": inventory.phantom_inventory(snapshots),
        "segment_risk_matrix": inventory.segment_risk_matrix(snapshots, products),
        "seasonal_stockout": inventory.seasonal_stockout(snapshots, sales),
        "days_of_supply_trend": inventory.days_of_supply_trend(snapshots),
        "revenue_trend": ledger.revenue_trend(sales),
        "ltv_by_cohort": customers.value_by_cohort(lifetime_values),
        "markdown_scenarios": markdowns.markdown_outcomes(
            stock_position, category_keys
        ),
        "depletion_curve": markdowns.depletion_curve(stock_position, category_keys),
    }


def _build_headline_metrics(diagnostic_tables: dict[str, DataFrame]) -> DataFrame:
    def select_projected_value(table: str, metric_name: str) -> DataFrame:
        final_year = diagnostic_tables[table].filter(col("year") == _HEADLINE_YEAR)
        return final_year.select(
            col("projected").alias(f"{metric_name}_{_HEADLINE_YEAR}")
        )

    is_baseline = (col("category") == _HEADLINE_CATEGORY) & (
        col("scenario") == "status_quo"
    )
    steps = ("gross", "discount", "cogs", "profit")
    metrics = full_outer_join_all(
        [],
        diagnostic_tables["pnl_waterfall"].agg(
            *(total("height", where=col("step") == step).alias(step) for step in steps)
        ),
        diagnostic_tables["below_cost_split"].select(
            col("below_pct").alias("below_cost_pct")
        ),
        diagnostic_tables["promo_leakage"].select("below_cost_discount"),
        diagnostic_tables["phantom_inventory"].select(
            "phantom_pct", col("avg_stock").alias("phantom_avg_stock")
        ),
        select_projected_value("days_of_supply_trend", "dos"),
        diagnostic_tables["markdown_scenarios"].agg(
            total("capital", where=is_baseline).alias(
                f"{_HEADLINE_CATEGORY.lower()}_capital"
            )
        ),
        select_projected_value("revenue_trend", "revenue"),
    )
    return metrics.unpivot([], metrics.columns, "metric", "value")
