"""Jobs for inventory consistency checks, overstock analysis, markdowns and replenishment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tillbook.functions.retail import needs_stock_count
from tillbook.operators import inventory, markdowns, robust_trend
from tillbook.plans.inputs import read_snapshots
from tillbook.sources.sinks import overwrite_table
from tillbook.sources.tables import SourceTables
from tillbook.sources.workspace import resolve_output_folder

# Inventory year used as the baseline for the markdown scenarios.
CLEARANCE_YEAR = 2022
SLOW_SEGMENTS = ("Everyday", "Activewear")
FAST_SEGMENT = "Balanced"

_CATEGORY_KEYS = ("category",)
_STOCK_FLOW_COLUMNS = ("stock_on_hand", "units_received", "units_sold")


def phantom_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots that report both overstock and stockouts, by year and category."""
    columns = ("year", "overstock_flag", "stockout_days", *_STOCK_FLOW_COLUMNS)
    snapshots = _read_categorised_inventory(SourceTables(spark, data_dir), *columns)
    return inventory.phantom_inventory(snapshots, ["year", "category"])


def opening_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each snapshot's implied opening stock with the previous month's closing stock."""
    return inventory.opening_stock_balance(
        read_snapshots(SourceTables(spark, data_dir), *_STOCK_FLOW_COLUMNS)
    )


def audit_lock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write snapshots that require a stock count before any markdown to ``audit_locks``."""
    columns = ("category", "stock_on_hand", "stockout_days")
    locked_snapshots = read_snapshots(SourceTables(spark, data_dir), *columns).filter(
        needs_stock_count()
    )
    return overwrite_table(
        locked_snapshots,
        resolve_output_folder(spark, output_dir, "audit_lock"),
        "audit_locks",
    )


def segment_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify segments by sell-through and days of supply to show where capital is tied up."""
    tables = SourceTables(spark, data_dir)
    columns = ("segment", "units_sold", "sell_through_rate", "days_of_supply")
    return inventory.segment_risk_matrix(
        read_snapshots(tables, *columns), tables.read("products", "product_id", "price")
    )


def days_of_supply_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project yearly average days of supply to 2025, with an uncertainty band and alert level."""
    snapshots = SourceTables(spark, data_dir).read(
        "inventory", "year", "days_of_supply"
    )
    return inventory.days_of_supply_trend(snapshots)


def robust_days_of_supply_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify products trending towards overstock using an outlier-robust regression."""
    snapshots = read_snapshots(SourceTables(spark, data_dir), "days_of_supply")
    return robust_trend.robust_days_of_supply_trend(snapshots)


def seasonal_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether stockouts coincide with the highest-revenue months."""
    tables = SourceTables(spark, data_dir)
    return inventory.seasonal_stockout(
        tables.read("inventory", "month", "stockout_days"),
        tables.read("daily_sales", "date", "revenue"),
    )


def dead_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of inventory value tied up in overstock at each month end."""
    tables = SourceTables(spark, data_dir)
    return inventory.dead_capital(
        read_snapshots(tables, "stock_on_hand", "overstock_flag"),
        _read_unit_costs(tables),
    )


def markdown_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each category's cash after three years of holding stock or marking it down."""
    tables = SourceTables(spark, data_dir)
    snapshots = _read_categorised_inventory(
        tables, "product_id", "year", "month", "stock_on_hand", "units_sold"
    )
    stock_position = markdowns.stock_position(
        snapshots, _CATEGORY_KEYS, CLEARANCE_YEAR, _read_unit_costs(tables)
    )
    return markdowns.markdown_outcomes(stock_position, _CATEGORY_KEYS)


def depletion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project remaining stock per category over 36 months under each markdown scenario."""
    columns = ("year", "month", "stock_on_hand", "units_sold")
    snapshots = _read_categorised_inventory(SourceTables(spark, data_dir), *columns)
    stock_position = markdowns.stock_position(snapshots, _CATEGORY_KEYS, CLEARANCE_YEAR)
    return markdowns.depletion_curve(stock_position, _CATEGORY_KEYS)


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate half of the slow-moving segments' purchasing budget to the fast-moving segment."""
    tables = SourceTables(spark, data_dir)
    snapshots = tables.read("inventory", "product_id", "segment", "units_received")
    unit_costs = _read_unit_costs(tables)
    return inventory.budget_reallocation(
        snapshots, unit_costs, SLOW_SEGMENTS, FAST_SEGMENT
    )


def seasonal_replenishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a seasonally weighted monthly replenishment plan for each product."""
    tables = SourceTables(spark, data_dir)
    return inventory.seasonal_replenishment(
        tables.read("inventory", "product_id", "units_received"),
        tables.read("daily_sales", "date", "revenue"),
    )


def _read_categorised_inventory(tables: SourceTables, *columns: str) -> DataFrame:
    return tables.read("inventory", "category", *columns).filter(isnotnull("category"))


def _read_unit_costs(tables: SourceTables) -> DataFrame:
    return tables.read("products", "product_id", "cogs")
