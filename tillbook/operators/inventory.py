"""Inventory health from month-end snapshots: discrepancies, slow-moving stock and tied-up capital."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from tillbook.functions.arithmetic import (
    as_double,
    exceeds_with_tolerance,
    coalesce_false,
    percent,
    safe_divide,
    total,
    nan_to_null,
)
from tillbook.functions.retail import is_overstocked, is_phantom_inventory
from tillbook.operators.ledger import daily_revenue_by_month
from tillbook.operators.trends import PROJECTED_YEARS, yearly_trend

HEALTHY_DAYS_OF_SUPPLY = 90
CRITICAL_DAYS_OF_SUPPLY = 365
# Half-width of a 95 percent band, in standard deviations.
_BAND_Z_SCORE = 1.96


def with_product_columns(
    inventory: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given product columns onto snapshots, leaving nulls for unmatched products.

    A product has one snapshot per month, so the join has no hot key.
    """
    return inventory.join(products.select("product_id", *columns), "product_id", "left")


def phantom_inventory(inventory: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count phantom inventory snapshots per key and average their units received, sold and on hand."""
    is_phantom = coalesce_false(is_phantom_inventory())
    return inventory.groupBy(*keys).agg(
        count_if(is_phantom).alias("phantom"),
        count_if(~is_phantom).alias("normal"),
        percent(count_if(is_phantom), count("*")).alias("phantom_pct"),
        avg(when(is_phantom, col("units_received"))).alias("avg_received"),
        avg(when(is_phantom, col("units_sold"))).alias("avg_sold"),
        avg(when(is_phantom, col("stock_on_hand"))).alias("avg_stock"),
    )


def opening_stock_balance(inventory: DataFrame) -> DataFrame:
    """Reconcile each snapshot's implied opening stock with the previous month's closing stock."""
    month_index = col("year").cast("bigint") * 12 + col("month")
    previous_month_window = (
        Window.partitionBy("product_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    opening_stock = col("stock_on_hand") - col("units_received") + col("units_sold")
    return inventory.select(
        "product_id",
        "year",
        "month",
        opening_stock.alias("opening"),
        (opening_stock + col("units_received")).alias("available"),
        F.max("stock_on_hand").over(previous_month_window).alias("previous_closing"),
    ).withColumn("discrepancy", col("opening") - col("previous_closing"))


def segment_risk_matrix(
    inventory: DataFrame, products: DataFrame, start_year: int = 2019
) -> DataFrame:
    """Classify segments by recent sell-through and days of supply relative to the mean across segments.

    Low sell-through with high days of supply is labelled ``risk``, and the reverse ``efficient``.
    Revenue indicates a segment's importance and covers all years, regardless of ``start_year``.
    """
    is_recent = col("year") >= start_year
    segment_metrics = (
        with_product_columns(inventory.dropna(subset="segment"), products, "price")
        .groupBy("segment")
        .agg(
            avg(when(is_recent, nan_to_null("sell_through_rate"))).alias(
                "avg_sell_through"
            ),
            avg(when(is_recent, nan_to_null("days_of_supply"))).alias("avg_dos"),
            as_double(total(col("units_sold") * col("price"))).alias("gross_revenue"),
            bool_or(is_recent).alias("is_current"),
        )
        .filter("is_current")
        .drop("is_current")
    )
    sell_through = col("avg_sell_through")
    supply_days = col("avg_dos")
    mean_sell_through = _global_mean(sell_through)
    mean_supply_days = _global_mean(supply_days)
    quadrant = (
        when(
            exceeds_with_tolerance(mean_sell_through, sell_through)
            & exceeds_with_tolerance(supply_days, mean_supply_days),
            "risk",
        )
        .when(
            exceeds_with_tolerance(sell_through, mean_sell_through)
            & exceeds_with_tolerance(mean_supply_days, supply_days),
            "efficient",
        )
        .otherwise("mixed")
    )
    return segment_metrics.withColumn("quadrant", quadrant)


def days_of_supply_trend(
    inventory: DataFrame,
    keys: Sequence[str] = (),
    projected_years: Sequence[int] = PROJECTED_YEARS,
) -> DataFrame:
    """Return yearly mean days of supply with a linear projection, error band and severity ``level``."""
    yearly_supply = inventory.groupBy(*keys, "year").agg(
        avg(nan_to_null("days_of_supply")).alias("dos")
    )
    projected = when(col("year").isin(*projected_years), col("fitted"))
    error_margin = col("residual_rms") * _BAND_Z_SCORE
    supply_days = coalesce(projected, "actual")
    level = (
        when(exceeds_with_tolerance(supply_days, lit(CRITICAL_DAYS_OF_SUPPLY)), "alert")
        .when(exceeds_with_tolerance(supply_days, lit(HEALTHY_DAYS_OF_SUPPLY)), "watch")
        .when(supply_days.isNotNull(), "healthy")
    )
    return yearly_trend(yearly_supply, keys, "dos", projected_years).select(
        *keys,
        "year",
        "actual",
        projected.alias("projected"),
        (projected - error_margin).alias("band_low"),
        (projected + error_margin).alias("band_high"),
        "r2",
        level.alias("level"),
    )


def seasonal_stockout(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Return mean stockout days and revenue by month of the year, flagging above-average stockouts."""
    monthly_stockouts = inventory.groupBy("month").agg(
        avg("stockout_days").alias("avg_stockout_days")
    )
    return (
        monthly_stockouts.withColumn(
            "threshold", _global_mean(col("avg_stockout_days"))
        )
        .withColumn(
            "is_alert",
            exceeds_with_tolerance(col("avg_stockout_days"), col("threshold")),
        )
        .join(broadcast(daily_revenue_by_month(sales)), "month", "left")
    )


def dead_capital(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Compute month-end inventory value at cost and the portion tied up in overstock."""
    stock_value = col("stock_on_hand") * col("cogs")
    return (
        with_product_columns(inventory, products, "cogs")
        .groupBy("year", "month")
        .agg(
            as_double(total(stock_value, where=is_overstocked())).alias(
                "overstock_capital"
            ),
            as_double(total(stock_value)).alias("total_capital"),
        )
        .withColumn("overstock_pct", percent("overstock_capital", "total_capital"))
    )


def budget_reallocation(
    inventory: DataFrame,
    products: DataFrame,
    source_segments: Sequence[str],
    target_segment: str,
    share: float = 0.5,
) -> DataFrame:
    """Return purchasing budgets before and after moving ``share`` of each source budget to the target.

    A segment's budget is the cost of its units received. Budgets are unchanged if
    ``target_segment`` has no snapshots.
    """
    purchase_cost = as_double(total(col("units_received") * col("cogs")))
    budgets = (
        with_product_columns(inventory.dropna(subset="segment"), products, "cogs")
        .groupBy("segment")
        .agg(purchase_cost.alias("budget"))
    )
    segment = col("segment")
    budget = col("budget")
    global_window = Window.partitionBy()
    outflow = when(segment.isin(*source_segments), budget * share).otherwise(0)
    inflow = when(
        segment == target_segment, F.sum(outflow).over(global_window)
    ).otherwise(0)
    has_target = bool_or(segment == target_segment).over(global_window)
    return budgets.withColumn(
        "new_budget", when(has_target, budget - outflow + inflow).otherwise(budget)
    )


def seasonal_replenishment(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Scale each product's mean monthly units received by each month's seasonal revenue index."""
    daily_revenue = col("avg_daily_revenue")
    seasonal_indices = daily_revenue_by_month(sales).select(
        "month",
        safe_divide(daily_revenue, _global_mean(daily_revenue)).alias("season_index"),
    )
    return (
        inventory.groupBy("product_id")
        .agg(avg("units_received").alias("flat_units"))
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .join(broadcast(seasonal_indices), "month")
        .select("product_id", "month", "season_index", "flat_units")
        .withColumn("planned_units", col("flat_units") * col("season_index"))
    )


def _global_mean(value: Column) -> Column:
    """Return the unweighted mean over a summary with one row per month or segment."""
    return avg(value).over(Window.partitionBy())
