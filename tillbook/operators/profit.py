"""Profit leakage from discounts and below-cost pricing, and the inventory states behind it.

:func:`delivered_lines` builds the table that the other operators take as ``lines``.
:func:`aggregate_lines` builds a much smaller aggregate that is sufficient for most of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillbook.functions.arithmetic import (
    as_double,
    coalesce_false,
    coalesce_zero,
    percent,
    total,
)
from tillbook.functions.dates import year_and_month
from tillbook.functions.retail import (
    gross_amount,
    is_below_cost,
    is_delivered,
    is_discounted,
    is_overstocked,
    is_phantom_inventory,
    is_discounted_below_cost,
    line_cost,
    list_margin,
    net_amount,
)
from tillbook.operators.joins import Dimension, join_dimensions
from tillbook.operators.reshape import reindex_by_labels, explode_records

STOCK_STATES = ("healthy", "overstock", "liquidation")
_SNAPSHOT_KEY = ["product_id", "year", "month"]


def unit_cost_dimension(products: DataFrame, *extra_cols: Column) -> Dimension:
    """Build a dimension of ``unit_cost`` and ``extra_cols``; unknown products get nulls."""
    costs = products.select("product_id", col("cogs").alias("unit_cost"), *extra_cols)
    return Dimension(costs, "product_id", "left")


def delivered_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the line items of delivered orders, joined with order columns and ``unit_cost``.

    Lines with unknown products are kept with a null cost, because their revenue still counts. If
    ``products`` has list prices, the product's ``list_margin`` is added as well.
    """
    margin_cols = (
        [list_margin().alias("list_margin")] if "price" in products.columns else []
    )
    return join_dimensions(
        items, _delivered(orders), unit_cost_dimension(products, *margin_cols)
    )


def product_amounts(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate ``gross``, ``discount_amount`` and ``cost`` of delivered lines per product.

    Cost is linear in quantity, so lines are aggregated before the join to ``products``.
    """
    product_sales = (
        join_dimensions(items, _delivered(orders))
        .groupBy("product_id")
        .agg(
            F.sum(gross_amount()).alias("gross"),
            F.sum("discount_amount").alias("discount_amount"),
            F.sum("quantity").alias("quantity"),
        )
    )
    with_unit_cost = product_sales.join(
        products.withColumnRenamed("cogs", "unit_cost"), "product_id", "left"
    )
    return with_unit_cost.withColumn("cost", line_cost())


def with_line_amounts(lines: DataFrame) -> DataFrame:
    """Add each line's ``gross`` and ``net`` revenue and its ``cost``."""
    return lines.withColumns(
        {"gross": gross_amount(), "net": net_amount(), "cost": line_cost()}
    )


def pnl_waterfall(amounts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build five waterfall bars per key: gross revenue, discount, net revenue, COGS and profit.

    ``amounts`` has ``gross``, ``discount_amount`` and ``cost`` at any grain. Subtotal bars start
    at 0, and deduction bars start at the running total after the deduction.
    """
    totals = amounts.groupBy(*keys).agg(
        total("gross").alias("gross"),
        total("discount_amount").alias("discount"),
        total("cost").alias("cogs"),
    )
    gross = col("gross")
    discount = col("discount")
    cogs = col("cogs")
    zero, net = lit(0), gross - discount
    profit = net - cogs
    bars = [
        ("gross", zero, gross, gross),
        ("discount", net, discount, net),
        ("net_revenue", zero, net, net),
        ("cogs", profit, cogs, profit),
        ("profit", zero, profit, profit),
    ]
    return totals.select(
        *keys,
        explode_records(
            {
                "step_no": step_no,
                "step": step,
                "bottom": as_double(bottom),
                "height": as_double(height),
                "running_total": as_double(running_total),
            }
            for step_no, (step, bottom, height, running_total) in enumerate(
                bars, start=1
            )
        ),
    )


def aggregate_lines(lines: DataFrame, keys: Sequence[Column | str] = ()) -> DataFrame:
    """Count ``lines`` per key and ``below_cost`` flag, which is null if price or cost is unknown.

    Also sums ``discount_amount``, ``gross`` and ``cost`` and counts ``discounted`` lines, where the
    input has the required columns.
    """
    amount_cols = [
        name for name in ("discount_amount", "gross", "cost") if name in lines.columns
    ]
    agg_exprs = [
        count("*").alias("lines"),
        *(F.sum(name).alias(name) for name in amount_cols),
    ]
    if "discount_amount" in amount_cols:
        agg_exprs.append(count_if(is_discounted()).alias("discounted"))
    return lines.groupBy(*keys, is_below_cost().alias("below_cost")).agg(*agg_exprs)


def aggregate_by_product_month(lines: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_lines` per product and month, the grain of the inventory table."""
    return aggregate_lines(lines, _product_month_keys())


def below_cost_split(line_totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count lines priced below and at or above cost per key. Unknowns count only in ``total``."""
    counts = line_totals.groupBy(*keys).agg(
        total("lines", where=col("below_cost")).alias("below"),
        total("lines", where=~col("below_cost")).alias("at_or_above"),
        total("lines").alias("total"),
    )
    return counts.withColumn(
        "below_pct", percent("below", col("below") + col("at_or_above"))
    )


def promo_by_inventory_state(
    monthly_sales: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute the share of discounted lines by the product's inventory state in the order month.

    ``monthly_sales`` is the output of :func:`aggregate_by_product_month`. Overstock sold below cost
    is classified as ``liquidation``. Lines are excluded if that month has no snapshot or its
    overstock flag is null.
    """
    state = (
        when(col("overstock_flag") == 0, "healthy")
        .when(is_overstocked() & col("below_cost"), "liquidation")
        .when(is_overstocked(), "overstock")
    )
    state_counts = (
        monthly_sales.join(inventory, _SNAPSHOT_KEY)
        .groupBy(state.alias("state"))
        .agg(F.sum("lines").alias("lines"), F.sum("discounted").alias("discounted"))
    )
    return reindex_by_labels(state_counts, "state", STOCK_STATES).select(
        "state",
        "position",
        coalesce_zero("lines").alias("lines"),
        percent("discounted", "lines").alias("promo_usage_pct"),
    )


def promo_leakage(monthly_sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sum the discount on all lines, on below-cost lines and on below-cost overstock.

    ``monthly_sales`` is the output of :func:`aggregate_by_product_month`.
    """

    def sum_discount(condition: Column | None = None) -> Column:
        return as_double(total("discount_amount", condition))

    totals = monthly_sales.join(
        inventory.filter(is_overstocked()), _SNAPSHOT_KEY, "left"
    ).agg(
        sum_discount().alias("total_discount"),
        sum_discount(col("below_cost")).alias("below_cost_discount"),
        sum_discount(col("below_cost") & is_overstocked()).alias(
            "liquidation_discount"
        ),
    )
    return totals.withColumns(
        {
            "below_cost_pct": percent("below_cost_discount", "total_discount"),
            "liquidation_pct": percent("liquidation_discount", "total_discount"),
        }
    )


def apply_no_stacking(lines: DataFrame) -> DataFrame:
    """Disallow discounts on lines priced below cost and report the amount ``saved``."""
    promo_allowed = ~coalesce_false(is_below_cost())
    return lines.withColumns(
        {
            "promo_allowed": promo_allowed,
            "allowed_discount": when(promo_allowed, col("discount_amount")).otherwise(
                0
            ),
            "saved": when(promo_allowed, 0).otherwise(coalesce_zero("discount_amount")),
        }
    )


def product_loss_chain(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sum each product's below-cost and stacked-discount losses in phantom inventory months."""
    monthly_losses = lines.groupBy(*_product_month_keys()).agg(
        count("*").alias("lines"),
        count_if(is_below_cost()).alias("below_cost_lines"),
        count_if(is_discounted_below_cost()).alias("stacked_lines"),
        total(line_cost() - gross_amount(), where=is_below_cost()).alias("price_loss"),
        total("discount_amount", where=is_discounted_below_cost()).alias(
            "stacked_discount"
        ),
    )
    return (
        inventory.filter(is_phantom_inventory())
        .join(monthly_losses, _SNAPSHOT_KEY, "left")
        .groupBy("product_id")
        .agg(
            count("*").alias("phantom_months"),
            *(
                total(name).alias(name)
                for name in ("lines", "below_cost_lines", "stacked_lines")
            ),
            *(
                as_double(total(name)).alias(name)
                for name in ("price_loss", "stacked_discount")
            ),
        )
    )


def campaign_leakage(
    lines: DataFrame, promotions: DataFrame, acquisitions: DataFrame
) -> DataFrame:
    """Return line counts, total discount and below-cost discount per campaign.

    ``acquisitions`` holds ``customers_won`` per promo code. Codes that match no campaign are ignored.
    """
    daily_usage = (
        lines.filter(col("promo_id").isNotNull())
        .groupBy("promo_id", "order_date")
        .agg(
            count("*").alias("lines"),
            F.sum("discount_amount").alias("discount"),
            total("discount_amount", where=is_below_cost()).alias("below_cost"),
        )
    )
    in_period = col("order_date").between(col("start_date"), col("end_date"))
    campaign_usage = (
        promotions.join(daily_usage, "promo_id", "left")
        .groupBy("promo_id")
        .agg(
            total("lines").alias("lines"),
            total("lines", where=in_period).alias("lines_in_period"),
            as_double(total("discount")).alias("discount"),
            as_double(total("below_cost")).alias("below_cost_discount"),
        )
    )
    return campaign_usage.join(acquisitions, "promo_id", "left").fillna(
        {"customers_won": 0}
    )


def _delivered(orders: DataFrame) -> Dimension:
    return Dimension(orders.filter(is_delivered()).drop("order_status"), "order_id")


def _product_month_keys() -> list[Column | str]:
    """Return the keys to aggregate by before joining snapshots, avoiding skew from best sellers."""
    return ["product_id", *year_and_month("order_date")]
