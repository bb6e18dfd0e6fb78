"""Retail business rules, such as delivered orders, below-cost sales and phantom inventory.

These expressions are shared by batch and streaming jobs and use the source tables' column names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillbook.functions.arithmetic import safe_divide


def is_delivered() -> Column:
    """Check whether an order was delivered, using an exact, case-sensitive status match."""
    return col("order_status") == "delivered"


def gross_amount() -> Column:
    """Return an order line's revenue before discount."""
    return col("unit_price") * col("quantity")


def net_amount() -> Column:
    """Return an order line's revenue after discount."""
    return gross_amount() - col("discount_amount")


def line_cost() -> Column:
    """Return an order line's cost of goods sold, based on its product's ``unit_cost``."""
    return col("unit_cost") * col("quantity")


def list_margin() -> Column:
    """Return a product's margin at list price, as a fraction of that price."""
    return safe_divide(col("price") - col("cogs"), "price")


def is_below_cost() -> Column:
    """Check whether an order line's unit price before discount is strictly below ``unit_cost``."""
    return col("unit_price") < col("unit_cost")


def is_discounted() -> Column:
    """Check whether an order line has a discount, with or without a promotion code."""
    return col("discount_amount") > 0


def is_discounted_below_cost() -> Column:
    """Check whether an order line was discounted when already priced below cost."""
    return is_below_cost() & is_discounted()


def is_overstocked() -> Column:
    """Check whether the warehouse flagged an inventory snapshot as overstock."""
    return col("overstock_flag") == 1


def is_phantom_inventory() -> Column:
    """Check for both overstock and stockouts in a snapshot, a sign of missing physical stock."""
    return is_overstocked() & (col("stockout_days") > 0)


def needs_stock_count(max_stockout_days: int = 15) -> Column:
    """Check whether a snapshot reports stock on hand despite exceeding ``max_stockout_days``."""
    return (col("stock_on_hand") > 0) & (col("stockout_days") > max_stockout_days)
