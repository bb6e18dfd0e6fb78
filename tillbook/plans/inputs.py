"""Input readers shared by multiple jobs."""

from pyspark.sql import DataFrame

from tillbook.operators.profit import delivered_lines
from tillbook.sources.tables import SourceTables

# Key columns that identify a time series in per-store jobs.
STORE_KEYS = ("store_id",)


def read_delivered_lines(tables: SourceTables, *item_columns: str) -> DataFrame:
    """Read delivered order lines with order date, unit price, unit cost and ``item_columns``."""
    return delivered_lines(
        tables.read(
            "order_items", "order_id", "product_id", "unit_price", *item_columns
        ),
        tables.read("shop_orders", "order_id", "order_date", "order_status"),
        tables.read("products", "product_id", "cogs"),
    )


def read_customer_orders(tables: SourceTables) -> DataFrame:
    """Read orders with their customer ID, date and status."""
    return tables.read(
        "shop_orders", "order_id", "customer_id", "order_date", "order_status"
    )


def read_basket_lines(tables: SourceTables) -> DataFrame:
    """Read order lines with their quantity, unit price, discount and promotion code."""
    columns = ("order_id", "quantity", "unit_price", "discount_amount", "promo_id")
    return tables.read("order_items", *columns)


def read_snapshots(tables: SourceTables, *columns: str) -> DataFrame:
    """Read inventory snapshots with their key columns and the requested ``columns``."""
    return tables.read("inventory", "product_id", "year", "month", *columns)


def read_sessions(tables: SourceTables, *keys: str) -> DataFrame:
    """Read web session counts with their date, traffic source and ``keys``."""
    return tables.read("web_traffic", *keys, "date", "traffic_source", "sessions")


def read_campaign_dates(tables: SourceTables) -> DataFrame:
    """Read the start and end date of each campaign."""
    return tables.read("promotions", "start_date", "end_date")
