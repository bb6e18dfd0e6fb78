"""Streaming job entry points. Each ingests one table's new files and returns the current result.

The checkpoint is stored in ``output_dir``, so rerunning a job with the same folder resumes where it
stopped. ``sql/`` defines the expected contents of each table once all data has been processed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import projections
from tillbook.sources.filesystem import join_path
from tillbook.sources.sinks import create_table_if_not_exists
from tillbook.sources.tables import SourceTables
from tillbook.sources.workspace import resolve_output_folder
from tillbook.streaming import monitors
from tillbook.streaming.forecast_drift import ForecastDriftTable
from tillbook.streaming.return_rates import ReturnRateTables
from tillbook.streaming.runner import append_stream, process_batches, upsert_stream
from tillbook.streaming.store_days import DailyStoreSalesTable


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each store's daily revenue and cost in ``store_days`` as order lines arrive."""
    tables = SourceTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_daily_sales")
    sales_table = DailyStoreSalesTable(
        tables.read("shop_orders", "order_id", "store_id", "order_date"),
        tables.read("products", "product_id", "cogs"),
        join_path(folder, "store_days"),
    )
    items_df = tables.stream(
        "order_items", "order_id", "product_id", "quantity", "unit_price"
    )
    process_batches(items_df, sales_table.add, folder, "store_days")
    return sales_table.read()


def stream_no_stacking_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming order lines that are discounted below cost to ``stacking_alerts``."""
    tables = SourceTables(spark, data_dir)
    columns = ("order_id", "product_id", "promo_id", "unit_price", "discount_amount")
    products_df = tables.read("products", "product_id", "cogs")
    build_alerts = partial(monitors.detect_discounts_below_cost, products=products_df)
    folder = resolve_output_folder(spark, output_dir, "stream_no_stacking_alerts")
    return append_stream(
        tables.stream("order_items", *columns), build_alerts, folder, "stacking_alerts"
    )


def stream_audit_locks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each product's markdown lock status into ``product_locks`` as snapshots arrive."""
    columns = ("product_id", "year", "month", "stock_on_hand", "stockout_days")
    locks_df = monitors.get_product_lock_status(
        SourceTables(spark, data_dir).stream("inventory", *columns)
    )
    folder = resolve_output_folder(spark, output_dir, "stream_audit_locks")
    return upsert_stream(locks_df, ["product_id"], folder, "product_locks")


def stream_organic_share_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert organic traffic shares into ``organic_shares``, flagging months under 30 percent."""
    columns = ("store_id", "date", "traffic_source", "sessions")
    shares_df = monitors.flag_low_organic_share(
        SourceTables(spark, data_dir).stream("web_traffic", *columns)
    )
    folder = resolve_output_folder(spark, output_dir, "stream_organic_share_alerts")
    return upsert_stream(
        shares_df, ["store_id", "year", "month"], folder, "organic_shares"
    )


def stream_returns_by_purchase_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``return_rates`` by purchase month, handling late and duplicate returns."""
    tables = SourceTables(spark, data_dir)
    folder = resolve_output_folder(
        spark, output_dir, "stream_returns_by_purchase_month"
    )
    orders_df = tables.read("shop_orders", "order_id", "order_date", "order_status")
    rate_tables = ReturnRateTables(orders_df, folder)
    returns_df = tables.stream("order_returns", "return_id", "order_id", "return_date")
    process_batches(returns_df, rate_tables.add, folder, "return_rates")
    return rate_tables.read()


def stream_forecast_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the drift of incoming daily sales from the anchor forecast in ``store_months``.

    The first run persists the forecast as ``plan``, and later runs reuse it as the baseline.
    """
    tables = SourceTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_forecast_drift")
    forecast_df = projections.anchor_forecast(tables.read("daily_sales"), ["store_id"])
    drift_table = ForecastDriftTable(
        create_table_if_not_exists(forecast_df, folder, "plan"),
        join_path(folder, "store_months"),
    )
    process_batches(
        tables.stream("later_sales"), drift_table.add, folder, "store_months"
    )
    return drift_table.read()
