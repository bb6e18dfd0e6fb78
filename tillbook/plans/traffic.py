"""Jobs for web traffic channel mix and conversion analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tillbook.operators import channels, conversion
from tillbook.operators.trends import correlation_test
from tillbook.plans.inputs import STORE_KEYS, read_sessions
from tillbook.sources.tables import SourceTables


def monthly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions, orders, conversion rate and revenue by store and month of year."""
    monthly_metrics = _build_sales_funnel(SourceTables(spark, data_dir))
    metric_columns = ("sessions", "orders", "all_orders", "cvr", "all_cvr", "revenue")
    return monthly_metrics.select(*STORE_KEYS, "month", *metric_columns)


def peak_low_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's highest- and lowest-traffic month of year with conversion and revenue."""
    return conversion.peak_low_months(
        _build_sales_funnel(SourceTables(spark, data_dir)), STORE_KEYS
    )


def intent_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each store's monthly sessions by high and low purchase intent."""
    return channels.intent_mix(
        read_sessions(SourceTables(spark, data_dir), *STORE_KEYS), STORE_KEYS
    )


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traffic source's share of a store's sessions, by month of year and by year."""
    return channels.channel_mix(
        read_sessions(SourceTables(spark, data_dir), *STORE_KEYS), STORE_KEYS
    )


def organic_share_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's monthly organic search share, pivoted by year for 2019 to 2022."""
    return channels.share_year_over_year(
        read_sessions(SourceTables(spark, data_dir), *STORE_KEYS), STORE_KEYS
    )


def peak_share_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in each store's organic search share in peak season (April to June)."""
    return channels.peak_share_gap(
        read_sessions(SourceTables(spark, data_dir), *STORE_KEYS), STORE_KEYS
    )


def organic_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's yearly organic search share and extrapolate its trend to 2024."""
    return channels.share_trend(
        read_sessions(SourceTables(spark, data_dir), *STORE_KEYS), STORE_KEYS
    )


def organic_share_cvr_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the correlation between monthly organic search share and conversion rate per store."""
    monthly_metrics = conversion.filter_months_with_traffic(
        _build_conversion_metrics(SourceTables(spark, data_dir), *STORE_KEYS)
    )
    return correlation_test(monthly_metrics, STORE_KEYS, "organic_share", "cvr").drop(
        "significant"
    )


def intent_cvr_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the correlation between combined high-intent share and conversion rate per store."""
    monthly_metrics = conversion.filter_months_with_traffic(
        _build_conversion_metrics(SourceTables(spark, data_dir), *STORE_KEYS)
    )
    return correlation_test(monthly_metrics, STORE_KEYS, "high_intent_share", "cvr")


def channel_correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each traffic source's share with conversion rate, most significant first."""
    tables = SourceTables(spark, data_dir)
    return conversion.channel_conversion_correlations(
        read_sessions(tables), _monthly_orders(tables)
    )


def return_rate_by_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns per 100 delivered orders by store and purchase month."""
    monthly_metrics = conversion.monthly_sheet(
        STORE_KEYS, _monthly_returns(SourceTables(spark, data_dir))
    )
    active_months = monthly_metrics.filter(isnotnull("n_returns") | isnotnull("orders"))
    return active_months.select(
        *STORE_KEYS, "month", "n_returns", "orders", "return_rate"
    )


def traffic_return_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the correlation between monthly sessions and return rate per store."""
    tables = SourceTables(spark, data_dir)
    traffic = conversion.monthly_traffic(read_sessions(tables, *STORE_KEYS), STORE_KEYS)
    monthly_metrics = conversion.monthly_sheet(
        STORE_KEYS, traffic, _monthly_returns(tables)
    )
    correlations = correlation_test(
        conversion.filter_months_with_traffic(monthly_metrics),
        STORE_KEYS,
        "sessions",
        "return_rate",
    )
    return correlations.drop("significant")


def organic_share_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental peak-season orders at organic search shares of 30, 32 and 34 percent."""
    return conversion.organic_share_scenarios(
        _build_conversion_metrics(SourceTables(spark, data_dir))
    )


def _build_sales_funnel(tables: SourceTables) -> DataFrame:
    return conversion.monthly_sheet(
        STORE_KEYS,
        conversion.monthly_traffic(read_sessions(tables, *STORE_KEYS), STORE_KEYS),
        _monthly_orders(tables, *STORE_KEYS),
        conversion.monthly_revenue(
            tables.read("daily_sales", *STORE_KEYS, "date", "revenue"), STORE_KEYS
        ),
    )


def _build_conversion_metrics(tables: SourceTables, *keys: str) -> DataFrame:
    traffic = conversion.monthly_traffic(read_sessions(tables, *keys), keys)
    return conversion.monthly_sheet(keys, traffic, _monthly_orders(tables, *keys))


def _monthly_orders(tables: SourceTables, *keys: str) -> DataFrame:
    orders = tables.read("shop_orders", *keys, "order_date", "order_status")
    return conversion.monthly_orders(orders, keys)


def _monthly_returns(tables: SourceTables) -> DataFrame:
    orders = tables.read(
        "shop_orders", *STORE_KEYS, "order_id", "order_date", "order_status"
    )
    returns = tables.read("order_returns", "return_id", "order_id")
    return conversion.monthly_orders(orders, STORE_KEYS, returns)
