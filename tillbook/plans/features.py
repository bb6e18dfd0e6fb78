"""Feature engineering jobs for the forecast models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.arithmetic import as_double
from tillbook.models.ensemble import SEED
from tillbook.models.examples import ALL_FEATURES, Examples, prepare_examples
from tillbook.models.scaling import Scaler
from tillbook.operators import campaigns, features
from tillbook.operators.features import (
    CYCLICAL_FEATURES,
    LAG_FEATURES,
    SHARED_FEATURES,
    lag_column_names,
)
from tillbook.operators.ledger import MEASURES, ForecastConfig
from tillbook.operators.ranking import deterministic_sample
from tillbook.plans.inputs import STORE_KEYS, read_campaign_dates
from tillbook.sources.sinks import overwrite_table
from tillbook.sources.tables import SourceTables
from tillbook.sources.workspace import resolve_output_folder

SAMPLE_DAYS = 1000


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: weekday, Lunar New Year and payday offsets, cyclical encodings."""
    return features.build_date_dimension(
        SourceTables(spark, data_dir).read("daily_sales", "date")
    )


def order_promo_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns active on each order's date and the models' recurring promo flag."""
    tables = SourceTables(spark, data_dir)
    promotions = read_campaign_dates(tables)
    orders = tables.read("shop_orders", "order_id", "order_date")
    orders = campaigns.with_active_campaigns(orders, promotions, "order_date")
    return campaigns.with_recurring_promo_flag(orders, promotions, "order_date").drop(
        "order_date"
    )


def seasonal_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag each store's relative sales by about one and two years, for past and future dates."""
    lag_features = features.build_lag_features(
        SourceTables(spark, data_dir).read("daily_sales"), STORE_KEYS
    )
    return lag_features.select(*STORE_KEYS, "date", *lag_column_names())


def forecast_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outlook: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Write ``features`` for each store's history and forecast horizon (548 days by default)."""
    feature_table = _read_feature_table(SourceTables(spark, data_dir), outlook).select(
        *STORE_KEYS, "date", *SHARED_FEATURES, *CYCLICAL_FEATURES, *lag_column_names()
    )
    return overwrite_table(
        feature_table,
        resolve_output_folder(spark, output_dir, "forecast_feature_table"),
        "features",
    )


def scaled_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled revenue examples with a time-based split and standardised features.

    The scaler is fitted on the training split only.
    """
    feature_table = _read_feature_table(SourceTables(spark, data_dir), ForecastConfig())
    (examples,) = prepare_examples(feature_table, STORE_KEYS, ["revenue"])
    scaler = Scaler.fit(examples.split("train"), ALL_FEATURES)
    aliases = {
        feature: f"z_{feature}" for feature in SHARED_FEATURES + CYCLICAL_FEATURES
    }
    aliases |= {lag: f"z_revenue_{lag}" for lag in LAG_FEATURES}
    z_scores = [
        scaler.standardised(feature).alias(name) for feature, name in aliases.items()
    ]
    return examples.rows.select(*STORE_KEYS, "date", "split", "label", *z_scores)


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 store-days for plotting or manual analysis."""
    sales = SourceTables(spark, data_dir).read("daily_sales")
    sample = deterministic_sample(sales, [*STORE_KEYS, "date"], SAMPLE_DAYS, SEED)
    return sample.select(*STORE_KEYS, "date", "draw", *map(as_double, MEASURES))


def read_historical_examples(
    tables: SourceTables, measures: Sequence[str] = MEASURES
) -> list[Examples]:
    """Return examples across all stores for each of ``measures``, excluding forecast dates."""
    return prepare_examples(
        _read_feature_table(tables, ForecastConfig(days=0)), STORE_KEYS, measures
    )


def _read_feature_table(tables: SourceTables, outlook: ForecastConfig) -> DataFrame:
    sales = tables.read("daily_sales")
    return features.build_feature_table(
        sales, read_campaign_dates(tables), STORE_KEYS, outlook
    )
