"""Feature engineering for the forecast models, covering both historical and future dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnotnull, unix_date

from tillbook.functions.arithmetic import coalesce_one
from tillbook.functions.dates import calendar_columns
from tillbook.operators.campaigns import (
    build_campaign_calendar,
    with_recurring_promo_flag,
)
from tillbook.operators.joins import join_dimensions
from tillbook.operators.ledger import MEASURES, ForecastConfig, build_daily_series
from tillbook.operators.seasonality import with_seasonal_factors

# 52, 53 and 104 weeks: the same weekday about one and two years earlier.
LAG_DAYS = (364, 371, 728)
# Maps feature names to seasonal factors of revenue.
FACTOR_FEATURES = {"tf": "new_year", "df": "weekday", "mf": "month_day"}
# Features shared by the revenue and cost models; see ``calendar_columns`` for the date features.
SHARED_FEATURES = ("tet", "yr", "is_p", "tf", "df", "mf", "d1", "d15", "payday_dow")
CYCLICAL_FEATURES = ("m_s", "m_c", "dw_s", "dw_c", "dm_s", "dm_c")
LAG_FEATURES = tuple(f"lag_{days}" for days in LAG_DAYS)


def lag_column_names(measures: Sequence[str] = MEASURES) -> list[str]:
    """Return the names of the columns added by :func:`with_lags`."""
    return [f"{measure}_{lag}" for measure in measures for lag in LAG_FEATURES]


def build_date_dimension(
    sales: DataFrame, config: ForecastConfig = ForecastConfig()
) -> DataFrame:
    """Build calendar features for every date in the sales ledger or the forecast horizon."""
    forecast_dates = sales.sparkSession.range(1, numPartitions=1).select(
        explode(config.as_array())
    )
    dates = sales.select("date").union(forecast_dates).distinct()
    return dates.withColumns(calendar_columns("date", config.new_years))


def with_lags(
    daily_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add ``MEASURE_lag_K``: the value of ``MEASURE_norm`` exactly K days earlier, or 1 if missing.

    The window frames are range-based rather than row-based, so missing dates do not shift the lags.
    All frames share a single sort of the series.
    """
    series_window = Window.partitionBy(*keys).orderBy("_day_number")
    lag_cols = {
        f"{name}_lag_{lag}": coalesce_one(
            F.max(f"{name}_norm").over(series_window.rangeBetween(-lag, -lag))
        )
        for name in measures
        for lag in LAG_DAYS
    }
    return (
        daily_df.withColumn("_day_number", unix_date("date"))
        .withColumns(lag_cols)
        .drop("_day_number")
    )


def build_lag_features(
    sales: DataFrame, keys: Sequence[str], config: ForecastConfig = ForecastConfig()
) -> DataFrame:
    """Build normalised values and lags of both measures for each series' observed and forecast dates."""
    return with_lags(build_daily_series(sales, keys, MEASURES, config), keys, MEASURES)


def build_feature_table(
    sales: DataFrame,
    promotions: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig = ForecastConfig(),
    use_actual_campaign_dates: bool = False,
) -> DataFrame:
    """Extend :func:`build_lag_features` with all other features, shuffling the ledger once by series.

    Seasonal factors are derived from revenue and reused by the cost models. By default ``is_p``
    treats campaigns as recurring annually; with ``use_actual_campaign_dates`` it flags only the
    dates on which a campaign actually runs.
    """
    features = build_lag_features(sales, keys, config)
    features = with_seasonal_factors(
        features, keys, ["revenue"], new_years=config.new_years
    )
    factor_cols = {
        name: coalesce_one(f"revenue_{factor}")
        for name, factor in FACTOR_FEATURES.items()
    }
    features = features.withColumns(
        factor_cols | calendar_columns("date", config.new_years)
    )
    if not use_actual_campaign_dates:
        return with_recurring_promo_flag(features, promotions, "date")
    campaign_calendar = build_campaign_calendar(
        build_date_dimension(sales, config), promotions, "date"
    )
    joined = join_dimensions(features, campaign_calendar, in_fixed_order=False)
    return joined.withColumn("is_p", isnotnull("campaigns").cast("int"))
