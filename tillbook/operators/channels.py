"""Traffic source mix, with its seasonality and yearly trends.

``keys`` lists the grouping columns: ``["store_id"]`` for per-store results, or empty for the whole
business. ``month`` is the calendar month, aggregated across years unless ``year`` is also a key.
Null sessions count as 0, and source names are matched exactly.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, month, when

from tillbook.functions.arithmetic import coalesce_zero, percent, total
from tillbook.functions.dates import year_and_month
from tillbook.operators.reshape import explode_records
from tillbook.operators.trends import yearly_trend

ORGANIC = "organic_search"
# High-intent visitors seek out the shop; low-intent visitors arrive through ads or external links.
SOURCES_BY_INTENT = {
    "high": ("organic_search", "direct", "email_campaign"),
    "low": ("paid_search", "social_media", "referral"),
}
PEAK_MONTHS = (4, 5, 6)
RECENT_YEARS = (2019, 2020, 2021, 2022)


def source_share(source: str) -> Column:
    """Aggregate a source's percentage of sessions with a known source; null if it has no rows."""
    source_sessions = F.sum(
        when(col("traffic_source") == source, coalesce_zero("sessions"))
    )
    return percent(
        source_sessions, total("sessions", where=col("traffic_source").isNotNull())
    )


def high_intent_share() -> Column:
    """Aggregate high-intent sessions as a percentage of sessions with known intent."""
    high_sessions = _intent_sessions("high")
    low_sessions = _intent_sessions("low")
    return percent(high_sessions, high_sessions + low_sessions)


def intent_mix(traffic_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return sessions and share by intent and month, excluding sources of unknown intent."""
    known_sources = [
        source for sources in SOURCES_BY_INTENT.values() for source in sources
    ]
    monthly_df = (
        traffic_df.filter(col("traffic_source").isin(known_sources))
        .groupBy(*keys, month("date").alias("month"))
        .agg(*(_intent_sessions(intent).alias(intent) for intent in SOURCES_BY_INTENT))
    )
    total_sessions = col("high") + col("low")
    intent_records = [
        {
            "intent": intent,
            "sessions": col(intent),
            "share": percent(intent, total_sessions),
        }
        for intent in SOURCES_BY_INTENT
    ]
    return monthly_df.select(*keys, "month", explode_records(intent_records))


def channel_mix(traffic_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each source's sessions and share by calendar month and by year in a single pass."""
    period_records = [
        {"period_kind": "month", "period": month("date")},
        {"period_kind": "year", "period": F.year("date")},
    ]
    period_keys = [*keys, "period_kind", "period"]
    period_total = F.sum("sessions").over(Window.partitionBy(period_keys))
    return (
        _filter_known_sources(traffic_df)
        .select("*", explode_records(period_records))
        .groupBy(*period_keys, "traffic_source")
        .agg(total("sessions").alias("sessions"))
        .withColumn("share", percent("sessions", period_total))
    )


def share_year_over_year(
    traffic_df: DataFrame,
    keys: Sequence[str] = (),
    source: str = ORGANIC,
    years: Sequence[int] = RECENT_YEARS,
) -> DataFrame:
    """Pivot a source's monthly share into one ``share_YEAR`` column for each of ``years``."""
    year_cols = [
        F.max(when(col("year") == year, col("share"))).alias(f"share_{year}")
        for year in years
    ]
    return (
        _monthly_shares(traffic_df, keys, source, years)
        .groupBy(*keys, "month")
        .agg(*year_cols)
    )


def peak_share_gap(
    traffic_df: DataFrame,
    keys: Sequence[str] = (),
    source: str = ORGANIC,
    years: Sequence[int] = RECENT_YEARS,
    peak_months: Sequence[int] = PEAK_MONTHS,
) -> DataFrame:
    """Return a source's mean share in peak and off-peak months, and the ``gap`` between them.

    Months are averaged within each year first, so years are weighted equally despite missing months.
    """
    is_peak = col("month").isin(*peak_months)
    share = col("share")
    return (
        _monthly_shares(traffic_df, keys, source, years)
        .groupBy(*keys, "year")
        .agg(
            avg(when(is_peak, share)).alias("on"),
            avg(when(~is_peak, share)).alias("off"),
        )
        .groupBy(*keys)
        .agg(avg("on").alias("avg_peak"), avg("off").alias("avg_off_peak"))
        .withColumn("gap", col("avg_peak") - col("avg_off_peak"))
    )


def share_trend(
    traffic_df: DataFrame,
    keys: Sequence[str] = (),
    source: str = ORGANIC,
    start_year: int = 2013,
    end_year: int = 2024,
) -> DataFrame:
    """Return a source's yearly share and linear trend from ``start_year`` through ``end_year``."""
    yearly_df = (
        _filter_known_sources(traffic_df)
        .filter(col("date") >= dt.date(start_year, 1, 1))
        .groupBy(*keys, F.year("date").alias("year"))
        .agg(source_share(source).alias("share"))
    )
    return (
        yearly_trend(yearly_df, keys, "share", range(start_year, end_year + 1))
        .filter(col("year") <= end_year)
        .select(*keys, "year", col("actual").alias("share"), "fitted", "slope")
    )


def _monthly_shares(
    traffic_df: DataFrame, keys: Sequence[str], source: str, years: Sequence[int]
) -> DataFrame:
    # The date range is redundant with the year filter, but enables predicate pushdown to the scan.
    in_range = col("date").between(
        dt.date(min(years), 1, 1), dt.date(max(years), 12, 31)
    )
    return (
        _filter_known_sources(traffic_df)
        .filter(in_range & F.year("date").isin(*years))
        .groupBy(*keys, *year_and_month("date"))
        .agg(source_share(source).alias("share"))
    )


def _filter_known_sources(traffic_df: DataFrame) -> DataFrame:
    return traffic_df.filter(col("traffic_source").isNotNull())


def _intent_sessions(intent: str) -> Column:
    return total(
        "sessions", where=col("traffic_source").isin(*SOURCES_BY_INTENT[intent])
    )
