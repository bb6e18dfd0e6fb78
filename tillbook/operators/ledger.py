"""Daily revenue and cost time series: yearly levels, growth rates and forecast horizons.

A series is the set of ledger rows that share ``keys``, such as one store, with at most one row per
``date``. Series length is bounded by the date range, so no series can become a hot key: data volume
scales with the number of series.
"""

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    month,
    posexplode,
    split,
    when,
    xxhash64,
)

from tillbook.functions.arithmetic import (
    as_double,
    money_mean,
    money_sum,
    safe_divide,
    total,
)
from tillbook.functions.dates import LUNAR_NEW_YEAR_DATES
from tillbook.functions.retail import gross_amount
from tillbook.operators.joins import Dimension, join_dimensions
from tillbook.operators.trends import PROJECTED_YEARS, yearly_trend
from tillbook.sources.schemas import InputError

MEASURES = ("revenue", "cogs")
# Each window sorts all rows in its task, and a decomposition chains over a dozen windows.
_DAYS_PER_TASK = 150_000
# Spark does not treat a single partition as hash-partitioned by its keys.
_MIN_PARTITIONS = 2


@dataclass(frozen=True)
class ForecastConfig:
    """Settings for forecasting the ``days`` after ``base_year``, which sets the baseline level.

    ``dates`` overrides the horizon with explicit dates after the base year. ``uplift`` is the
    planned annual growth factor. Historical growth is annualised over ``growth_years``, regardless
    of the actual length of a series. ``new_years`` lists the known Lunar New Year dates. A forecast
    for an unlisted year would miss its largest seasonal effect, so it raises :class:`InputError`.
    """

    base_year: int = 2022
    days: int = 548
    uplift: float = 1.12
    growth_years: int = 10
    dates: Sequence[dt.date] | None = None
    new_years: Sequence[str] = LUNAR_NEW_YEAR_DATES

    def __post_init__(self):
        years = {date.year for date in self.forecast_days}
        if any(year <= self.base_year for year in years):
            raise InputError(f"Only days after {self.base_year} can be forecast")
        if missing_years := years - {
            dt.date.fromisoformat(day).year for day in self.new_years
        }:
            raise InputError(
                f"The calendar has no Lunar New Year for {min(missing_years)}"
            )

    @property
    def first_day(self) -> dt.date:
        """The first date after the base year."""
        return dt.date(self.base_year + 1, 1, 1)

    @property
    def forecast_days(self) -> list[dt.date]:
        """The forecast dates in ascending order."""
        if self.dates is not None:
            return sorted(set(self.dates))
        return [
            self.first_day + dt.timedelta(days=offset) for offset in range(self.days)
        ]

    def as_array(self) -> Column:
        """Return the forecast dates as a constant array column."""
        dates_csv = lit(",".join(map(str, self.forecast_days)))
        return array_remove(split(dates_csv, ","), "").cast("array<date>")

    def growth_to_date(self, past_growth: Column | float = 1.0) -> Column:
        """Return the compound growth factor from the base year to the year of ``date``."""
        return F.pow(lit(past_growth) * self.uplift, F.year("date") - self.base_year)


def repartition_by_series(
    days: DataFrame, keys: Sequence[str], extra_days: int = 0
) -> DataFrame:
    """Repartition by series so that windows and aggregations within one need no further shuffle.

    The partition count is derived from an eager row count, plus the ``extra_days`` that each series
    will gain. Adaptive query execution would size partitions by compressed bytes, which greatly
    underestimates the memory the windows need.
    """
    if not keys:
        return days.repartition(1)
    num_rows, num_series = days.agg(
        count("*"), approx_count_distinct(xxhash64(*keys))
    ).first()
    required_partitions = math.ceil(
        (num_rows + num_series * extra_days) / _DAYS_PER_TASK
    )
    parallelism = days.sparkSession.sparkContext.defaultParallelism
    return days.repartition(
        max(required_partitions, min(parallelism, num_series), _MIN_PARTITIONS), *keys
    )


def build_daily_series(
    sales: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    config: ForecastConfig,
) -> DataFrame:
    """Add missing forecast dates and normalised measures to each series, using a single shuffle.

    ``observed`` flags rows from the input, and ``repeated`` flags those with a duplicate date.
    ``ahead`` flags the forecast dates of every series that has a row in the base year.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    date = col("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned = repartition_by_series(
        sales.select(*keys, "date", *measures), keys, len(config.forecast_days)
    )
    with_adjacent_dates = partitioned.withColumns(
        {
            "_before": lag(date).over(date_window),
            "_after": lead(date).over(date_window),
            "_trading": bool_or(F.year(date) == config.base_year).over(full_window),
        }
    )
    is_first = isnull("_before")
    next_date = coalesce("_after", lit(dt.date.max))

    def is_in_gap(day: Column) -> Column:
        return ((day > date) & (day < next_date)) | (is_first & (day < date))

    # Each row emits the forecast dates in the gap after it; the first row also emits earlier ones.
    horizon = config.as_array()
    missing_dates = when(
        is_first | (next_date > config.first_day), F.filter(horizon, is_in_gap)
    )
    output_dates = concat(array(date), coalesce(missing_dates, array()))
    is_observed = col("_place") == 0
    day = col("_day")
    in_horizon = ~is_observed | (
        (day >= config.first_day) & array_contains(horizon, day)
    )
    is_duplicate = date.eqNullSafe(col("_before")) | date.eqNullSafe(col("_after"))
    days = with_adjacent_dates.select(
        "*", posexplode(output_dates).alias("_place", "_day")
    ).select(
        *keys,
        day.alias("date"),
        *(when(is_observed, col(name)).alias(name) for name in measures),
        is_observed.alias("observed"),
        (is_observed & is_duplicate).alias("repeated"),
        (col("_trading") & in_horizon).alias("ahead"),
    )
    return with_year_norms(days, keys, measures)


def with_year_norms(
    days: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add ``MEASURE_total`` (yearly sum), ``MEASURE_level`` (yearly mean) and ``MEASURE_norm``.

    The norm is the daily value divided by the level. This removes scale and growth, so values are
    comparable across years and series.
    """
    year_window = Window.partitionBy(*keys, "_year")
    totals = {f"{name}_total": money_sum(name, over=year_window) for name in measures}
    return (
        days.withColumns(
            {"_year": F.year("date")} | {name: as_double(name) for name in measures}
        )
        .withColumns(
            {f"{name}_level": money_mean(name, over=year_window) for name in measures}
            | totals
        )
        .withColumns(
            {f"{name}_norm": safe_divide(name, f"{name}_level") for name in measures}
        )
        .drop("_year")
    )


def growth_baseline(
    sales: DataFrame, keys: Sequence[str], config: ForecastConfig = ForecastConfig()
) -> DataFrame:
    """Return yearly totals, ``growth`` and the ``base_daily`` level per series and ``measure``."""
    yearly = (
        _yearly_totals(sales, keys, MEASURES)
        .unpivot([*keys, "year"], list(MEASURES), "measure", "total")
        .dropna(subset="total")
    )
    series_window = Window.partitionBy(*keys, "measure").orderBy("year")
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return yearly.select(
        *keys,
        "measure",
        "year",
        "total",
        (safe_divide("total", lag("total").over(series_window)) - 1).alias(
            "pct_change"
        ),
        _compound_growth_factor(
            F.first("total").over(full_window),
            F.last("total").over(full_window),
            config,
        ).alias("growth"),
        F.max(_base_daily_level("total", col("year"), config))
        .over(full_window)
        .alias("base_daily"),
    )


def with_trends(
    days: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    config: ForecastConfig,
) -> DataFrame:
    """Add ``MEASURE_trend``: the base year's daily level scaled by historical and planned growth.

    ``days`` is the output of :func:`build_daily_series`.
    """
    series_window = Window.partitionBy(*keys)
    year = F.year("date")

    def build_trend(measure: str) -> Column:
        total_col = f"{measure}_total"
        observed_year = when(isnotnull(total_col), year)
        first, last = (
            agg_fn(total_col, observed_year).over(series_window)
            for agg_fn in (min_by, max_by)
        )
        base_level = F.max(_base_daily_level(total_col, year, config)).over(
            series_window
        )
        return base_level * config.growth_to_date(
            _compound_growth_factor(first, last, config)
        )

    return days.withColumns({f"{name}_trend": build_trend(name) for name in measures})


def revenue_trend(
    sales: DataFrame,
    keys: Sequence[str] = (),
    start_year: int = 2016,
    projected_years: Sequence[int] = PROJECTED_YEARS,
) -> DataFrame:
    """Project yearly revenue with a linear fit starting at the trend break in ``start_year``."""
    yearly = sales.groupBy(*keys, F.year("date").alias("year")).agg(
        total("revenue").alias("total")
    )
    projected = when(col("year").isin(*projected_years), col("fitted")).alias(
        "projected"
    )
    trend = yearly_trend(yearly, keys, "total", projected_years, start_year)
    return trend.select(*keys, "year", "actual", projected, "slope", "r2")


def daily_revenue_by_month(sales: DataFrame) -> DataFrame:
    """Return company-wide ``avg_daily_revenue`` per calendar month (at most twelve rows)."""
    daily_revenue = sales.groupBy("date").agg(total("revenue").alias("revenue"))
    return daily_revenue.groupBy(month("date").alias("month")).agg(
        money_mean("revenue").alias("avg_daily_revenue")
    )


def company_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales into one company-wide daily series. Dates with only nulls stay null."""
    return sales.groupBy("date").agg(*(F.sum(name).alias(name) for name in MEASURES))


def category_region_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame, zip_regions: DataFrame
) -> DataFrame:
    """Return daily revenue before discounts, with one series per ``category`` and ``region``."""
    dated_orders = orders.filter(col("order_date").isNotNull())
    order_regions = join_dimensions(
        dated_orders, Dimension(zip_regions.dropna(subset="region"), "zip")
    ).select("order_id", "region", col("order_date").alias("date"))
    categories = products.select("product_id", "category").dropna()
    lines = join_dimensions(
        items, Dimension(categories, "product_id"), Dimension(order_regions, "order_id")
    )
    return lines.groupBy("category", "region", "date").agg(
        total(gross_amount()).alias("revenue")
    )


def _yearly_totals(
    sales: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    totals = [as_double(F.sum(name)).alias(name) for name in measures]
    return sales.groupBy(*keys, F.year("date").alias("year")).agg(*totals)


def _compound_growth_factor(
    first: Column, last: Column, config: ForecastConfig
) -> Column:
    return when(
        (first > 0) & (last > 0),
        F.pow(safe_divide(last, first), 1 / config.growth_years),
    )


def _base_daily_level(total_col: str, year: Column, config: ForecastConfig) -> Column:
    return when(year == config.base_year, col(total_col) / 365)
