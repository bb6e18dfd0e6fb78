"""Multiplicative seasonal factors for Lunar New Year, the weekday and the calendar day.

A factor is the mean of a series' normalised values in one slot of a season, such as all Mondays,
after dividing out previously estimated factors. Each is a window aggregate within the series, so
the full decomposition needs one shuffle. Rows with null values, such as future dates, do not affect
the means but still receive their slots' factors, which avoids joining the factors back.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, row_number, weekday, when, year

from tillbook.functions.arithmetic import coalesce_one, safe_divide
from tillbook.functions.dates import (
    LUNAR_NEW_YEAR_DATES,
    days_from_lunar_new_year,
    month_day,
)
from tillbook.operators.ledger import repartition_by_series, with_year_norms
from tillbook.operators.reshape import explode_records


@dataclass(frozen=True)
class DecompositionConfig:
    """Settings for decomposing a series into seasonal factors.

    Seasons are estimated in ``order``, so earlier ones absorb effects they share with later ones;
    additional backfitting ``sweeps`` redistribute them. ``new_year_days`` is the inclusive range of
    day offsets around Lunar New Year. Each year has ``decay`` times the weight of the next year.
    """

    order: tuple[str, ...] = ("new_year", "weekday", "month_day")
    new_year_days: tuple[int, int] = (-25, 20)
    decay: float = 1.0
    weekdays_average_one: bool = False
    sweeps: int = 1

    def slots(self, new_years: Sequence[str]) -> dict[str, Column]:
        """Return the slot of ``date`` in each season, or null where the season does not apply."""
        offset = days_from_lunar_new_year("date", new_years)
        return {
            "new_year": when(offset.between(*self.new_year_days), offset),
            "weekday": weekday("date"),
            "month_day": month_day("date"),
        }


# Produces the factors used as model features.
DEFAULT_DECOMPOSITION = DecompositionConfig()
# Used by the anchor forecast: weights recent years more heavily and preserves the weekly level.
ANCHOR_DECOMPOSITION = DecompositionConfig(
    order=("weekday", "new_year", "month_day"),
    new_year_days=(-20, 20),
    decay=0.9,
    weekdays_average_one=True,
)
REFINED_DECOMPOSITION = DecompositionConfig(sweeps=5)


def with_seasonal_factors(
    days: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    config: DecompositionConfig = DEFAULT_DECOMPOSITION,
    new_years: Sequence[str] = LUNAR_NEW_YEAR_DATES,
) -> DataFrame:
    """Add a ``MEASURE_SEASON`` factor per season from ``MEASURE_norm``; null if a slot has no data.

    ``days`` should be partitioned by series. A ``SEASON_slot`` column is also added per season.
    """
    slots = config.slots(new_years)
    days = days.withColumns({f"{season}_slot": slot for season, slot in slots.items()})
    weighted = config.decay != 1
    if weighted:
        latest_year = year(F.max("date").over(Window.partitionBy(*keys)))
        days = days.withColumn(
            "_weight", F.pow(lit(config.decay), latest_year - year("date"))
        )

    for step, season in enumerate(config.order * config.sweeps):
        fitted_seasons = [other for other in config.order[:step] if other != season]
        factors = {
            f"{name}_{season}": _slot_mean(
                safe_divide(f"{name}_norm", combined_factor(name, fitted_seasons)),
                keys,
                season,
                weighted,
            )
            for name in measures
        }
        if season == "weekday" and config.weekdays_average_one:
            days = _with_rescaled_weekdays(days, keys, factors)
        else:
            days = days.withColumns(factors)
    return days.drop("_weight")


def combined_factor(
    measure: str, seasons: Sequence[str] = DEFAULT_DECOMPOSITION.order
) -> Column:
    """Multiply a row's factors for ``seasons``, treating null factors as 1."""
    return reduce(
        mul, (coalesce_one(f"{measure}_{season}") for season in seasons), lit(1.0)
    )


def build_factor_table(
    sales: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    config: DecompositionConfig = DEFAULT_DECOMPOSITION,
) -> DataFrame:
    """Return each non-null ``factor`` by series, ``measure``, season ``kind`` and ``slot``."""
    days = with_year_norms(repartition_by_series(sales, keys), keys, measures)
    season_records = [
        {"kind": season, "slot": col(f"{season}_slot")}
        | {name: col(f"{name}_{season}") for name in measures}
        for season in config.order
    ]
    return (
        with_seasonal_factors(days, keys, measures, config)
        .select(*keys, explode_records(season_records))
        .groupBy(*keys, "kind", "slot")
        .agg(*(F.max(name).alias(name) for name in measures))
        .unpivot([*keys, "kind", "slot"], list(measures), "measure", "factor")
        .filter(col("factor").isNotNull())
        .select(*keys, "measure", "kind", "slot", "factor")
    )


def _slot_window(keys: Sequence[str], season: str) -> WindowSpec:
    """Return a per-slot window. Its dummy ordering lets row numbers and means share one sort."""
    return Window.partitionBy(*keys, f"{season}_slot").orderBy(lit(0))


def _slot_mean(
    value: Column, keys: Sequence[str], season: str, weighted: bool
) -> Column:
    window = _slot_window(keys, season).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value = when(col(f"{season}_slot").isNotNull(), value)
    if not weighted:
        return avg(value).over(window)
    weight = when(value.isNotNull(), col("_weight"))
    return safe_divide(F.sum(value * weight).over(window), F.sum(weight).over(window))


def _with_rescaled_weekdays(
    days: DataFrame, keys: Sequence[str], factors: dict[str, Column]
) -> DataFrame:
    """Add the weekday ``factors``, rescaled to a mean of 1 with each weekday counted once."""
    days = days.withColumns(
        factors | {"_counts": row_number().over(_slot_window(keys, "weekday")) == 1}
    )
    series_window = Window.partitionBy(*keys)
    rescaled = {
        name: safe_divide(
            name, avg(when(col("_counts"), col(name))).over(series_window)
        )
        for name in factors
    }
    return days.withColumns(rescaled).drop("_counts")
