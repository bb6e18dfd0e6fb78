"""Calendar expressions: Lunar New Year, paydays and cyclical encodings."""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    datediff,
    dayofmonth,
    expr,
    least,
    month,
    rint,
    sin,
    try_element_at,
    year,
)

from tillbook.functions.arithmetic import ColumnOrName

# Lunar New Year's Day (Tet) for each supported year.
LUNAR_NEW_YEAR_DATES = (
    "2012-01-23",
    "2013-02-10",
    "2014-01-31",
    "2015-02-19",
    "2016-02-08",
    "2017-01-28",
    "2018-02-16",
    "2019-02-05",
    "2020-01-25",
    "2021-02-12",
    "2022-02-01",
    "2023-01-22",
    "2024-02-10",
)
FIRST_TRADING_YEAR = 2012


def days_from_lunar_new_year(
    date: ColumnOrName, new_year_dates: Sequence[str] = LUNAR_NEW_YEAR_DATES
) -> Column:
    """Return the signed day offset from Lunar New Year, or null if the year is not listed.

    The lookup uses the date's calendar year, so late December gets a large positive offset rather
    than a negative offset from the next Lunar New Year.
    """
    map_entries = ", ".join(
        f"{dt.date.fromisoformat(day).year}, DATE'{day}'" for day in new_year_dates
    )
    dates_by_year = expr(f"map({map_entries})").cast("map<int,date>")
    return datediff(date, try_element_at(dates_by_year, year(date)))


def month_day(date: ColumnOrName) -> Column:
    """Encode the date as ``100 * month + day``, a key that is unaffected by leap years."""
    return month(date) * 100 + dayofmonth(date)


def year_and_month(date: ColumnOrName) -> list[Column]:
    """Return the ``year`` and ``month`` key columns used by monthly tables."""
    return [year(date).alias("year"), month(date).alias("month")]


def calendar_columns(
    date: ColumnOrName, new_year_dates: Sequence[str] = LUNAR_NEW_YEAR_DATES
) -> dict[str, Column]:
    """Return the date-derived model features, keyed by column name.

    ``dow`` is the weekday (Monday = 0), ``yr`` the years since ``FIRST_TRADING_YEAR`` and ``tet``
    the day offset from Lunar New Year. ``d1`` and ``d15`` are the distances in days to the two
    paydays, assuming 31-day months. The ``_s`` and ``_c`` pairs are sine/cosine encodings of month,
    weekday and day of month, so that December is adjacent to January.
    """
    weekday, day = F.weekday(date), dayofmonth(date)
    distance_to_first = least(day - 1, 32 - day)
    return {
        "dow": weekday,
        "yr": year(date) - FIRST_TRADING_YEAR,
        "tet": days_from_lunar_new_year(date, new_year_dates),
        "d1": distance_to_first,
        "d15": F.abs(day - 15),
        "payday_dow": distance_to_first * (weekday + 1) / 7,
        **_encode_cyclical("m", month(date), 12),
        **_encode_cyclical("dw", weekday, 7),
        **_encode_cyclical("dm", day, 31),
    }


def _encode_cyclical(prefix: str, value: Column, period: int) -> dict[str, Column]:
    angle = value * (2 * math.pi / period)
    return {
        f"{prefix}_s": _round_to_nine_places(sin(angle)),
        f"{prefix}_c": _round_to_nine_places(cos(angle)),
    }


def _round_to_nine_places(value: Column) -> Column:
    # Avoid the per-row BigDecimal conversion in ``round``. Adding 0.0 normalizes negative zero.
    return rint(value * 1e9) / 1e9 + 0.0
