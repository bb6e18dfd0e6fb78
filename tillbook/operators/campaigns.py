"""Look up active campaigns by date.

Campaigns are first converted to a calendar with at most one row per day. This replaces a range join
with an equi-join, bounds the broadcast size, and prevents join fan-out from overlapping campaigns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    dayofmonth,
    explode,
    isnotnull,
    lit,
    month,
    sequence,
)

from tillbook.functions.arithmetic import coalesce_zero
from tillbook.functions.dates import month_day
from tillbook.operators.joins import Dimension, join_dimensions
from tillbook.operators.reshape import explode_records
from tillbook.sources.workspace import materialize


def build_campaign_calendar(
    df: DataFrame, promotions_df: DataFrame, date_col: str
) -> Dimension:
    """Build a dimension counting the active ``campaigns`` on each date in ``df``.

    Dates without a campaign get null when joined. Only dates present in the inputs are included,
    so the cost does not depend on campaign duration.
    """
    start_event = {date_col: col("start_date"), "change": 1}
    end_event = {date_col: date_add("end_date", 1), "change": -1}
    valid_promotions_df = promotions_df.filter(col("start_date") <= col("end_date"))
    active_count = (
        F.sum("change").over(Window.orderBy(date_col)).cast("int").alias("campaigns")
    )
    calendar_df = (
        df.select(date_col, lit(0).alias("change"))
        .union(valid_promotions_df.select(explode_records([start_event, end_event])))
        .groupBy(date_col)
        .agg(F.sum("change").alias("change"))
        .select(date_col, active_count)
        .filter(col("campaigns") > 0)
    )
    return Dimension(materialize(calendar_df), date_col, "left")


def with_active_campaigns(
    df: DataFrame, promotions_df: DataFrame, date_col: str
) -> DataFrame:
    """Add the active ``campaigns`` count and an ``in_campaign`` flag to a materialized ``df``."""
    return join_dimensions(
        df, build_campaign_calendar(df, promotions_df, date_col)
    ).select(
        *df.columns,
        coalesce_zero("campaigns").alias("campaigns"),
        isnotnull("campaigns").cast("int").alias("in_campaign"),
    )


def with_recurring_promo_flag(
    df: DataFrame, promotions_df: DataFrame, date_col: str
) -> DataFrame:
    """Add an ``is_p`` flag that treats campaigns as recurring annually, including on future dates.

    A campaign flags days in its start month only, from the start date's day of month to the end
    date's day of month. For example, 5 May to 9 June flags 5 to 9 May, and 20 March to 10 April
    flags nothing. Use :func:`with_active_campaigns` for the actual campaign dates.
    """
    start_day = month_day("start_date")
    end_day = month("start_date") * 100 + dayofmonth("end_date")
    promo_day = explode(sequence(start_day, end_day)).alias("_day")
    promo_days_df = promotions_df.filter(start_day <= end_day).select(promo_day)
    joined_df = df.join(
        broadcast(promo_days_df.distinct()), month_day(date_col) == col("_day"), "left"
    )
    return joined_df.withColumn("is_p", isnotnull("_day").cast("int")).drop("_day")
