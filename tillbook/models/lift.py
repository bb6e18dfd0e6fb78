"""Estimate campaign sales lift from a model trained with a campaign flag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    isnotnull,
    lit,
    sequence,
    year,
)

from tillbook.functions.arithmetic import money_sum, total
from tillbook.models.base import EnsembleMember


def estimate_campaign_lift(
    member: EnsembleMember, promotions_df: DataFrame
) -> DataFrame:
    """Return each campaign's actual sales on labelled days and predictions with and without it.

    The counterfactual sets ``is_p`` to 0 and holds all other features fixed. A day covered by
    overlapping campaigns counts in full for each. Rows are aggregated by date across all series
    before the join to campaigns.
    """
    measure = member.examples.measure
    promo_days_df = member.examples.observed.filter(
        isnotnull("label") & (col("is_p") == 1)
    )
    promo_days_df = member.with_raw_output(promo_days_df, "with_campaign").withColumn(
        "is_p", lit(0)
    )
    estimate_cols = ("with_campaign", "without_campaign")
    amounts = {
        name: member.in_label_units(col(name)) * col("level") for name in estimate_cols
    }
    daily_df = (
        member.with_raw_output(promo_days_df, "without_campaign")
        .groupBy("date", year("date").alias("year"))
        .agg(
            count("*").alias("store_days"),
            money_sum("actual").alias(measure),
            *(F.sum(amount).alias(name) for name, amount in amounts.items()),
        )
    )
    years = explode_outer(sequence(year("start_date"), year("end_date"))).alias("year")
    is_active = col("date").between(col("start_date"), col("end_date"))
    return (
        promotions_df.select("*", years)
        .join(daily_df, "year", "left")
        .groupBy("promo_id")
        .agg(
            *(
                total(name, is_active).alias(name)
                for name in ("store_days", measure, *estimate_cols)
            )
        )
        .withColumn("lift", col("with_campaign") - col("without_campaign"))
    )
