"""Markdown scenarios that compare the cash from clearing inventory with holding it."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, greatest, least, lit, sequence

from tillbook.functions.arithmetic import as_double, safe_divide, total
from tillbook.operators.inventory import with_product_columns
from tillbook.operators.reshape import explode_records


@dataclass(frozen=True)
class Markdown:
    """A markdown scenario: a price cut as a fraction of cost, and its sales rate multiplier."""

    scenario: str
    markdown: float
    speed: float


MARKDOWNS = (
    Markdown("status_quo", 0.0, 1.0),
    Markdown("markdown_40", 0.4, 3.0),
    Markdown("markdown_50", 0.5, 4.0),
    Markdown("markdown_60", 0.6, 5.0),
)
# Annual holding cost as a fraction of inventory value.
HOLDING_RATE = 0.18


def stock_position(
    inventory: DataFrame,
    keys: Sequence[str],
    year: int,
    products: DataFrame | None = None,
) -> DataFrame:
    """Return the ``units`` held and the mean ``monthly_sold`` per key for one year.

    ``units`` sums all of the year's snapshots, so a unit is counted once for every month it was on
    hand. If ``products`` is given, the valuation columns ``capital`` and ``unit_cost`` are added.
    """
    snapshots = inventory.filter(col("year") == year)
    amounts = {"units": col("stock_on_hand")}
    if products is not None:
        snapshots = with_product_columns(snapshots, products, "cogs")
        amounts["capital"] = col("stock_on_hand") * col("cogs")
    position = (
        snapshots.groupBy(*keys, "month")
        .agg(
            total("units_sold").alias("sold"),
            *(F.sum(v).alias(k) for k, v in amounts.items()),
        )
        .groupBy(*keys)
        .agg(
            *(total(name).alias(name) for name in amounts),
            avg("sold").alias("monthly_sold"),
        )
    )
    if products is None:
        return position
    unit_cost = safe_divide("capital", "units").alias("unit_cost")
    return position.select(
        *keys, "units", as_double("capital"), unit_cost, "monthly_sold"
    )


def markdown_outcomes(
    position: DataFrame,
    keys: Sequence[str],
    scenarios: Sequence[Markdown] = MARKDOWNS,
    years: int = 3,
    holding_rate: float = HOLDING_RATE,
) -> DataFrame:
    """Project net cash over ``years`` for each valued :func:`stock_position` and scenario.

    Holding cost is charged on the mean of the opening and closing value. ``markdown_loss`` is
    informational: ``recovered`` is already net of it, so ``net_cash`` does not subtract it again.
    """
    units = col("units")
    unit_cost = col("unit_cost")
    units_sold = least(col("monthly_sold") * col("speed") * (12 * years), units)
    sold_value = units_sold * unit_cost
    closing_value = (units - units_sold) * unit_cost
    return (
        position.select("*", explode_records(map(asdict, scenarios)))
        .select(
            *keys,
            "scenario",
            "units",
            "capital",
            "unit_cost",
            "monthly_sold",
            (sold_value * (1 - col("markdown"))).alias("recovered"),
            (sold_value * col("markdown")).alias("markdown_loss"),
            ((col("capital") + closing_value) / 2 * holding_rate * years).alias(
                "holding_cost"
            ),
        )
        .withColumn("net_cash", col("recovered") - col("holding_cost"))
    )


def depletion_curve(
    position: DataFrame,
    keys: Sequence[str],
    scenarios: Sequence[Markdown] = MARKDOWNS,
    months: int = 36,
) -> DataFrame:
    """Project the remaining units by month for each :func:`stock_position` and scenario."""
    projected_units = col("units") - col("monthly_sold") * col("speed") * col(
        "months_ahead"
    )
    remaining = F.round(greatest(projected_units, lit(0.0)), 4).alias("remaining")
    return (
        position.select("*", explode_records(map(asdict, scenarios)))
        .withColumn("months_ahead", explode(sequence(lit(0), lit(months))))
        .select(*keys, "scenario", "months_ahead", remaining)
    )
