"""Forecast drift per store, maintained incrementally from batches of daily sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, trunc
from pyspark.sql.types import StructType

from tillbook.functions.arithmetic import as_double, safe_divide
from tillbook.functions.dates import year_and_month
from tillbook.operators.ledger import MEASURES
from tillbook.operators.reshape import explode_records
from tillbook.streaming.keyed_table import KeyedTable

_STORE_MONTH_KEY = ["store_id", "measure", "first_day"]
_SCHEMA = """
    store_id bigint, measure string, first_day date,
    days bigint, actual decimal(38,4), planned double, missed double
"""


class ForecastDriftTable:
    """A persisted table of actual sales versus a fixed forecast, aggregated by store and month.

    Only monthly totals are stored. Cumulative drift is computed at read time, so a late-arriving
    day updates only its own month but restates the drift of every later month.
    """

    def __init__(self, forecast_df: DataFrame, path: str):
        self._plan = forecast_df.withColumnsRenamed(
            {measure: f"planned_{measure}" for measure in MEASURES}
        )
        schema = StructType.fromDDL(_SCHEMA)
        self._table = KeyedTable(
            forecast_df.sparkSession,
            path,
            schema,
            _STORE_MONTH_KEY,
            dated_by="first_day",
        )

    def add(self, sales_df: DataFrame, batch_id: int | str) -> None:
        """Score and merge days with both an actual and a forecast. Idempotent per batch."""
        measure_records = explode_records(
            {
                "measure": measure,
                "days": 1,
                "actual": col(measure),
                "planned": col(f"planned_{measure}"),
            }
            for measure in MEASURES
        )
        scored_df = (
            sales_df.join(self._plan, ["store_id", "date"])
            .select(
                "store_id", trunc("date", "month").alias("first_day"), measure_records
            )
            .withColumn("missed", F.abs(as_double("actual") - col("planned")))
            .filter(isnotnull("missed"))
        )
        self._table.merge(
            _aggregate_by_store_month(scored_df), batch_id, _aggregate_by_store_month
        )

    def read(self) -> DataFrame:
        """Return actuals, forecasts, MAE and cumulative drift per store, measure and month."""
        cumulative_window = Window.partitionBy("store_id", "measure").orderBy(
            "first_day"
        )
        drift = (
            safe_divide(
                F.sum("actual").over(cumulative_window),
                F.sum("planned").over(cumulative_window),
            )
            - 1
        )
        return self._table.read().select(
            "store_id",
            "measure",
            *year_and_month("first_day"),
            "days",
            as_double("actual"),
            "planned",
            safe_divide("missed", "days").alias("mae"),
            drift.alias("drift"),
        )


def _aggregate_by_store_month(scored: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("days", "actual", "planned", "missed")]
    return scored.groupBy(_STORE_MONTH_KEY).agg(*sums)
