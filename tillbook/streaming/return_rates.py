"""Return rates by order month, updated incrementally from returns that may be late or duplicated."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, last_day
from pyspark.sql.types import StructType

from tillbook.functions.arithmetic import coalesce_zero, percent
from tillbook.functions.dates import year_and_month
from tillbook.functions.retail import is_delivered
from tillbook.operators.joins import Dimension, join_dimensions
from tillbook.sources.filesystem import join_path
from tillbook.sources.workspace import materialize
from tillbook.streaming.keyed_table import KeyedTable

_MONTH_KEY = ["year", "month"]
_RETURNS_SCHEMA = "return_id string, order_id bigint, return_date date"
_RATES_SCHEMA = "year int, month int, n_returns bigint, later_returns bigint, orders bigint, return_rate double"


class ReturnRateTables:
    """Maintains ``return_rates`` and ``counted_returns`` in ``base_dir`` for static ``orders``.

    Duplicate returns can arrive at any time, so IDs must be retained indefinitely. They are stored
    in a table because streaming state would grow unbounded on the executors and would shuffle all
    duplicates of a record to one task. Duplicates match on every column, so each batch is
    deduplicated only against stored IDs with the same return dates.
    """

    def __init__(self, orders: DataFrame, base_dir: str):
        def make_table(
            name: str, ddl: str, key_cols: list[str], date_col: str | None
        ) -> KeyedTable:
            path = join_path(base_dir, name)
            return KeyedTable(
                orders.sparkSession, path, StructType.fromDDL(ddl), key_cols, date_col
            )

        self._orders = orders.filter(isnotnull("order_date"))
        self._counted = make_table(
            "counted_returns", _RETURNS_SCHEMA, ["return_id"], "return_date"
        )
        self._rates = make_table("return_rates", _RATES_SCHEMA, _MONTH_KEY, None)

    def read(self) -> DataFrame:
        """Read total returns, later-month returns and the rate for each order month with returns."""
        return self._rates.read()

    def add(self, returns: DataFrame, batch_id: int | str) -> None:
        """Deduplicate and record new returns, then update the rates for their order months."""
        existing = self._counted.matching(
            returns.select("return_id", "return_date").distinct()
        )
        self._counted.upsert(
            returns.distinct().join(existing, "return_id", "left_anti"), batch_id
        )
        # Both writes are idempotent per batch, so a replay recovers from a failure between them.
        self._rates.merge(
            self._monthly(self._counted.written_by(batch_id)),
            batch_id,
            _aggregate_by_month,
        )

    @cached_property
    def _delivered(self) -> DataFrame:
        """Monthly delivered order counts, materialized once per run and reused across batches."""
        orders_by_month = self._orders.filter(is_delivered()).groupBy(
            year_and_month("order_date")
        )
        return materialize(orders_by_month.count())

    def _monthly(self, returns: DataFrame) -> DataFrame:
        return (
            join_dimensions(
                returns,
                Dimension(self._orders.select("order_id", "order_date"), "order_id"),
            )
            .groupBy(year_and_month("order_date"))
            .agg(
                count("*").alias("n_returns"),
                count_if(col("return_date") > last_day("order_date")).alias(
                    "later_returns"
                ),
            )
            .join(self._delivered, _MONTH_KEY, "left")
            .select(
                *_MONTH_KEY,
                "n_returns",
                "later_returns",
                coalesce_zero("count").alias("orders")
            )
            .withColumn("return_rate", percent("n_returns", "orders"))
        )


def _aggregate_by_month(months: DataFrame) -> DataFrame:
    return months.groupBy(_MONTH_KEY).agg(
        F.sum("n_returns").alias("n_returns"),
        F.sum("later_returns").alias("later_returns"),
        F.max("orders").alias("orders"),
        percent(F.sum("n_returns"), F.max("orders")).alias("return_rate"),
    )
