"""Daily sales per store, updated incrementally from batches of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StructType

from tillbook.functions.arithmetic import as_double, total
from tillbook.functions.retail import gross_amount, line_cost
from tillbook.operators.joins import Dimension, join_dimensions
from tillbook.operators.profit import unit_cost_dimension
from tillbook.streaming.keyed_table import KeyedTable

_STORE_DAY_KEY = ["store_id", "date"]
_SCHEMA = "store_id bigint, date date, lines bigint, revenue decimal(38,4), cogs decimal(38,4)"


class DailyStoreSalesTable:
    """Persisted order line totals, keyed by the store and order date from static ``orders``.

    Lines can arrive arbitrarily late, so daily totals are never final. They are stored only in the
    table, because streaming state would grow with every store and date.
    """

    def __init__(self, orders: DataFrame, products: DataFrame, path: str):
        dated_orders = orders.filter(isnotnull("order_date")).withColumnRenamed(
            "order_date", "date"
        )
        self._orders = Dimension(
            dated_orders.select("order_id", *_STORE_DAY_KEY), "order_id"
        )
        self._costs = unit_cost_dimension(products)
        schema = StructType.fromDDL(_SCHEMA)
        self._table = KeyedTable(
            orders.sparkSession, path, schema, _STORE_DAY_KEY, dated_by="date"
        )

    def add(self, items: DataFrame, batch_id: int | str) -> None:
        """Merge order lines into the daily totals, unless the batch was already applied."""
        measures = {"lines": lit(1), "revenue": gross_amount(), "cogs": line_cost()}
        enriched_items = join_dimensions(items, self._orders, self._costs).withColumns(
            measures
        )
        self._table.merge(
            _aggregate_by_store_day(enriched_items), batch_id, _aggregate_by_store_day
        )

    def read(self) -> DataFrame:
        """Return the line count, pre-discount revenue and cost of goods sold per store and date."""
        return self._table.read().select(
            *_STORE_DAY_KEY, "lines", as_double("revenue"), as_double("cogs")
        )


def _aggregate_by_store_day(amounts: DataFrame) -> DataFrame:
    sum_exprs = [
        total(col_name).alias(col_name) for col_name in ("lines", "revenue", "cogs")
    ]
    return amounts.groupBy(_STORE_DAY_KEY).agg(*sum_exprs)
