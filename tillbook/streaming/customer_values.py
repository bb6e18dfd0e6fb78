"""Customer lifetime value and cohort, maintained incrementally from batches of orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.arithmetic import as_double
from tillbook.operators.customers import customer_values, merge_histories
from tillbook.operators.joins import Dimension, join_dimensions
from tillbook.sources.workspace import materialize
from tillbook.streaming.keyed_table import KeyedTable

_SCHEMA = (
    "customer_id bigint, lifetime_orders bigint, lifetime_spend decimal(38,4), "
    "first_order_date date, first_order_id bigint, cohort string"
)


class CustomerValueTable:
    """A persisted table equivalent to ``customer_values`` over all orders merged so far.

    Batches may arrive out of order; one with an earlier first order updates the customer's cohort.
    Each order must arrive in exactly one batch with all its lines. Lines whose order is not in the
    batch are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, StructType.fromDDL(_SCHEMA), ["customer_id"]
        )

    def merge(
        self, batch_id: int | str, orders_df: DataFrame, items_df: DataFrame
    ) -> None:
        """Upsert the batch's customers, skipping the batch if it has already been applied."""
        if self._table.has_batch(batch_id):
            return
        # Materialize to get size statistics, so a small batch can be broadcast to avoid a shuffle.
        orders_df = materialize(orders_df)
        batch_items_df = join_dimensions(
            items_df, Dimension(orders_df.select("order_id"), "order_id")
        )
        self._table.merge(
            customer_values(orders_df, batch_items_df), batch_id, merge_histories
        )

    def read(self) -> DataFrame:
        """Return each customer's delivered order count, net spend, first order and cohort."""
        stored_df = self._table.read().drop("first_order_date")
        return stored_df.withColumn("lifetime_spend", as_double("lifetime_spend"))
