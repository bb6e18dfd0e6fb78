"""Write streams to tables with checkpointing, so queries can stop and resume at any point.

Each run processes all available data in bounded micro-batches and then terminates. Rerun with the
same base directory, for example from a scheduler, to process newly arrived data.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillbook.sources.filesystem import exists, join_path
from tillbook.sources.sinks import overwrite_table
from tillbook.streaming.keyed_table import KeyedTable


def upsert_stream(
    agg_df: DataFrame, key_cols: Sequence[str], base_dir: str, name: str
) -> DataFrame:
    """Upsert the rows of a streaming aggregate into the table ``name``, and return that table."""
    table = KeyedTable(
        agg_df.sparkSession, join_path(base_dir, name), agg_df.schema, key_cols
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still be evaluated, or Spark will not commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    _run_query(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        base_dir,
        name,
    )
    return table.read()


def append_stream(
    events: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    base_dir: str,
    name: str,
) -> DataFrame:
    """Transform each micro-batch, append it to the table ``name``, and return that table.

    Each batch overwrites its own partition of the Parquet table, so replays are idempotent.
    """
    spark = events.sparkSession
    path = join_path(base_dir, name)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        overwrite_table(transform(batch_df), path, f"batch={batch_id}")

    process_batches(events, append_batch, base_dir, name)
    if not exists(spark, path):
        return transform(spark.createDataFrame([], events.schema))
    return spark.read.parquet(path).drop("batch")


def process_batches(
    events: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    base_dir: str,
    name: str,
) -> None:
    """Call ``batch_handler`` with each micro-batch and its ID. The last batch may be replayed."""
    _run_query(events.writeStream.foreachBatch(batch_handler), base_dir, name)


def _run_query(writer: DataStreamWriter, base_dir: str, name: str) -> None:
    checkpoint_dir = join_path(base_dir, "_checkpoints", name)
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
