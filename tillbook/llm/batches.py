"""Helpers for applying Python functions to text in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Batch functions use tens of bytes per character and run fastest when that fits in the CPU cache.
_MAX_SLICE_BYTES = 1 << 18
_MAX_SLICE_ROWS = 512
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless it is already configured for the session.

    By default a text batch takes tens of megabytes, and each task holds several copies off-heap,
    where Spark neither tracks nor spills them.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object using cloudpickle, so executors do not need this package installed."""
    pickled = cloudpickle.dumps(value)

    class CloudpickleWrapper:
        def __reduce__(self):
            return cloudpickle.loads, (pickled,)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 with U+FFFD and nulls with empty strings.

    Spark strings can hold arbitrary bytes, and crawled text contains some that Python can't decode.
    """
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = _MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield contiguous row slices of at most ``max_bytes``, not counting each slice's first row."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1) // max_bytes
    )
    offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(*bounds) for bounds in pairwise(offsets))


def apply_text_udf(
    batch_fn: Callable[..., Sequence | pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``batch_fn(texts, *extra_cols)`` as an Arrow UDF with SQL type ``return_type``.

    ``batch_fn`` receives one list per column and returns one value per row. Null texts are passed
    as empty strings and invalid UTF-8 bytes as U+FFFD. Texts are never split or truncated.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_batch_slices(columns[0]):
                values = batch_fn(
                    *(column[row_slice].to_pylist() for column in columns)
                )
                yield pa.array(values, arrow_type)

    input_cols = (sanitize_utf8(text), *extra_cols)
    input_struct = struct(
        *(column.alias(f"_{i}") for i, column in enumerate(input_cols))
    )
    # Mark the UDF nondeterministic so the optimizer doesn't copy it into each filter on its result.
    return arrow_udf(run, spark_type).asNondeterministic()(input_struct)


def map_partition_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``partition_fn`` as tuples, for row-by-row processing."""
    limit_arrow_batch_size(df.sparkSession)
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_SLICE_ROWS):
                chunk = batch.slice(start, _MAX_SLICE_ROWS)
                yield from zip(*(column.to_pylist() for column in chunk.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(partition_fn(iter_rows(batches)))
        while chunk := list(islice(results, _MAX_SLICE_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return df.mapInArrow(run, spark_type)
