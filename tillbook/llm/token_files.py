"""Store token ids in a Parquet dataset that supports reads by document or token range.

A dataset directory contains two tables:

``tokens``
    One row per document, with its token ids in a list column. Each file is a shard containing a
    range of documents in ascending id order. Token ids are dictionary-encoded and the ascending
    columns are delta-encoded. Row groups are bounded, pages are small and every column has a page
    index, so a filter on document id or offset decodes only the pages it needs.
``shards``
    One row per shard, with its global token offset. This table is written last.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillbook.llm.batches import (
    limit_arrow_batch_size,
    broadcast_with_code,
    sanitize_utf8,
    iter_batch_slices,
)
from tillbook.llm.token_encoding import Encoder
from tillbook.sources.filesystem import escape_glob, join_path

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, documents bigint, shard_tokens bigint, shard_start bigint"
_BYTES_PER_CALL = 8 << 20
_MAX_BROADCAST_SHARDS = 1_000_000


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout settings for token files. Smaller pages make selective reads cheaper."""

    row_group_bytes: int = 32 << 20
    page_bytes: int = 128 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int]:
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": "true",
            "parquet.dictionary.page.size": 2 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 4,
            "parquet.page.size.row.check.max": 64,
        }


class TokenFiles:
    """Reader for the token dataset at ``path``. The ``start`` column is a global token offset."""

    def __init__(self, spark: SparkSession, path: str):
        self._tokens = _read_table(spark, path, "tokens", _TOKENS_SCHEMA)
        self.shards = _read_table(spark, path, "shards", _SHARDS_SCHEMA)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids``. Id filters prune pages."""
        return self._placed(self._tokens).select("doc_id", "start", "n_tokens", "ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the token ``ids`` in the global range ``start:stop``, one row per document."""
        low = col("shard_start")
        high = col("shard_start") + col("shard_tokens")
        overlapping = self.shards.filter((low < stop) & (high > start))
        shard_key = struct("shard", "shard_start")
        first, last = (
            key or (-1, 0)
            for key in overlapping.agg(F.min(shard_key), F.max(shard_key)).first()
        )
        shard, offset = col("shard"), col("offset")
        preceding = self._tokens.filter(
            (shard == first[0]) & (offset <= start - first[1])
        )
        first_offset = preceding.agg(F.max(offset)).first()[0] or 0
        df = self._tokens.filter(
            shard.between(first[0], last[0])
            & ((shard > first[0]) | (offset >= first_offset))
            & ((shard < last[0]) | (offset < stop - last[1]))
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice("ids", slice_start - col("start") + 1, length).alias("ids")
        return (
            self._placed(df)
            .filter(length > 0)
            .select("doc_id", slice_start.alias("start"), ids)
        )

    def checksums(self) -> DataFrame:
        """Return each document's position and the CRC-32 of its ids as little-endian int32."""

        def compute_checksums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
                crcs = [
                    zlib.crc32(ids[a:b])
                    for a, b in pairwise(batch["ids"].offsets.to_pylist())
                ]
                yield batch.drop_columns("ids").append_column(
                    "ids_crc32", pa.array(crcs, "int64")
                )

        limit_arrow_batch_size(self._tokens.sparkSession)
        df = self._tokens.mapInArrow(
            compute_checksums,
            _TOKENS_SCHEMA.replace("ids array<int>", "ids_crc32 long"),
        )
        return self._placed(df).select("doc_id", "start", "n_tokens", "ids_crc32")

    def _placed(self, df: DataFrame) -> DataFrame:
        shard_starts = self.shards.select("shard", "shard_start")
        if shard_starts.count() <= _MAX_BROADCAST_SHARDS:
            shard_starts = broadcast(shard_starts)
        start = col("shard_start") + col("offset")
        return df.join(shard_starts, "shard").withColumn("start", start)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    layout: TokenLayout = TokenLayout(),
) -> TokenFiles:
    """Tokenize each row's full ``text``, append ``eos_id`` and write in ``doc_id`` order.

    ``path`` must not already contain a dataset. Executors do not need the tokenizer file.

    A null or empty text produces only ``eos_id``, and invalid UTF-8 bytes are replaced with U+FFFD.
    Null ids sort first, and rows that share an id are all written, ordered by a hash of their text.
    Other columns are ignored, and empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    # Workers reuse broadcast values, so the encoder's word cache persists across tasks.
    encoder = broadcast_with_code(spark, Encoder(tokenizer_file))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for rows in iter_batch_slices(batch["text"], _BYTES_PER_CALL):
                ids = encoder.value.encode(batch["text"][rows], eos_id)
                offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "shard": np.full(len(ids), shard, np.int32),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids,
                    }
                )
            pa.default_memory_pool().release_unused()

    # Sort first: range partitioning samples its input, which would otherwise be encoded twice.
    texts = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    texts = texts.orderBy("doc_id", "tie").withColumn(
        "text", sanitize_utf8(col("text"))
    )
    tokens = texts.mapInArrow(encode_partition, _TOKENS_SCHEMA)
    tokens.write.options(**layout.writer_options()).parquet(join_path(path, "tokens"))
    totals = count("*").alias("documents"), F.sum("n_tokens").alias("shard_tokens")
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shards = (
        _read_table(spark, path, "tokens", _TOKENS_SCHEMA).groupBy("shard").agg(*totals)
    )
    shards.withColumn("shard_start", shard_start).write.parquet(
        join_path(path, "shards")
    )
    return TokenFiles(spark, path)


def _read_table(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(join_path(path, table)))
