"""A two-level index from URLs to the byte ranges of their captures.

Captures are sorted by SURT key, which reverses the host labels so that a domain and its subdomains
sort together. The sorted lines are stored in compressed blocks, and a sparse block index records
the first and last key of each block. A lookup binary-searches the block index and reads only the
blocks that may contain its key.

Each sort task writes one shard: a file of blocks followed by their block index. The ``shards``
table is the shard manifest and is written last.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    when,
)

from tillbook.llm.batches import map_partition_rows
from tillbook.llm.member_files import (
    GzipMemberWriter,
    resolve_filesystem,
    read_gzip_member,
)
from tillbook.sources.filesystem import escape_glob, join_path

CAPTURE_SCHEMA = "key string, archive string, offset bigint, length bigint"
_SHARD_SCHEMA = "first string, last string, shard string, offset bigint, length bigint"
_REQUEST_SCHEMA = "shard string, offset bigint, length bigint, low string, high string"
_URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::(?:80|443)\b)?([^#]*)"
)
_MAX_BROADCAST_BYTES = 256 << 20
_MAX_UNICODE_CHAR = "\U0010ffff"


def to_target_uri(url: Column) -> Column:
    """Sanitize a URL for use in a header line. Null or empty URLs become ``about:blank``."""
    sanitized = replace(regexp_replace(url, r"\p{Cntrl}", ""), lit(" "), lit("%20"))
    return when(sanitized != "", sanitized).otherwise("about:blank")


def to_surt_key(url: Column) -> Column:
    """The sort key of a URL: ``https://www.Example.org/a#b`` gives ``org,example)/a``."""
    host, rest = (
        regexp_extract(to_target_uri(url), _URL_PATTERN, group) for group in (1, 2)
    )
    return concat(_to_surt_host(host), lit(")"), when(rest == "", "/").otherwise(rest))


def _to_surt_host(host: Column) -> Column:
    labels = split(regexp_replace(lower(host), r"^www\.|\.$", ""), r"\.")
    return array_join(reverse(labels), ",")


def write_index(captures: DataFrame, index_dir: str, lines_per_block: int) -> None:
    """Index a materialized ``CAPTURE_SCHEMA`` table. A key may span multiple blocks and shards."""

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        writer, block_index = None, []
        while block := list(islice(rows, lines_per_block)):
            writer = writer or GzipMemberWriter(index_dir)
            block_index.append(
                (block[0][0], block[-1][0], *writer.append(_encode_tsv(block)))
            )
        if writer:
            byte_range = writer.append(_encode_tsv(block_index))
            yield block_index[0][0], block_index[-1][1], writer.finish(
                ".cdx.gz"
            ), *byte_range

    shards = map_partition_rows(
        captures.orderBy("key", "archive", "offset"), write_shard, _SHARD_SCHEMA
    )
    shards.write.parquet(join_path(index_dir, "shards"))


class CaptureIndex:
    """Reader for the index in a fully qualified ``index_dir``. Results use ``CAPTURE_SCHEMA``."""

    def __init__(self, spark: SparkSession, index_dir: str):
        self._folder = index_dir
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(
            escape_glob(join_path(index_dir, "shards"))
        )
        size_bytes = shards.agg(
            F.sum(octet_length(concat("first", "last", "shard")))
        ).first()[0]
        if (size_bytes or 0) > _MAX_BROADCAST_BYTES:
            raise ValueError(
                f"{index_dir} has too many shards; write it with fewer partitions"
            )
        self._shards = spark.sparkContext.broadcast(
            sorted(map(tuple, shards.collect()))
        )

    def of_urls(self, urls: DataFrame) -> DataFrame:
        """Return all captures of each ``url``, without duplicates."""
        key = to_surt_key(col("url"))
        return self._between(
            urls.select(key.alias("low")).withColumn("high", col("low"))
        )

    def of_domains(self, domains: DataFrame) -> DataFrame:
        """Return all captures of each ``domain`` and its subdomains, without duplicates."""
        host = _to_surt_host(col("domain"))
        prefixes = explode(array(concat(host, lit(")")), concat(host, lit(","))))
        key_ranges = domains.filter("domain IS NOT NULL").select(prefixes.alias("low"))
        high = concat("low", lit(_MAX_UNICODE_CHAR))
        return self._between(key_ranges.withColumn("high", high)).distinct()

    def _between(self, key_ranges: DataFrame) -> DataFrame:
        index_dir, shards_bc = self._folder, self._shards

        def route_to_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
            for low, high in rows:
                for shard in _find_overlapping_spans(shards_bc.value, low, high):
                    yield *shard[2:], low, high

        def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            filesystem, path = resolve_filesystem(index_dir)
            for (shard, offset, length), requests in groupby(rows, itemgetter(0, 1, 2)):
                with filesystem.open_input_file(f"{path}/{shard}") as file:
                    yield from search_shard(
                        file, offset, length, (row[3:] for row in requests)
                    )

        requests = map_partition_rows(
            key_ranges.distinct(), route_to_shards, _REQUEST_SCHEMA
        ).repartition("shard")
        return map_partition_rows(
            requests.sortWithinPartitions("shard", "low"),
            search_partition,
            CAPTURE_SCHEMA,
        )


def search_shard(
    file: pa.NativeFile,
    index_offset: int,
    index_length: int,
    key_ranges: Iterable[tuple[str, str]],
) -> Iterator[tuple]:
    """Yield the captures in each inclusive key range, given the block index's byte range."""

    @lru_cache(2)
    def read_block(offset: int, length: int) -> list[list[str]]:
        return [
            line.split("\t")
            for line in read_gzip_member(file, offset, length).decode().split("\n")
        ]

    block_index = read_block(index_offset, index_length)
    get_key = itemgetter(0)
    for low, high in key_ranges:
        for _, _, offset, length in _find_overlapping_spans(block_index, low, high):
            block = read_block(int(offset), int(length))
            start = bisect_left(block, low, key=get_key)
            end = bisect_right(block, high, key=get_key)
            for row in block[start:end]:
                yield row[0], row[1], int(row[2]), int(row[3])


def _find_overlapping_spans(
    spans: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Search sorted ``(first_key, last_key, ...)`` spans for those overlapping ``[low, high]``."""
    start = bisect_left(spans, low, key=itemgetter(1))
    return spans[start : bisect_right(spans, high, lo=start, key=itemgetter(0))]


def _encode_tsv(rows: Iterable[tuple]) -> bytes:
    return "\n".join("\t".join(map(str, row)) for row in rows).encode()
