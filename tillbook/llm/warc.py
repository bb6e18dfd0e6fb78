"""Write web pages to WARC archives with a capture index, and read them back by URL.

A collection is a folder containing ``archives`` (standard ``.warc.gz`` files with one gzip member
per record) and ``index``. Tasks access it through PyArrow, so it can be stored on a shared disk,
HDFS or an object store. The index is the source of truth: a failed task can leave an orphaned
archive, but never a duplicate index entry.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha1,
    shiftright,
    struct,
    unhex,
)

from tillbook.llm.batches import map_partition_rows
from tillbook.llm.capture_index import (
    CAPTURE_SCHEMA,
    CaptureIndex,
    to_target_uri,
    to_surt_key,
    write_index,
)
from tillbook.llm.member_files import (
    GzipMemberWriter,
    resolve_filesystem,
    read_gzip_member,
)
from tillbook.llm.rows import join_group_aggregate, repartition_by_keys
from tillbook.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from tillbook.sources.filesystem import exists, join_path, qualify_path
from tillbook.sources.workspace import materialize

_RECORDS_SCHEMA = """
    page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string,
    refers_to bigint, refers_to_url string, payload binary
"""
# Records that start in the same 2**_READ_SPAN_BITS-byte span of an archive are read by one task.
_READ_SPAN_BITS = 22


@dataclass(frozen=True)
class ArchiveConfig:
    """Storage layout settings for a collection."""

    min_revisit_bytes: int = 1000
    """Smaller payloads are not deduplicated, since a revisit record would save no space."""
    archive_bytes: int = 1 << 30
    block_lines: int = 1000


class WarcCollection:
    """Reader for the WARC archives and capture ``index`` in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        folder = qualify_path(spark, folder)
        self._archives = join_path(folder, "archives")
        self.index = CaptureIndex(spark, join_path(folder, "index"))

    def read(self, captures: DataFrame) -> DataFrame:
        """Load the records for ``captures`` using range reads. Revisits have no ``payload``."""
        archives_path = self._archives

        def read_records(rows: Iterator[tuple]) -> Iterator[tuple]:
            filesystem, path = resolve_filesystem(archives_path)
            for archive, ranges in groupby(rows, itemgetter(0)):
                with filesystem.open_input_file(f"{path}/{archive}") as file:
                    for _, offset, length in ranges:
                        yield parse_record(read_gzip_member(file, offset, length))

        span = shiftright("offset", _READ_SPAN_BITS)
        ranges = repartition_by_keys(
            captures.select("archive", "offset", "length"), "archive", span
        )
        return map_partition_rows(
            ranges.sortWithinPartitions("archive", "offset"),
            read_records,
            _RECORDS_SCHEMA,
        )

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return (page_id, url, html) for every capture of each ``url``, resolving revisits."""
        records = materialize(self.read(self.index.of_urls(urls)))
        revisits = records.filter("record_type = 'revisit'").drop("payload")
        referenced = self.read(
            self.index.of_urls(revisits.select("refers_to_url").toDF("url"))
        )
        payloads = referenced.select("payload_digest", "payload").dropna().distinct()
        responses = records.filter("record_type = 'response'")
        resolved = responses.unionByName(
            join_group_aggregate(revisits, payloads, "payload_digest")
        )
        return resolved.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )


def write_collection(
    pages: DataFrame,
    folder: str,
    config: ArchiveConfig = ArchiveConfig(),
    captured_at: datetime | None = None,
) -> WarcCollection:
    """Write one record for each row of ``pages`` (page_id, url, html), and index the records.

    Large payloads are deduplicated: the page with the largest id is written as a response and the
    others as revisits. Records are dated ``captured_at``, which defaults to now. Raises
    ``FileExistsError`` if ``folder`` already contains a collection.

    Null html becomes an empty payload, a missing URL becomes ``about:blank``, and null ids sort
    lowest. Duplicate rows each get a record, and all rows tied for the largest id are responses.
    Pages are never truncated. Other columns are ignored, and empty input gives an empty collection.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    archives_path = join_path(folder, "archives")
    index_path = join_path(folder, "index")
    if exists(spark, archives_path) or exists(spark, index_path):
        raise FileExistsError(f"{folder} already holds a collection")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    prepared_pages = _with_revisit_references(pages, config.min_revisit_bytes)
    columns = prepared_pages.columns
    archive_bytes = config.archive_bytes

    def write_archives(rows: Iterator[tuple]) -> Iterator[tuple]:
        page_iter = (dict(zip(columns, row)) for row in rows)
        for first_page in page_iter:
            writer, index_entries = GzipMemberWriter(archives_path), []
            writer.append(build_warcinfo_record(first_page, date))
            for page in chain([first_page], page_iter):
                index_entries.append(
                    (page["key"], *writer.append(build_page_record(page, date)))
                )
                if writer.size >= archive_bytes:
                    break
            filename = writer.finish(".warc.gz")
            yield from (
                (key, filename, offset, length) for key, offset, length in index_entries
            )

    captures = materialize(
        map_partition_rows(prepared_pages, write_archives, CAPTURE_SCHEMA)
    )
    write_index(captures, index_path, config.block_lines)
    return WarcCollection(spark, folder)


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their payloads and, for revisits, the id and URL of the ``original``."""
    payload = coalesce("html", lit("")).cast("binary")
    digest = unhex(sha1(payload)).alias("digest")
    url = to_target_uri(col("url")).alias("url")
    df = pages.select(
        col("page_id").cast("long"), url, payload.alias("payload"), digest
    )
    large_pages = materialize(
        df.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    original = F.max(struct("page_id", "url")).alias("original")
    originals = (
        large_pages.groupBy("digest")
        .agg(original, count("*").alias("n"))
        .filter("n > 1")
    )
    # Join payloads by page: joining on digest alone could be skewed by one very common payload.
    join_key = struct("page_id", "digest").alias("page")
    revisits = materialize(
        join_group_aggregate(large_pages, originals, "digest")
        .filter("NOT page_id <=> original.page_id")
        .select(join_key, "original")
        .distinct()
    )
    joined = df.select("*", join_key).join(revisits, "page", "left").drop("page")
    return joined.withColumn("key", to_surt_key(col("url")))
