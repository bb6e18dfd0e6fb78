"""Tests for WARC archives and their capture index. All pages are synthetic."""

import gzip
import hashlib

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from tests.llm.corpora import create_corpus_df, generate_text, write_corpus
from tests.support import assert_same_rows, collect_sorted_rows, read_output_table
from tillbook.llm import jobs
from tillbook.llm.capture_index import search_shard, to_surt_key
from tillbook.llm.member_files import GzipMemberWriter
from tillbook.llm.warc import ArchiveConfig, WarcCollection, write_collection
from tillbook.llm.warc_records import build_page_record, parse_record

SMALL_ARCHIVE_CONFIG = ArchiveConfig(archive_bytes=20_000, block_lines=7)
HOT_URL = "https://www.hot.example.org/"
PAGES = [
    *(
        (n, f"http://s{n % 5}.example.com/p/{n}", f"<p>{generate_text(n, n)}</p>")
        for n in range(200)
    ),
    *((n, HOT_URL, "é" * 500) for n in range(200, 300)),
    (300, "http://example.com/small", "é" * 499),
    (301, "http://notexample.com/small", "é" * 499),
    (302, None, None),
    (303, "http://a.org/x y\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n\0"),
    (304, "http://a.org/😀", generate_text(0, 200_000)),
]


def create_pages_df(spark, rows):
    return create_corpus_df(spark, "pages", "page_id url html", rows)


@pytest.fixture(scope="module")
def folder(shuffling_spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("a collection")
    write_collection(
        create_pages_df(shuffling_spark, PAGES), str(output_dir), SMALL_ARCHIVE_CONFIG
    )
    return output_dir


def test_job_matches_reference_sql(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=("page_id url html", PAGES))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(
            (jobs.SQL_FOLDER / "archived_pages.sql").read_text()
        ).fetchall()
    assert_same_rows(jobs.archived_pages(spark, data_dir).collect(), expected)
    assert sum(row[4] == 299 for row in expected) == 99


def test_all_pages_round_trip(spark, folder):
    fetched_df = WarcCollection(spark, folder).fetch(create_pages_df(spark, PAGES))
    assert collect_sorted_rows(fetched_df, "page_id", "html") == [
        (n, html or "") for n, _, html in PAGES
    ]


def test_archives_are_sequentially_readable_with_standard_gzip(folder):
    archives = list((folder / "archives").iterdir())
    record_types = []
    for archive in archives:
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (version, remaining[length : length + 4]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            record_types.append(fields["WARC-Type"])
            remaining = remaining[length + 4 :]
    assert len(archives) > 3
    assert [*map(record_types.count, ("warcinfo", "response", "revisit"))] == [
        len(archives),
        206,
        99,
    ]


def test_lookups_by_url_and_by_domain(spark, folder):
    collection = WarcCollection(spark, folder)

    def read_page_ids(captures_df):
        return [
            page_id
            for (page_id,) in collect_sorted_rows(
                collection.read(captures_df), "page_id"
            )
        ]

    urls = [
        "HTTPS://S2.example.com:443/p/7#top",
        "http://hot.example.org",
        "http://zz.zz/",
        "0",
    ]
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    assert read_page_ids(collection.index.of_urls(urls_df)) == [7, *range(200, 300)]
    domains_df = spark.createDataFrame(
        [("example.com",), ("s1.example.com",)], "domain string"
    )
    assert read_page_ids(collection.index.of_domains(domains_df)) == [*range(200), 300]


def test_lookup_reads_only_shard_directory_and_one_block(spark, folder):
    key, read_sizes = "com,example,s2)/p/7", []
    key_in_range = lit(key).between(col("first"), col("last"))
    _, _, shard_name, offset, length = (
        read_output_table(spark, folder, "index/shards").filter(key_in_range).first()
    )

    class SpyFile:
        def read_at(self, size, start):
            read_sizes.append(size)
            return pa.OSFile(str(folder / "index" / shard_name)).read_at(size, start)

    assert [
        row[0] for row in search_shard(SpyFile(), offset, length, [(key, key)])
    ] == [key]
    assert len(read_sizes) == 2


def test_surt_keys_reverse_host_labels(spark):
    expected_keys = {
        "https://user@WWW.Shop.example.org:8080/A?b=1#c": "org,example,shop):8080/A?b=1",
        "http://example.org:80": "org,example)/",
        "example.org/a b": "org,example)/a%20b",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert (
        dict(urls_df.select("url", to_surt_key(urls_df.url)).collect()) == expected_keys
    )


def test_writes_pages_with_null_and_duplicate_ids(spark, tmp_path):
    rows = [
        (None, HOT_URL, "x" * 1000),
        (2, HOT_URL, "x" * 1000),
        (2, HOT_URL, "x" * 1000),
        (0, HOT_URL, ""),
    ]
    pages_df = create_pages_df(spark, rows)
    collection = write_collection(pages_df, tmp_path)
    records_df = collection.read(collection.index.of_urls(pages_df))
    assert collect_sorted_rows(records_df, "page_id", "record_type", "refers_to") == [
        (0, "response", None),
        (2, "response", None),
        (2, "response", None),
        (None, "revisit", 2),
    ]
    with pytest.raises(FileExistsError):
        write_collection(pages_df, tmp_path)


def test_empty_input_writes_empty_collection(spark, tmp_path):
    assert (
        write_collection(create_pages_df(spark, []), tmp_path)
        .fetch(create_pages_df(spark, PAGES))
        .isEmpty()
    )


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise RuntimeError("This task fails on purpose")

    pages_df = create_pages_df(spark, PAGES[:30])
    collection = write_collection(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema), tmp_path
    )
    assert collection.index.of_urls(pages_df).count() == 30


def test_file_commit_is_atomic_and_idempotent(tmp_path):
    writers = [GzipMemberWriter(f"file:{tmp_path}") for _ in range(3)]
    for writer in writers:
        writer.append(b"record")
    assert writers[0].finish(".gz") == writers[1].finish(".gz")
    assert len(list(tmp_path.glob("[!.]*"))) == 1


def test_rejects_corrupt_payload():
    page = {"page_id": 1, "url": HOT_URL, "payload": b"good", "original": None}
    record = build_page_record(
        page | {"digest": hashlib.sha1(b"good").digest()}, "2020-01-01T00:00:00Z"
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"good", b"evil"))
