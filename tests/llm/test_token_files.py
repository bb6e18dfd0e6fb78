"""Test token files against direct tokenizer output and an independent Parquet reader."""

import os
import random
import struct
import zlib
from itertools import accumulate, chain

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents, generate_text
from tests.support import get_physical_plan, collect_sorted_rows
from tillbook.llm import token_encoding
from tillbook.llm.jobs import get_default_tokenizer_path
from tillbook.llm.token_files import TokenFiles, TokenLayout, write_token_files

TEXT_FRAGMENTS = [
    *" \n\t\r\v\f\x1c\x85\xa0.,!'7aJΣİ😀漢\0",
    "'s",
    "Word",
    "́",
    "̌",
    "<|endoftext|>",
]
SMALL_PAGE_LAYOUT = TokenLayout(
    row_group_bytes=16 << 10, page_bytes=4 << 10, page_rows=10
)


def generate_edge_case_texts(count):
    rng = random.Random(0)
    return [
        None,
        "",
        " ",
        *("".join(rng.choices(TEXT_FRAGMENTS, k=n % 25)) for n in range(count)),
    ]


TEXTS = [
    *generate_edge_case_texts(200),
    *(generate_text(n, 300) for n in range(600)),
    generate_text(0, 100_000),
]


def reference_token_ids(texts, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or get_default_tokenizer_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


@pytest.fixture(scope="module")
def expected():
    return reference_token_ids(TEXTS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    session = spark.newSession()
    output_dir = tmp_path_factory.mktemp("tokens")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = documents(session, enumerate(TEXTS))
    write_token_files(
        docs_df, output_dir, get_default_tokenizer_path(), 2, SMALL_PAGE_LAYOUT
    )
    return output_dir


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(token_encoding, "_REMEMBERED_WORDS", 2000)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = generate_edge_case_texts(4000)
    encoder = token_encoding.Encoder(tokenizer_path)
    batch_ranges = [(0, 2), (2, 3), (3, 900), (900, 2500), (2500, None)]
    encoded_batches = [
        encoder.encode(pa.array(texts)[start:stop], 2).to_pylist()
        for start, stop in batch_ranges
    ]
    assert list(chain(*encoded_batches)) == reference_token_ids(texts, tokenizer_path)


def test_token_ids_offsets_and_checksums_round_trip(spark, folder, expected):
    files = TokenFiles(spark, folder)
    offsets = accumulate(map(len, expected), initial=0)
    expected_rows = [
        (n, start, len(ids), ids)
        for n, (ids, start) in enumerate(zip(expected, offsets))
    ]
    assert collect_sorted_rows(files.documents()) == expected_rows
    expected_checksums = [
        (*row[:3], zlib.crc32(struct.pack(f"<{row[2]}I", *row[3])))
        for row in expected_rows
    ]
    assert collect_sorted_rows(files.checksums()) == expected_checksums


def test_files_are_ordered_encoded_and_indexed(folder):
    files = [pq.ParquetFile(path) for path in sorted(folder.glob("tokens/*.parquet"))]
    doc_ids = chain(*(file.read(["doc_id"])["doc_id"].to_pylist() for file in files))
    assert len(files) > 1 and list(doc_ids) == list(range(len(TEXTS)))
    assert max(file.num_row_groups for file in files) > 1
    doc_id_column, *_, tokens_column = map(
        files[-2].metadata.row_group(0).column, range(5)
    )
    assert (
        "DELTA_BINARY_PACKED" in doc_id_column.encodings
        and "RLE_DICTIONARY" in tokens_column.encodings
    )
    assert doc_id_column.has_column_index and tokens_column.has_offset_index


def test_reads_use_predicate_pushdown_and_column_pruning(spark, folder):
    tokens_df = TokenFiles(spark, folder).documents()
    assert "EqualTo(doc_id,300)" in get_physical_plan(tokens_df.filter("doc_id = 300"))
    assert "ids" not in get_physical_plan(
        tokens_df.select("start", "n_tokens")
    ).replace(folder.name, "")


@pytest.mark.parametrize(
    "start, stop", [(0, 1), (5000, 5001), (777, 300_000), (10**9, 10**9 + 5)]
)
def test_token_range_returns_requested_slice(spark, folder, expected, start, stop):
    chunks = collect_sorted_rows(
        TokenFiles(spark, folder).token_range(start, stop), "start", "ids"
    )
    assert (
        list(chain(*(ids for _, ids in chunks))) == list(chain(*expected))[start:stop]
    )


def test_writes_rows_with_null_and_duplicate_ids(spark, tmp_path):
    docs_df = documents(spark, [(1, "a"), (None, "b"), (1, "a")])
    files = write_token_files(docs_df, tmp_path, get_default_tokenizer_path(), 2)
    assert collect_sorted_rows(files.checksums(), "doc_id", "start") == [
        (1, 2),
        (1, 4),
        (None, 0),
    ]


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, tmp_path):
    # The input is intentionally invalid UTF-8.
    corrupt_df = spark.createDataFrame(
        [(1, b"caf\xe9 au lait")], "doc_id long, raw binary"
    )
    docs_df = corrupt_df.withColumn("text", corrupt_df.raw.cast("string"))
    files = write_token_files(docs_df, tmp_path, get_default_tokenizer_path(), 2)
    assert [files.documents().first().ids] == reference_token_ids(
        ["caf\N{REPLACEMENT CHARACTER} au lait"]
    )


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    files = write_token_files(
        documents(spark, []), tmp_path, get_default_tokenizer_path(), 2
    )
    assert files.checksums().isEmpty() and files.token_range(0, 9).isEmpty()
