"""Tests for word hashing, batching and connected components against reference implementations."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import reference_connected_components
from tests.support import collect_sorted_rows
from tillbook.llm.batches import apply_text_udf, iter_batch_slices
from tillbook.llm.components import connected_components, find_local_roots
from tillbook.llm.words import CodePointBatch, is_visible, rolling_hashes


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aAbé😀\0 \n\t\N{NO-BREAK SPACE}", max_size=20), min_size=1, max_size=5
    )
)
def test_words_match_str_split_and_hashes_are_batch_independent(texts):
    words = CodePointBatch(texts).words(is_visible)
    hash_by_word = {}
    for text, word_slice in zip(texts, words.by_text()):
        assert [
            text[a:b] for a, b in zip(words.starts[word_slice], words.ends[word_slice])
        ] == text.split()
        for word, word_hash in zip(text.lower().split(), words.hashes[word_slice]):
            assert word_hash == CodePointBatch([word]).words(is_visible).hashes[0]
            hash_by_word[word] = word_hash
    assert len(set(hash_by_word.values())) == len(hash_by_word)


def test_rolling_hashes_match_iff_windows_are_equal():
    values = np.random.default_rng(0).integers(1, 3, 200).astype(np.uint64)
    windows = [tuple(values[n : n + 4]) for n in range(197)]
    assert (
        len({*zip(windows, rolling_hashes(values, 4))})
        == len({*rolling_hashes(values, 4)})
        == 16
    )
    assert len(rolling_hashes(values[:3], 4)) == 0


def test_batch_slices_cover_all_rows_without_splitting_long_texts():
    texts = pa.array(["a" * 3, None, "b" * 100, "", "c" * 6, "d" * 6])
    assert [
        row
        for batch_slice in iter_batch_slices(texts, 10)
        for row in range(6)[batch_slice]
    ] == list(range(6))
    assert len(list(iter_batch_slices(texts, 10))) > 2 and not list(
        iter_batch_slices(texts[:0])
    )


def test_text_udf_decodes_invalid_utf8_as_replacement_characters(spark):
    # The input is deliberately invalid UTF-8.
    malformed_df = spark.createDataFrame([(b"caf\xe9 au lait",)], "raw binary")
    text_col = apply_text_udf(
        lambda texts: texts, "string", malformed_df.raw.cast("string")
    )
    assert collect_sorted_rows(malformed_df.select(text_col)) == [
        ("caf\N{REPLACEMENT CHARACTER} au lait",)
    ]


def test_connected_components_match_reference_on_chain_star_and_random_edges(
    shuffling_spark,
):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((399, n) for n in range(100, 300)),
        (5, 5),
        (399, 100),
    ]
    edges += [(rng.randrange(300, 399), rng.randrange(300, 399)) for _ in range(60)]
    expected = reference_connected_components(range(400), edges)
    assert find_local_roots(400, *np.array(edges).T).tolist() == list(expected.values())
    components_df = connected_components(
        shuffling_spark.createDataFrame(edges, "a long, b long")
    )
    assert collect_sorted_rows(components_df) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]
