"""Tests for greedy string tiling and contamination detection, using synthetic benchmark items."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, create_corpus_df, generate_text, words
from tests.support import collect_sorted_rows
from tillbook.llm.decontamination import drop_contaminated, detect_contamination
from tillbook.llm.string_tiling import find_greedy_tiles

TOKEN_LIST_STRATEGY = st.lists(st.integers(1, 3), max_size=45)
BENCHMARK_ITEM_WORDS = words(0, 30)


def reference_greedy_tiles(pattern, text, min_match):
    """Find tiles by repeatedly taking the longest common run of unmarked tokens."""
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(p, t):
        is_match = [a is not None and a == b for a, b in zip(pattern[p:], text[t:])]
        return [*is_match, False].index(False)

    while True:
        candidates = [
            (-get_match_length(p, t), p, t)
            for p in range(len(pattern))
            for t in range(len(text))
        ]
        neg_length, p, t = min(candidates, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        tiles.append((p, t, -neg_length))
        pattern[p : p - neg_length] = text[t : t - neg_length] = [None] * -neg_length


def create_benchmark_df(spark, rows):
    return create_corpus_df(spark, "benchmark", "item_id text", rows)


@settings(deadline=None, database=None, max_examples=300)
@given(TOKEN_LIST_STRATEGY, TOKEN_LIST_STRATEGY, st.integers(1, 5))
def test_greedy_tiles_match_reference(pattern, text, min_match):
    actual = find_greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == reference_greedy_tiles(pattern, text, min_match)


def test_detects_full_reordered_and_partial_contamination(shuffling_spark):
    def join_item_spans(*spans):
        return " FILLER, ".join(" ".join(BENCHMARK_ITEM_WORDS[a:b]) for a, b in spans)

    texts = [
        f"😀 {join_item_spans((0, 30)).upper()}! {generate_text(5)}",
        join_item_spans((20, 30), (0, 10), (10, 20)),
        join_item_spans((0, 15)),
        join_item_spans((0, 14)),
        join_item_spans((0, 10), (0, 10), (0, 10)),
        join_item_spans(*((n, n + 4) for n in range(0, 28, 4))),
        generate_text(6, 200_000) + " " + join_item_spans((3, 30)),
    ]
    docs = documents(shuffling_spark, enumerate(texts))
    actual = collect_sorted_rows(
        detect_contamination(
            docs,
            create_benchmark_df(shuffling_spark, [(7, " ".join(BENCHMARK_ITEM_WORDS))]),
        )
    )
    assert [row[4] for row in actual] == pytest.approx([1, 1, 0.5, 0, 0, 0, 0.9])
    assert [row[1:4] for row in actual[2:4]] == [(True, 1, 7), (False, 0, None)]
    assert (
        actual[0][5] == [(2, 2 + len(join_item_spans((0, 30))), 30)]
        and len(actual[1][5]) == 3
    )


def test_shared_template_causes_no_false_positives_or_negatives(spark):
    template = "which of the following statements is true"
    items = [(n, f"{template} {generate_text(n, 13)}") for n in range(40)] + [
        (40, f"{template} today")
    ]
    rows = [
        (1, f"{template} {generate_text(3, 3)}"),
        (2, f"{generate_text(9, 5)} but {template}"),
        (3, template),
    ]
    result_df = detect_contamination(
        documents(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_items", "item_id") == [
        (1, 2, 40),
        (2, 2, 40),
        (3, 1, 40),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item_text = " ".join(BENCHMARK_ITEM_WORDS)
    benchmark = create_benchmark_df(
        spark, [(2, item_text), (1, item_text + "."), (3, None), (4, ""), (5, "ka re")]
    )
    rows = [
        (1, item_text),
        (1, item_text),
        (1, "ka re"),
        (None, item_text),
        (None, "clean"),
        (2, None),
        (3, ""),
    ]
    docs = documents(spark, rows)
    contaminated_df = detect_contamination(docs, benchmark).filter("contaminated")
    assert collect_sorted_rows(contaminated_df, "doc_id", "n_items", "item_id") == [
        (1, 1, 1),
        (1, 1, 1),
        (None, 1, 1),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "ka re"),
        (2, None),
        (3, ""),
        (None, "clean"),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert detect_contamination(
        documents(spark, []), create_benchmark_df(spark, [(1, generate_text(0))])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_text(0))]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
