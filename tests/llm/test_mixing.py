"""Tests for source mixing: word targets, block scheduling and document sampling."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tillbook.llm.mixing import MixingConfig, assign_cyclic_weights, plan_mix

SMALL_BLOCK_CONFIG = MixingConfig(block_words=16)
# Sorted by code point with nulls last, these sources get weights 1, 2, 3, 1 and 2.
DOC_LENGTHS_BY_SOURCE = {
    "B": [50] * 100,
    "a": [7, 0, 13],
    "é": [40] * 50,
    "😀": [1000],
    None: [30] * 10,
}
ROWS = [
    (doc_id, generate_text(doc_id, size), source)
    for doc_id, (source, size) in enumerate(
        (s, size) for s in DOC_LENGTHS_BY_SOURCE for size in DOC_LENGTHS_BY_SOURCE[s]
    )
]
# Of 8320 words, "a" and null are capped at 60 and 900. The remaining 7360 are split 1 : 3 : 1.
EXPECTED_TARGET_WORDS = {"B": 1472, "a": 60, "é": 4416, "😀": 1472, None: 900}


def build_mix_plan(docs, config=SMALL_BLOCK_CONFIG):
    return plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)), config)


@pytest.fixture(scope="module")
def mix(shuffling_spark):
    return build_mix_plan(documents(shuffling_spark, ROWS))


@pytest.fixture(scope="module")
def schedule(mix):
    return mix.schedule.orderBy("slot", "position").collect()


def test_each_source_meets_its_capped_target(mix):
    allocations = mix.taken().collect()
    words_by_source = Counter()
    assert sorted(row.doc_id for row in allocations) == list(range(len(ROWS)))
    for row in allocations:
        assert row.source_size == sum(DOC_LENGTHS_BY_SOURCE[row.source])
        assert row.target == pytest.approx(EXPECTED_TARGET_WORDS[row.source])
        epochs = EXPECTED_TARGET_WORDS[row.source] // row.source_size
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        words_by_source[row.source] += row.taken
    assert words_by_source == EXPECTED_TARGET_WORDS


def test_slot_assignment_follows_golden_ratio_sequence(schedule):
    remaining_blocks = {
        source: -(-target // 16) for source, target in EXPECTED_TARGET_WORDS.items()
    }
    block_sources = [
        source
        for source in EXPECTED_TARGET_WORDS
        for _ in range(remaining_blocks[source])
    ]
    expected = {}
    for slot in range(2 * len(block_sources)):
        source = block_sources[
            int((slot + 1) * (5**0.5 - 1) / 2 % 1 * len(block_sources))
        ]
        if remaining_blocks[source]:
            expected[slot] = source
            remaining_blocks[source] -= 1
    assert {segment.slot: segment.source for segment in schedule} == expected
    for end in range(1, len(block_sources), 37):
        slot_count = sum(expected.get(slot) == "é" for slot in range(end))
        assert abs(slot_count - end * block_sources.count("é") / len(block_sources)) < 3


def test_blocks_are_packed_with_contiguous_segments(schedule):
    words_by_slot = Counter()
    for segment in schedule:
        assert segment.position == words_by_slot[segment.slot]
        assert segment.first_word + segment.words <= len(
            ROWS[segment.doc_id][1].split()
        )
        words_by_slot[segment.slot] += segment.words
    assert sorted(
        num_words for num_words in words_by_slot.values() if num_words != 16
    ) == [900 % 16, 60 % 16]


def test_mix_is_deterministic_across_partitionings_and_avoids_python_udfs(spark, mix):
    rerun_df = build_mix_plan(documents(spark, ROWS[::-1]).repartition(7)).taken()
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(mix.taken())
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(rerun_df)
    )


def test_applying_a_mix_repeats_whole_documents(shuffling_spark, mix):
    docs = documents(shuffling_spark, ROWS)
    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns
    copy_counts = Counter(collect_sorted_rows(mixed_df, "doc_id", "text", "source"))
    assert set(copy_counts) <= set(ROWS) and max(copy_counts.values()) == 3
    for source, target in EXPECTED_TARGET_WORDS.items():
        num_words = sum(
            len(row[1].split()) * n
            for row, n in copy_counts.items()
            if row[2] == source
        )
        assert abs(num_words - target) <= max(DOC_LENGTHS_BY_SOURCE[source]) / 2


def test_edge_case_rows_are_treated_as_separate_documents(spark):
    rows = [(1, "a\tb\vc\N{NO-BREAK SPACE}d", "x")] * 2 + [
        (None, "e", "x"),
        (2, None, "y"),
    ]
    rows.append((3, "w " * 200_000, "x"))
    result_df = (
        build_mix_plan(documents(spark, rows), MixingConfig())
        .taken()
        .drop("source", "source_size")
    )
    expected = [(1, 3, 200_007, 3)] * 2 + [(None, 1, 200_007, 1), (2, 0, 0, 0)]
    assert_same_rows(result_df.collect(), [*expected, (3, 200_000, 200_007, 200_000)])


def test_excludes_sources_without_weight_and_enforces_epoch_cap(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c " * 50, "y"), (3, "d", "z")])
    weights = spark.createDataFrame(
        [("x", 1.0), ("z", 0.0)], "source string, weight double"
    )
    assert collect_sorted_rows(plan_mix(docs, weights).taken(), "doc_id", "taken") == [
        (1, 6),
        (2, 0),
        (3, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, " ", "x")]])
def test_empty_or_blank_input_produces_empty_mix(spark, rows):
    mix = build_mix_plan(documents(spark, rows))
    assert mix.schedule.isEmpty() and mix.taken().where(
        col("taken") == 0
    ).count() == len(rows)
