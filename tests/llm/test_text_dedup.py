"""Test DartMinHash and near-duplicate clustering against a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    reference_connected_components,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_sorted_rows
from tillbook.llm import text_dedup
from tillbook.llm.dart_minhash import (
    compute_minhash_signature,
    pairwise_jaccard,
    hash_unit_strips,
)
from tillbook.llm.text_dedup import (
    TextDedupConfig,
    drop_near_duplicates,
    assign_duplicate_classes,
)

HOT_BUCKET_CONFIG = TextDedupConfig(block_words=1500, crowded_classes=2)
ALL_HOT_BUCKETS_CONFIG = TextDedupConfig(block_words=1500, crowded_classes=1)


def weighted_jaccard(a, b):
    return (a & b).total() / (a | b).total()


def reference_duplicate_classes(texts):
    tokenized = [text.lower().split() for text in texts]
    shingles = [Counter(zip(*(words[n:] for n in range(5)))) for words in tokenized]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if weighted_jaccard(shingles[a], shingles[b]) >= 0.8
    ]
    return [
        (n, root, n == root)
        for n, root in reference_connected_components(range(len(texts)), edges).items()
    ]


@pytest.mark.parametrize("size", [1, 8, 3000])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    a, b = (
        np.repeat(np.arange(size, dtype="u8"), rng.integers(1, 9, size))
        for _ in range(2)
    )
    expected = weighted_jaccard(Counter(a), Counter(b))
    matches = compute_minhash_signature(
        hash_unit_strips(a), 4000
    ) == compute_minhash_signature(hash_unit_strips(rng.permutation(b)), 4000)
    assert matches.mean() == pytest.approx(expected, abs=0.03)
    assert pairwise_jaccard([hash_unit_strips(a), hash_unit_strips(b)])[
        0, 1
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    "shingling",
    [TextDedupConfig(), TextDedupConfig(block_words=1500), HOT_BUCKET_CONFIG],
)
def test_duplicate_classes_match_all_pairs_reference(shuffling_spark, shingling):
    dense_base = generate_text(1, 150)
    sparse_base = generate_text(2, 150)
    passage = generate_text(3, 70)
    edit_chain = [generate_text(4, 150)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    texts = [
        *(replace_random_words(dense_base, n, 1 + 3 * (n % 7 == 0)) for n in range(80)),
        *(replace_random_words(sparse_base, n, 2 + n % 2) for n in range(60)),
        *(f"{passage} {generate_text(100 + n, 5 + n)}" for n in range(40)),
        *(generate_text(200 + n % 20) for n in range(40)),
        *edit_chain,
        dense_base.upper(),
        "ab " * 100,
        "ab " * 90,
        "ab " * 50,
    ]
    texts = np.random.default_rng(0).permutation(texts).tolist()
    docs_df = documents(shuffling_spark, enumerate(texts))
    assert collect_sorted_rows(
        assign_duplicate_classes(docs_df, shingling)
    ) == reference_duplicate_classes(texts)


def test_dissimilar_texts_sharing_a_passage_are_pruned_before_block_comparison(
    spark, monkeypatch
):
    compared_shingle_counts = set()
    original_bucket_tiles = text_dedup._bucket_tiles

    def spy_bucket_tiles(unresolved_df):
        compared_shingle_counts.update(
            count for (count,) in collect_sorted_rows(unresolved_df, "shingles")
        )
        return original_bucket_tiles(unresolved_df)

    monkeypatch.setattr(text_dedup, "_bucket_tiles", spy_bucket_tiles)
    texts = [f"{generate_text(0, 84)} {generate_text(n, 25)}" for n in range(1, 201)]
    # These texts share 80 of their 90 shingles, so their Jaccard similarity is exactly the threshold.
    texts += [
        f"{generate_text(0, 84)} own{n} {generate_text(n, 9)}" for n in range(300, 306)
    ]
    classes_df = assign_duplicate_classes(
        documents(spark, enumerate(texts)), ALL_HOT_BUCKETS_CONFIG
    )
    assert collect_sorted_rows(classes_df) == reference_duplicate_classes(texts)
    assert compared_shingle_counts == {90}


def test_similarity_threshold_is_inclusive(spark):
    rows = enumerate(
        ["a b c d e f g h i", "a b c d e f g h", "p q r s t u v w", "p q r s t u v"]
    )
    classes_df = assign_duplicate_classes(documents(spark, rows))
    assert collect_sorted_rows(classes_df, "doc_id", "class_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two"),
    ]
    rows += [
        (7, long_text),
        (7, long_text),
        (8, replace_random_words(long_text, 0, 99)),
        (9, long_text[:99_999]),
        (None, long_text),
    ]
    docs_df = documents(spark, rows)
    expected_class_ids = [1, 1, 1, 4, 4, 6, 7, 7, 7, 9, None]
    assert [
        row[1] for row in collect_sorted_rows(assign_duplicate_classes(docs_df))
    ] == expected_class_ids
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (n, "kept") for n in (1, 4, 6, 7, 9, None)
    ]


def test_rows_with_duplicate_ids_are_classified_by_text(shuffling_spark):
    a, b, c = (generate_text(seed, 150) for seed in range(3))
    rows = [
        (1, a),
        (1, b),
        (2, replace_random_words(b, 0, 1)),
        (2, c),
        (3, replace_random_words(c, 0, 1)),
    ]
    rows += [
        (5, generate_text(4), "first source"),
        (5, generate_text(4), "second source"),
    ]
    docs_df = documents(shuffling_spark, rows)
    expected_classes = [
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
        (2, 2, True),
        (3, 2, False),
    ]
    assert collect_sorted_rows(assign_duplicate_classes(docs_df)) == [
        *expected_classes,
        (5, 5, True),
        (5, 5, True),
    ]
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(docs_df), "doc_id", "text"
    )
    assert deduplicated_rows == sorted([(1, a), (1, b), (2, c), (5, generate_text(4))])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
