"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpora import documents, generate_text, write_corpus
from tests.support import collect_sorted_rows
from tillbook.llm import jobs, randomness
from tillbook.llm.randomness import (
    ALPHABETS,
    P_VALUE_CUTOFFS,
    RandomnessTestBattery,
    select_fdr_cutoff,
    infer_encoding,
)

REFERENCE_SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def key(encoding, length, seed):
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


def reference_secret_scan(text):
    spans = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)
    )
    counts = [
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    ]
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def test_known_patterns_match_reference_scan(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "TOKEN",
        "api_key",
        "ſecret",
        "=",
        " : ",
        "'",
        "😀",
        " ",
        "AKIA",
        "0123abcd",
        "XYZ789",
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=40)) for _ in range(400))]
    texts.append(generate_text(1, 200_000) + " token=" + key("hex", 40, 0))
    data_dir = write_corpus(tmp_path, documents=("doc_id text", enumerate(texts)))
    actual = collect_sorted_rows(
        jobs.secret_spans(spark, data_dir).drop("spans", "n_random")
    )
    assert actual == [(n, *reference_secret_scan(text)) for n, text in enumerate(texts)]
    assert all(sum(row[count_index] for row in actual) > 5 for count_index in (1, 2, 3))


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    texts = ["😀 Token = '0123456789abcdef'", "password = elevenchars"]
    data_dir = write_corpus(tmp_path, documents=("doc_id text", enumerate(texts)))
    expected_spans = ["assign:2:27,hex:11:27", ""]
    assert collect_sorted_rows(
        jobs.secret_spans(spark, data_dir), "doc_id", "spans", "base_sha256"
    ) == [
        (n, spans, hashlib.sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(expected_spans)
    ]


def test_randomness_statistics_match_hand_computed_values():
    alternating = np.array([[0, 3, 0, 3, 0]])
    assert randomness.runs_test_statistic(alternating, 4) == pytest.approx(2)
    assert randomness.serial_correlation(alternating, 4) == pytest.approx(-1.8 * 4 / 2)
    assert randomness.chi_squared_statistic(
        alternating, np.full(4, 0.25)
    ) == pytest.approx(2.4 / 6**0.5)


@pytest.mark.parametrize(
    "encoding, length", [("hex", 20), ("base62", 40), ("base64url", 300)]
)
def test_random_tokens_have_uniform_p_values(encoding, length):
    battery = RandomnessTestBattery(ALPHABETS[encoding])
    p_values = np.array(
        [battery.p_value(key(encoding, length, seed)) for seed in range(2000)]
    )
    assert [(p_values < cutoff).mean() for cutoff in P_VALUE_CUTOFFS] == pytest.approx(
        P_VALUE_CUTOFFS, abs=0.04
    )
    assert infer_encoding(key(encoding, 300, 0)) == encoding


def test_fdr_cutoff_increases_only_with_many_non_random_tokens():
    random_counts = [round(1000 * (1 - cutoff)) for cutoff in P_VALUE_CUTOFFS]
    non_random_counts = [5000, 2000, 500, 40, 2, 0, 0]
    assert select_fdr_cutoff(random_counts, 0.05) == 0.001
    assert select_fdr_cutoff(np.add(random_counts, non_random_counts), 0.05) == 0.03
    assert select_fdr_cutoff([1, 1, 0, 0, 0, 0, 0], 0.05) == 0.001
