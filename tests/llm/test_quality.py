"""Tests for the factorization machine and the quality scores built on it."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents, generate_text, words, write_corpus
from tests.support import collect_sorted_rows
from tillbook.llm import jobs
from tillbook.llm.factorization_machine import FactorizationMachine, SparseRows
from tillbook.llm.quality import train_quality_model
from tillbook.llm.rows import sample_labelled_docs


def generate_labelled_texts(count):
    """Generate synthetic (id, text, label) rows. Every third text is corrupted and labelled 0."""
    corruption_fns = [
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(sorted(tokens[:8] * 9)),
    ]
    return [
        (
            (n, generate_text(n), 1)
            if n % 3
            else (n, corruption_fns[n // 3 % 3](words(n, 60)), 0)
        )
        for n in range(count)
    ]


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(9, rank=3, seed=0)
    model.bias, model.weights = 0.3, rng.normal(size=9)
    model.factors = factors = rng.normal(size=(9, 3))
    x = dict(zip([1, 4, 5, 8], rng.normal(size=4)))
    interaction_term = sum(
        factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(x, 2)
    )
    log_odds = 0.3 + sum(model.weights[i] * x[i] for i in x) + interaction_term
    row = SparseRows(np.array([0, 4]), np.array(list(x)), np.array(list(x.values())))
    assert model.probabilities(row) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_factorization_machine_learns_xor_interaction():
    x1, x2 = np.random.default_rng(0).integers(2, size=(2, 400))
    feature_indices = np.column_stack([x1, 2 + x2]).ravel()
    rows = SparseRows(np.arange(0, 801, 2), feature_indices, np.ones(800))
    model = FactorizationMachine(4, rank=4, seed=0)
    model.fit(rows, x1 ^ x2)
    assert ((model.probabilities(rows) > 0.5) == (x1 != x2)).all()


def test_classifies_held_out_documents_accurately(spark, sample_data):
    labels = jobs.read_corpus_table(spark, sample_data, "labels")
    held_out_df = (
        jobs.quality_scores(spark, sample_data)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_rows(
        held_out_df.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate < 0.1 and true_positive_rate > 0.97


def test_scores_ignore_held_out_labels_language_and_source(spark, tmp_path_factory):
    def compute_scores(flip):
        rows = [
            (n, text, str(label ^ flip), str(flip))
            for n, text, label in generate_labelled_texts(90)
        ]
        held_out_ids = {n for n in range(90) if zlib.crc32(str(n).encode()) % 4 == 2}
        labels = [
            (n, label ^ (flip and n in held_out_ids))
            for n, _, label in generate_labelled_texts(90)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=("doc_id text lang source", rows[:: 1 - 2 * flip]),
            labels=("doc_id quality", labels),
        )
        scored_rows = collect_sorted_rows(jobs.quality_scores(spark, data_dir))
        assert {row[0] for row in scored_rows if row[1]} == held_out_ids
        assert [row[3] for row in scored_rows] == [
            label for *_, label in generate_labelled_texts(90)
        ]
        return scored_rows

    assert compute_scores(0) == compute_scores(1)


def test_scores_edge_case_rows(spark):
    labelled_texts = generate_labelled_texts(60)
    edge_case_rows = [
        (None, generate_text(7)),
        (1, generate_text(1)),
        (100, None),
        (101, ""),
        (102, generate_text(3, 200_000)),
    ]
    docs = documents(spark, [row[:2] for row in labelled_texts] + edge_case_rows)
    label_rows = [(n, label) for n, _, label in labelled_texts] + [
        (None, 1),
        (2, None),
        (999, 0),
        (4, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    model = train_quality_model(docs, labels, [col("source")])
    scores = collect_sorted_rows(docs.select("doc_id", model.score()))
    assert len(scores) == 65 and all(0 <= score <= 1 for _, score in scores)
    assert scores[1] == scores[2] and dict(scores)[100] == dict(scores)[101]
    assert sample_labelled_docs(docs, labels, 1000).count() == 60
    assert sample_labelled_docs(docs, labels, 10).count() == 10


def test_model_accepts_all_documents_when_labels_are_empty(spark):
    labels = spark.createDataFrame([], "doc_id long, label int")
    for rows in ([], [(1, "text")]):
        docs = documents(spark, rows)
        assert collect_sorted_rows(
            docs.select(train_quality_model(docs, labels).score())
        ) == [(1,)] * len(rows)
