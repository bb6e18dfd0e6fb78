"""Tests for the corpus pipeline on synthetic low-quality, duplicate and contaminated documents."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    words,
    write_corpus,
)
from tests.support import collect_sorted_rows, read_output_table
from tillbook import cli
from tillbook.catalog import discover_jobs
from tillbook.llm import jobs as corpus_jobs
from tillbook.sources.workspace import materialize

CLEAN_DOCS = [(n, generate_text(n, 100), "ab"[n % 2]) for n in range(60)]
LOW_QUALITY_DOCS = [(n, " | ".join(words(n, 60)).upper(), "a") for n in range(100, 130)]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "b"),
    (201, replace_random_words(CLEAN_DOCS[1][1], 0, 1), None),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOC = (300, f"{generate_text(300, 70)} {generate_text(999, 30)}", "a")


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    labels = [(row[0], 1) for row in CLEAN_DOCS[:45]] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[:20]
    ]
    rows = [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC]
    data_dir = write_corpus(
        tmp_path,
        documents=("doc_id text source", rows),
        labels=("doc_id quality", labels),
        benchmark=("item_id text", [(1, generate_text(999, 30))]),
    )
    docs, ids_by_stage = documents(spark, rows), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]

    assert ids_by_stage["quality"] == sorted([*range(60), 2, 200, 201, 300])
    assert ids_by_stage["near_dedup"] == [*range(60), 300]
    assert ids_by_stage["decontamination"] == list(range(60))
    assert Counter(doc_id % 2 for doc_id in ids_by_stage["mixing"]) == {0: 20, 1: 40}
    assert ids_by_stage["token_files"] == ids_by_stage["mixing"]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(docs)


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, generate_text(0, 100_000), None),
        *[(3, "x", "a")] * 2,
    ]
    docs = documents(spark, rows)
    counts = [
        stage(spark, docs, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [5, 4, 5, 7, 5]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()


def test_corpus_jobs_run_from_the_command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data_dir = write_corpus(tmp_path, documents=("doc_id text source", CLEAN_DOCS))
    arguments = ["source_mix", data_dir, "--output", str(tmp_path), "--share", "0.5"]
    assert (
        len(discover_jobs([corpus_jobs])) == 10
        and cli.main(arguments, discover_jobs([corpus_jobs])) == 0
    )
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path, "source_mix").groupBy().sum("taken")
    ) == [(3000,)]
