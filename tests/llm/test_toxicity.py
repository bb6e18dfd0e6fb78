"""Tests for lexicon matching and learning. The insults and their obfuscations are synthetic."""

import random
import re

import pytest

from tests.llm.corpora import documents, replace_random_words, generate_text, words
from tests.support import collect_sorted_rows
from tillbook.llm import jobs
from tillbook.llm.lexicon import LexiconMatcher, normalize_texts
from tillbook.llm.toxicity import Lexicon, learn_lexicon

MATCHER = LexiconMatcher(
    ["idiot*", "loser", "trash", "waste of space", "space"], ["trash can*"]
)


def find_matched_terms(text, matcher=MATCHER):
    return [match.term for match in matcher.matches(normalize_texts([text])[0])]


@pytest.mark.parametrize(
    "text, terms",
    [
        ("You IDIOTS!!", ["idiot*"]),
        ("1d10t, id!ot", ["idiot*"] * 2),
        ("\N{GREEK SMALL LETTER IOTA}di\N{CYRILLIC SMALL LETTER O}t", ["idiot*"]),
        ("ｌｏｓｅｒ 𝐥𝐨𝐬𝐞𝐫 lo\N{ZERO WIDTH SPACE}ser 10$3r loser$$$", ["loser"] * 5),
        ("closer losers", []),
        ("tr@sh\ntrash  cans", ["trash"]),
        ("a waste -- of space", ["waste of space"]),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, terms):
    assert find_matched_terms(text) == terms


def test_automaton_matches_regex_reference():
    terms = sorted(set(words(0, 60)))
    text = generate_text(1, 5000)
    expected = re.findall(rf"\b(?:{'|'.join(terms)})\b", text)
    assert (
        len(expected) > 100
        and find_matched_terms(text, LexiconMatcher(terms)) == expected
    )
    assert find_matched_terms(text, LexiconMatcher([])) == []


def test_density_is_length_normalized_weight_including_edge_cases(spark):
    lexicon = Lexicon({"idiot": 1.0, "trash": 0.5})
    rows = [
        (1, "idiot trash " + generate_text(0, 48)),
        (2, None),
        (3, ""),
        *[(None, "idiot")] * 2,
    ]
    rows.append((4, generate_text(0, 199_949) + " idiot"))
    actual = collect_sorted_rows(
        documents(spark, rows).select("doc_id", lexicon.density(), lexicon.score())
    )
    assert [row[1] for row in actual] == pytest.approx(
        [0.015, 0, 0, 1 / 200_000, 1 / 51, 1 / 51]
    )
    assert [row[2] > 0.5 for row in actual] == [True, False, False, False, True, True]


def test_learns_stems_and_exceptions_ignoring_near_duplicates(spark):
    rng = random.Random(0)

    def generate_text_with(seed, *extra_words):
        tokens = words(seed, 80)
        for word in extra_words:
            tokens.insert(rng.randrange(80), word)
        return " ".join(tokens)

    toxic = [
        generate_text_with(n, "grub", *(f"zorg{suffix}" for suffix in words(n, 2)))
        for n in range(40)
    ]
    toxic += [replace_random_words(f"{toxic[0]} harmless", n, 1) for n in range(50)]
    clean = [
        generate_text_with(n, *["grub screw"] * (n % 40 == 0)) for n in range(100, 340)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (None, 1),
        (5, None),
    ]
    lexicon = learn_lexicon(
        documents(spark, [*enumerate(toxic + clean), (3, None), (None, "x")]),
        spark.createDataFrame(labels, "doc_id long, label int"),
    )
    assert set(lexicon.weights) == {"zorg*", "grub"} and lexicon.exceptions == (
        "grub screw",
    )
    unseen = [
        generate_text_with(900, "Z0RGLY", "gru8", "zorgs"),
        generate_text_with(901, *["grub screw"] * 3),
    ]
    predictions = collect_sorted_rows(
        documents(spark, enumerate(unseen)).select("doc_id", lexicon.score() > 0.5)
    )
    assert predictions == [(0, True), (1, False)]


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_returns_seed_lexicon_when_a_label_class_is_missing(spark, labels):
    seed_lexicon = Lexicon({"idiot": 1.0})
    labels_df = spark.createDataFrame(labels, "doc_id long, label int")
    assert (
        learn_lexicon(
            documents(spark, [(1, "x")] * len(labels)), labels_df, seed_lexicon
        )
        == seed_lexicon
    )


def test_training_on_empty_texts_predicts_base_rate(spark):
    docs_df = documents(spark, [(1, None), (2, "")])
    lexicon = learn_lexicon(
        docs_df, spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, label int")
    )
    assert (
        collect_sorted_rows(docs_df.select(lexicon.score()))
        == [(pytest.approx(0.5),)] * 2
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_data):
    labels_df = jobs.read_corpus_table(spark, sample_data, "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, sample_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_rows(
        held_out_df.groupBy("toxic").avg("predicted")
    )
    assert false_positive_rate < 0.03 and recall > 0.8
