"""Score toxicity by the weighted density of lexicon terms, and learn the lexicon from labels."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    explode,
    length,
    lit,
    log,
    sqrt,
    substring,
    when,
)

from tillbook.llm.batches import apply_text_udf
from tillbook.llm.lexicon import LexiconMatcher, normalize_texts
from tillbook.llm.rows import sample_labelled_docs
from tillbook.llm.words import CodePointBatch, is_visible, mix64, rolling_hashes
from tillbook.sources.workspace import materialize

# Smoothing added to every word count, so that one term cannot dominate a very short text.
_PADDING_WORDS = 50
_STEM_LENGTHS = range(3, 9)
_DEDUP_NUM_HASHES = 3
_MIN_EXCEPTION_DOCUMENTS = 3
_SLOPE_PENALTY = 1e-5


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases that suppress matches, and score calibration parameters.

    See :class:`~tillbook.llm.lexicon.LexiconMatcher` for the term syntax.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -6.0
    slope: float = 75.0
    """The log-odds are ``bias + slope * sqrt(density)``."""

    def density(self) -> Column:
        """Return the total term weight in a row's full ``text`` over its smoothed word count."""
        weights = dict(self.weights)
        matcher = LexiconMatcher(self.weights, self.exceptions)

        def compute_densities(texts: list[str]) -> list[float]:
            return [
                sum(weights[match.term] for match in matcher.matches(normalized))
                / (normalized.count(" ") - 1 + _PADDING_WORDS)
                for normalized in normalize_texts(texts)
            ]

        return apply_text_udf(compute_densities, "double", col("text"))

    def score(self) -> Column:
        """Return the probability, from 0 to 1, that a row's ``text`` is toxic.

        Null and empty texts get the minimum score, like any text with no matches. No other column
        is read, so identical texts get identical scores. Scoring does not require a shuffle.
        """
        return 1 / (1 + exp(-self.bias - self.slope * sqrt(self.density())))


@dataclass(frozen=True)
class LexiconTrainingConfig:
    """Sampling and term selection settings for lexicon training."""

    max_examples: int = 10_000
    """Maximum number of labelled documents in the deterministic training sample."""
    min_precision: float = 0.7
    """Minimum fraction of a term's occurrences that must be in toxic documents."""


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon({}),
    training: LexiconTrainingConfig = LexiconTrainingConfig(),
) -> Lexicon:
    """Extend ``base_lexicon`` using ``docs`` (doc_id, text) and 0/1 ``labels`` (doc_id, label).

    Terms are words and stems, in any language, that are significantly associated with toxic
    documents. Exceptions are phrases containing a term that occur only in non-toxic documents. The
    score is then calibrated on the labels.

    Null ids and labels are ignored, and duplicate texts count once. Returns ``base_lexicon``
    unchanged unless both labels are present.
    """
    sample = sample_labelled_docs(
        docs.select("doc_id", "text"), labels, training.max_examples
    )
    sample = materialize(_drop_near_duplicates(sample))
    if sample.select("label").distinct().count() < 2:
        return base_lexicon
    weights = {
        **_learn_term_weights(sample, training.min_precision),
        **base_lexicon.weights,
    }
    lexicon = Lexicon(
        weights, (*base_lexicon.exceptions, *_find_exception_phrases(sample, weights))
    )
    scored = sample.select("doc_id", "label", sqrt(lexicon.density()).alias("evidence"))
    scored = scored.toArrow().sort_by("doc_id")
    bias, slope = _fit_platt_scaling(
        scored["evidence"].to_numpy(), scored["label"].to_numpy()
    )
    return replace(lexicon, bias=bias, slope=slope)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every word of a repeated toxic text look toxic."""

    def compute_minhashes(texts: list[str]) -> list[list[int]]:
        words = CodePointBatch(texts).words(is_visible)
        word_hashes = (words.hashes[span] for span in words.by_text())
        shingles = (
            rolling_hashes(h, 5) if len(h) > 5 else h.sum(keepdims=True)
            for h in word_hashes
        )
        return [
            [int(mix64(s + n).min() >> 1) for n in range(_DEDUP_NUM_HASHES)]
            for s in shingles
        ]

    hashes = apply_text_udf(compute_minhashes, "array<bigint>", col("text"))
    hashed = materialize(sample.withColumn("hashes", hashes))
    canonical_ids = (
        hashed.select("doc_id", "label", explode("hashes").alias("hash"))
        .groupBy("label", "hash")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(col("count") == _DEDUP_NUM_HASHES)
    )
    num_partitions = sample.sparkSession.sparkContext.defaultParallelism
    return (
        hashed.join(canonical_ids, "doc_id", "left_semi")
        .drop("hashes")
        .repartition(num_partitions, "doc_id")
    )


def _learn_term_weights(sample: DataFrame, min_precision: float) -> dict[str, float]:
    """Select terms and compute their weights. Each distinct word counts once per document."""
    words = apply_text_udf(
        lambda texts: [
            list(set(normalized.split())) for normalized in normalize_texts(texts)
        ],
        "array<string>",
        col("text"),
    )
    toxic_count, count = col("toxic"), col("uses")
    sums = F.sum(toxic_count).alias("toxic"), F.sum(count).alias("uses")
    vocabulary = materialize(
        sample.select("label", explode(words).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("uses"))
    )
    total_toxic, total_count, vocab_size = vocabulary.agg(*sums, F.count("*")).first()
    if not total_toxic or total_toxic == total_count:
        return {}
    base_rate = total_toxic / total_count
    precision = toxic_count / count
    stems = (
        when(length("word") >= n, concat(substring("word", 1, n), lit("*")))
        for n in _STEM_LENGTHS
    )
    # Log-likelihood ratio of the term's toxic rate against the base rate over all words.
    llr = toxic_count * log(precision / base_rate) + coalesce(
        (count - toxic_count) * log((1 - precision) / (1 - base_rate)), lit(0.0)
    )
    weight = (toxic_count / (count + 1) - base_rate) / (1 - base_rate)
    significant = (
        vocabulary.select(
            explode(array("word", *stems)).alias("term"), toxic_count, count
        )
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(*sums)
        .filter(
            (precision >= min_precision) & (weight > 0) & (llr >= math.log(vocab_size))
        )
        .select("term", llr.alias("evidence"), weight.alias("weight"))
    )
    return _prune_overlapping_terms(significant.collect())


def _prune_overlapping_terms(terms: list[tuple[str, float, float]]) -> dict[str, float]:
    """Among overlapping terms, keep the most significant, preferring the most specific on ties."""
    selected, excluded_stems = {}, set()
    for term, _, weight in sorted(
        terms, key=lambda t: (-t[1], "*" in t[0], -len(t[0]), t[0])
    ):
        stems = {term.rstrip("*")[:n] + "*" for n in _STEM_LENGTHS}
        if term not in excluded_stems and stems.isdisjoint(selected):
            selected[term] = weight
            excluded_stems |= stems
    return selected


def _find_exception_phrases(
    sample: DataFrame, weights: Mapping[str, float]
) -> list[str]:
    matcher = LexiconMatcher(weights)

    def extract_phrases(text: str) -> Iterator[str]:
        for start, end, _ in matcher.matches(text):
            end = text.index(" ", end - 1)
            prev_space = text.rfind(" ", 0, start)
            next_space = text.find(" ", end + 1)
            for left, right in (
                (start, end),
                (max(prev_space, 0), end),
                (start, max(next_space, end)),
            ):
                yield text[left:right].strip()

    phrases = apply_text_udf(
        lambda texts: [
            list(set(extract_phrases(text))) for text in normalize_texts(texts)
        ],
        "array<string>",
        col("text"),
    )
    is_exception = (F.max("label") == 0) & (F.count("*") >= _MIN_EXCEPTION_DOCUMENTS)
    by_phrase = sample.select("label", explode(phrases).alias("phrase")).groupBy(
        "phrase"
    )
    return sorted(
        row.phrase
        for row in by_phrase.agg(is_exception.alias("ok")).filter("ok").collect()
    )


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the bias and slope with Newton's method. Platt's label smoothing keeps them finite."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([np.ones(len(labels)), scores])
    coef = np.zeros(2)
    penalty = np.diag([0, _SLOPE_PENALTY])

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + params @ penalty @ params / 2

    while True:
        probs = (1 + np.tanh(design @ coef / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + penalty
        step = np.linalg.solve(hessian, design.T @ (targets - probs) - penalty @ coef)
        while loss(coef + step) > loss(coef):
            step /= 2
        if loss(coef) - loss(coef + step) < 1e-9:
            return float(coef[0]), float(coef[1])
        coef += step
