"""Score document quality with a factorization machine.

The features are hashed words, text structure statistics and optional metadata. Low-rank
interactions let the model learn, for example, that repeated words indicate low quality only in
longer texts.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from tillbook.llm.batches import broadcast_with_code, apply_text_udf
from tillbook.llm.factorization_machine import FactorizationMachine, SparseRows
from tillbook.llm.rows import sample_labelled_docs
from tillbook.llm.words import CodePointBatch, WordBatch, is_visible

_CHARACTER_KINDS = _LOWER, _UPPER, _DIGIT, _SPACE, _LINE_END, _PUNCTUATION, _SYMBOL = (
    range(7)
)
_SENTENCE_PUNCTUATION = ".,;:?'\"-()"
# Each statistic is in [0, 1] and gets a piecewise-linear encoding, one feature per knot interval.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 1])
_NUM_STATISTICS = len(_CHARACTER_KINDS) + 8
_NUM_STRUCTURE_FEATURES = _NUM_STATISTICS * (len(_KNOTS) - 1)
_FEATURES_SCHEMA = "struct<columns: array<int>, values: array<float>>"


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Model size and training sample settings for the quality model."""

    max_examples: int = 10_000
    """Maximum number of labelled documents in the deterministic training sample."""
    hashed_columns: int = 1 << 16
    rank: int = 8
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained quality model. Without labelled training data, it scores every document 1.0."""

    machine: Broadcast | None
    hashed_columns: int
    metadata: Sequence[Column]

    def score(self) -> Column:
        """Return the probability that a row's full ``text`` is of good quality.

        Null text is scored as empty, and null metadata is treated as a regular category. Identical
        rows get identical scores. Scoring requires no shuffle.
        """
        broadcast_model = self.machine
        num_buckets = self.hashed_columns
        if broadcast_model is None:
            return lit(1.0)

        def score_batch(texts: list[str], metadata: list[list[int]]) -> np.ndarray:
            return broadcast_model.value.probabilities(
                features(texts, metadata, num_buckets)
            )

        return apply_text_udf(
            score_batch, "double", col("text"), _hash_metadata(self.metadata)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), where 1 is good and 0 bad.

    ``metadata`` holds expressions over ``docs`` to use as categorical features. No other columns
    are used as features. Null ids and labels are ignored, and duplicate ids count once.
    """
    num_buckets = config.hashed_columns

    def featurize_batch(texts: list[str], hashes: list[list[int]]) -> list[tuple]:
        rows = features(texts, hashes, num_buckets)
        return [
            (rows.columns[start:end], rows.values[start:end])
            for start, end in pairwise(rows.bounds)
        ]

    docs_with_metadata = docs.select(
        "doc_id", "text", _hash_metadata(metadata).alias("metadata")
    )
    features_col = apply_text_udf(
        featurize_batch, _FEATURES_SCHEMA, col("text"), col("metadata")
    )
    sample = sample_labelled_docs(
        docs_with_metadata, labels, config.max_examples
    ).orderBy("doc_id")
    examples = (
        sample.select("label", features_col.alias("row"))
        .select("label", "row.*")
        .toArrow()
    )
    if not examples.num_rows:
        return QualityModel(None, num_buckets, metadata)
    model = FactorizationMachine(
        _NUM_STRUCTURE_FEATURES + num_buckets, config.rank, config.seed
    )
    model.fit(_as_sparse_rows(examples), examples["label"].to_numpy())
    return QualityModel(
        broadcast_with_code(docs.sparkSession, model), num_buckets, metadata
    )


def features(
    texts: list[str], metadata: list[list[int]], num_buckets: int
) -> SparseRows:
    """Build one sparse row per text: structure features, L2-normalized words, then metadata."""
    num_texts = len(texts)
    characters = CodePointBatch(texts)
    words = characters.words(is_visible)
    flat_indices = words.owners() * num_buckets + (words.hashes % num_buckets).astype(
        np.intp
    )
    flat_indices, term_counts = np.unique(flat_indices, return_counts=True)
    word_rows, word_columns = np.divmod(flat_indices, num_buckets)
    statistics = _compute_structure_statistics(
        characters, words, np.bincount(word_rows, minlength=num_texts)
    )
    ramps = np.clip((statistics[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1)
    metadata_columns = np.array(metadata, np.int64).reshape(num_texts, -1) % num_buckets
    ramp_rows, ramp_columns = np.divmod(np.arange(ramps.size), _NUM_STRUCTURE_FEATURES)

    rows = np.concatenate(
        [
            ramp_rows,
            word_rows,
            np.repeat(np.arange(num_texts), metadata_columns.shape[1]),
        ]
    )
    hashed_indices = _NUM_STRUCTURE_FEATURES + np.concatenate(
        [word_columns, metadata_columns.ravel()]
    )
    word_values = np.sqrt(term_counts / np.diff(words.bounds)[word_rows])
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        np.concatenate([[0], np.cumsum(np.bincount(rows))]),
        np.concatenate([ramp_columns, hashed_indices], dtype=np.int32)[order],
        np.concatenate(
            [ramps.ravel(), word_values, np.ones(metadata_columns.size)],
            dtype=np.float32,
        )[order],
    )


def _as_sparse_rows(examples: pa.Table) -> SparseRows:
    """Convert to ``SparseRows`` via NumPy, which unlike Arrow's pool frees memory after training."""

    def concat_chunks(name: str) -> np.ndarray:
        return np.concatenate(
            [chunk.flatten().to_numpy() for chunk in examples[name].chunks]
        )

    lengths = pc.list_value_length(examples["columns"]).to_numpy()
    return SparseRows(
        np.append(0, np.cumsum(lengths)),
        concat_chunks("columns"),
        concat_chunks("values"),
    )


def _compute_structure_statistics(
    characters: CodePointBatch, words: WordBatch, distinct_words: np.ndarray
) -> np.ndarray:
    """Compute the structure statistics of each text, all in [0, 1]."""
    num_texts = len(distinct_words)
    num_kinds = len(_CHARACTER_KINDS)
    char_kinds = characters.map(_classify_character, np.uint8)
    flat_indices = (
        np.repeat(np.arange(num_texts) * num_kinds, np.diff(characters.bounds))
        + char_kinds
    )
    kind_counts = np.bincount(flat_indices, minlength=num_texts * num_kinds).reshape(
        num_texts, num_kinds
    )
    kind_counts[:, _LINE_END] -= 1
    text_indices = words.owners()
    lengths = words.ends - words.starts
    word_count = np.maximum(np.diff(words.bounds), 1)
    first_kind = char_kinds[characters.bounds[text_indices] + words.starts]
    last_kind = char_kinds[characters.bounds[text_indices] + words.ends - 1]
    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (
        np.diff(text_indices, prepend=-1) == 0
    )

    def average_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values, num_texts) / word_count

    return np.column_stack(
        [
            kind_counts / np.maximum(kind_counts.sum(axis=1, keepdims=True), 1),
            average_per_text(repeats_previous),
            average_per_text(lengths <= 3),
            average_per_text(lengths >= 12),
            average_per_text(first_kind == _UPPER),
            average_per_text(last_kind == _SYMBOL),
            average_per_text(last_kind == _PUNCTUATION),
            distinct_words / word_count,
            word_count**-0.5,
        ]
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in _SENTENCE_PUNCTUATION else _SYMBOL


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = (
        xxhash64(lit(n), value.cast("string")) for n, value in enumerate(metadata)
    )
    return array(*hashes).cast("array<bigint>")
