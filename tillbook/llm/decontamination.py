"""Detect documents contaminated with benchmark items, including reordered or fragmented copies.

A seed is an n-gram of ``min_match`` words. A single pass reduces each document to an excerpt: the
words covered by seeds that pass a Bloom filter of the benchmark. Tiles can only occur within an
excerpt, and most excerpts are empty, so the full corpus is never shuffled. Excerpts are joined to
items on seeds, and each candidate pair that could reach the threshold is scored by greedy string
tiling.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.batches import apply_text_udf
from tillbook.llm.rows import join_group_aggregate, row_key
from tillbook.llm.string_tiling import find_greedy_tiles
from tillbook.llm.words import CodePointBatch, is_alphanumeric, rolling_hashes
from tillbook.sources.workspace import materialize

_ITEM_SCHEMA = "struct<tokens: binary, words: int, seeds: array<bigint>>"
_EXCERPT_SCHEMA = "struct<tokens: binary, seeds: array<bigint>>"
_EXCERPT_TOKEN_DTYPE = np.dtype([("hash", "<u8"), ("start", "<i4"), ("end", "<i4")])
_TILES_SCHEMA = "array<struct<start: bigint, end: bigint, words: bigint>>"
_TILES_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("start", "end", "words"), pa.int64()))
)
# Each seed sets three bits in one Bloom filter word, selected by its hash at these bit offsets.
_BLOOM_FILTER_SHIFTS = (46, 52, 58)
_MAX_BLOOM_FILTER_WORDS = 1 << 22
_COMMON_SEED_THRESHOLD = 16


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for flagging a document as contaminated."""

    min_match: int = 5
    """Minimum match length in words. Shorter matches are treated as coincidental."""
    min_coverage: float = 0.5
    """Minimum fraction of an item's words that tiles must cover."""


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Check each row of ``docs`` (doc_id, text) against ``benchmark`` (item_id, text).

    Returns one row per input row with ``doc_id``, ``contaminated`` and ``n_items``, the number of
    matched items. ``item_id``, ``coverage`` and ``tiles`` (code point spans in the document)
    describe the highest-coverage match, with ties broken by smallest id. Case and punctuation are
    ignored.

    Null and empty texts are uncontaminated, and long texts are not truncated. Items shorter than
    ``min_match`` never match, and items with identical words are deduplicated. Rows with a null or
    duplicate id are evaluated on their own text. Other columns are ignored, and either input may
    be empty.
    """
    excerpts, matches = _match_benchmark_items(docs, benchmark, config)
    top_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    match_summary = matches.groupBy("key").agg(
        count("*").alias("n_items"), top_match.alias("worst")
    )
    return join_group_aggregate(excerpts, match_summary, "key", "left").select(
        col("key.id").alias("doc_id"),
        col("worst").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "worst.item_id",
        coalesce("worst.coverage", lit(0.0)).alias("coverage"),
        "worst.tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`detect_contamination`, keeping all columns."""
    contaminated_keys = (
        _match_benchmark_items(docs, benchmark, config)[1].select("key").distinct()
    )
    keyed_docs = docs.select(
        row_key("doc_id", "text").alias("key"), struct("*").alias("row")
    )
    return join_group_aggregate(
        keyed_docs, contaminated_keys, "key", "left_anti"
    ).select("row.*")


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's excerpt and the document-item pairs that reach ``min_coverage``."""
    items = materialize(_tokenize_benchmark_items(benchmark, config.min_match))
    item_seeds = items.select(
        "item", "words", posexplode("seeds").alias("place", "seed")
    )
    bloom_filter_bc = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )

    def extract_batch(texts: list[str]) -> list[tuple | None]:
        return list(_extract_excerpts(texts, bloom_filter_bc.value, config.min_match))

    excerpt = apply_text_udf(extract_batch, _EXCERPT_SCHEMA, col("text")).alias(
        "excerpt"
    )
    excerpts = materialize(docs.select(row_key("doc_id", "text").alias("key"), excerpt))
    candidate_docs = excerpts.filter("excerpt IS NOT NULL").distinct()
    max_covered_words = count("*") * config.min_match + F.max("unseeded")
    candidate_pairs = (
        candidate_docs.select("key", explode("excerpt.seeds").alias("seed"))
        .join(_drop_common_seeds(item_seeds, config), "seed")
        .groupBy("key", "item")
        .agg((max_covered_words / F.max("words")).alias("at_most"))
        .filter(col("at_most") >= config.min_coverage)
    )

    def compute_tiles(item_tokens: pa.Array, excerpt_tokens: pa.Array) -> pa.Array:
        token_pairs = zip(item_tokens.to_pylist(), excerpt_tokens.to_pylist())
        return pa.array(
            [_find_tile_spans(*pair, config.min_match) for pair in token_pairs],
            _TILES_ARROW_TYPE,
        )

    tiles = arrow_udf(compute_tiles, _TILES_SCHEMA).asNondeterministic()(
        "tokens", "excerpt.tokens"
    )
    covered_words = aggregate(
        "tiles.words", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return excerpts, (
        candidate_pairs.join(candidate_docs, "key")
        .join(items, "item")
        .withColumn("tiles", tiles)
        .select(
            "key", "item_id", "tiles", (covered_words / col("words")).alias("coverage")
        )
        .filter(col("coverage") >= config.min_coverage)
    )


def _tokenize_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize_batch(texts: list[str]) -> list[tuple]:
        words = CodePointBatch(texts).words(is_alphanumeric)
        hashes_by_text = (words.hashes[text_slice] for text_slice in words.by_text())
        return [
            (h.tobytes(), len(h), rolling_hashes(h, min_match).view(np.int64))
            for h in hashes_by_text
        ]

    return (
        benchmark.select(
            "item_id",
            apply_text_udf(tokenize_batch, _ITEM_SCHEMA, col("text")).alias("it"),
        )
        .groupBy("it.tokens", "it.words", "it.seeds")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("tokens"))
    )


def _drop_common_seeds(
    item_seeds: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Drop seeds shared by many items, such as those from a question template.

    These seeds would join every document containing the phrase to all of those items. They are
    dropped from an item only if their combined coverage is below ``min_coverage``, so any true
    match still has another seed. ``unseeded`` is the number of item words the dropped seeds cover.
    """
    seed_flags = item_seeds.groupBy("seed").agg(
        (count("*") > _COMMON_SEED_THRESHOLD).alias("common")
    )
    seeds = join_group_aggregate(item_seeds, seed_flags, "seed")
    word_position = explode(
        sequence("place", col("place") + config.min_match - 1)
    ).alias("word")
    common_word_counts = (
        seeds.filter("common")
        .select("item", word_position)
        .distinct()
        .groupBy("item")
        .count()
    )
    below_threshold = col("count") / col("words") < config.min_coverage
    return materialize(
        seeds.join(common_word_counts, "item", "left")
        .withColumn("unseeded", when(below_threshold, col("count")).otherwise(0))
        .filter("NOT common OR unseeded = 0")
        .select("seed", "item", "words", "unseeded")
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MiB. Saturating it only makes excerpts longer."""
    num_slots = min(
        1 << (2 * item_seeds.count()).bit_length() + 2, _MAX_BLOOM_FILTER_WORDS
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(seed >>> {shift} & 63))" for shift in _BLOOM_FILTER_SHIFTS
    )
    slot = col("seed").bitwiseAND(num_slots - 1).alias("slot")
    slot_masks = (
        item_seeds.groupBy(slot).agg(bit_or(expr(mask_expr)).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_slots, np.int64)
    bloom_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _extract_excerpts(
    texts: list[str], bloom_filter: np.ndarray, min_match: int
) -> Iterator[tuple | None]:
    words = CodePointBatch(texts).words(is_alphanumeric)
    seeds = rolling_hashes(words.hashes, min_match)
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (seeds >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS]
    )
    hits = np.flatnonzero(
        bloom_filter[(seeds & len(bloom_filter) - 1).astype(np.intp)] & masks == masks
    )
    for text_slice in words.by_text():
        starts = hits[
            slice(
                *np.searchsorted(
                    hits, [text_slice.start, text_slice.stop - min_match + 1]
                )
            )
        ]
        if not len(starts):
            yield None
            continue
        word_idx = np.unique(starts[:, None] + np.arange(min_match))
        fields = [words.hashes[word_idx], words.starts[word_idx], words.ends[word_idx]]
        tokens = np.rec.fromarrays(fields, _EXCERPT_TOKEN_DTYPE)
        # Insert a sentinel token that matches no word at each gap, so that no tile spans it.
        gaps = np.flatnonzero(np.diff(word_idx) > 1) + 1
        tokens = np.insert(tokens, gaps, np.zeros(1, _EXCERPT_TOKEN_DTYPE))
        yield tokens.tobytes(), np.unique(seeds[starts]).view(np.int64)


def _find_tile_spans(
    item: bytes, excerpt: bytes, min_match: int
) -> list[tuple[int, int, int]]:
    tokens = np.frombuffer(excerpt, _EXCERPT_TOKEN_DTYPE)
    tiles = find_greedy_tiles(np.frombuffer(item, np.uint64), tokens["hash"], min_match)
    starts = tokens["start"].tolist()
    ends = tokens["end"].tolist()
    return sorted(
        (starts[offset], ends[offset + length - 1], length)
        for _, offset, length in tiles
    )
