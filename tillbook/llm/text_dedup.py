"""Near-duplicate document detection using banded DartMinHash signatures of word shingles (LSH).

1. Deduplicate exact copies. Texts whose signatures match in a band share an LSH bucket.
2. Group texts into neighbourhoods by hub, the smallest node in their buckets. Split each
   neighbourhood into tiles of bounded size, compute exact similarities per tile and keep only a
   spanning forest. This resolves a near-duplicate group of any size in linear time. Each text is
   also assigned to its most frequent hub, so that a single boilerplate bucket cannot misassign it.
3. Prune hot buckets, where boilerplate brings many classes together. A text is removed from them
   if all other classes combined share too few of its shingles for any to reach the threshold.
   This is also linear.
4. If a bucket still has uncompared texts from different classes, compare its blocks pairwise in
   additional tiles. A large class is never compared with itself again.

Every candidate pair is therefore compared, already connected or proven to be below the threshold.
Bucket sizes are not capped, and a bucket's pairs or full member list are never collected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.batches import apply_text_udf, iter_batch_slices
from tillbook.llm.components import connected_components, find_local_roots
from tillbook.llm.dart_minhash import (
    compute_band_keys,
    pairwise_jaccard,
    hash_unit_strips,
)
from tillbook.llm.rows import join_group_aggregate, row_key
from tillbook.llm.words import CodePointBatch, is_visible, rolling_hashes
from tillbook.sources.workspace import materialize

_SKETCH_SCHEMA = "struct<fingerprint: binary, words: bigint, buckets: array<bigint>>"
# Maximum texts per block: for small groups, and for any group.
_SMALL_BLOCK_TEXTS, _BLOCK_TEXTS = 96, 1024
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TextDedupConfig:
    """Similarity and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate for a pair at the threshold is 1 in 17,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    block_words: int = 500_000
    """Approximate number of words per block. A task compares two blocks at a time."""
    crowded_classes: int = 256
    """Buckets with more classes than this are pruned first. Affects cost, never the result."""


def assign_duplicate_classes(
    docs: DataFrame, config: TextDedupConfig = TextDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and a ``kept`` flag marking the canonical row.

    Two texts are linked if the count-weighted Jaccard similarity of their shingles reaches the
    threshold. Words are split on whitespace and compared case-insensitively. A class is a
    connected component of these links, identified by its smallest id.

    Texts shorter than a shingle match only texts with the same words, so null and empty texts form
    one class. Long texts are not truncated. Rows that share an id are classified by their own text,
    and each produces an output row. Rows with a null id are not compared: they have no class and
    are kept. Other columns are ignored, and empty input produces empty output.
    """
    classes = _classes(docs, config)
    return classes.select(col("key.id").alias("doc_id"), "class_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, config: TextDedupConfig = TextDedupConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each duplicate class, preserving all columns.

    Rows that share an id but belong to different classes are all kept, as are rows with a null id.
    """
    classes = _classes(docs, config).filter("key.id IS NOT NULL")
    by_id = classes.groupBy(col("key.id").alias("doc_id"))
    id_stats = by_id.agg(bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    affected_ids = materialize(
        id_stats.filter("NOT kept OR rows > 1").select("doc_id", "kept")
    )
    rows = docs.select("doc_id", _key(), struct("*").alias("row"))
    deduplicated = rows.join(affected_ids, "doc_id", "left_anti").select("row")
    if not (duplicate_ids := affected_ids.filter("kept")).isEmpty():
        duplicate_id_rows = rows.join(duplicate_ids, "doc_id", "left_semi")
        by_key = duplicate_id_rows.join(
            classes.filter("kept"), "key", "left_semi"
        ).groupBy("key")
        canonical_row = min_by("row", xxhash64(col("row").cast("string")))
        deduplicated = deduplicated.union(
            by_key.agg(canonical_row.alias("row")).select("row")
        )
    return deduplicated.select("row.*")


def _key() -> Column:
    return row_key("doc_id", "text").alias("key")


def _classes(docs: DataFrame, config: TextDedupConfig) -> DataFrame:
    """Return each row's ``key``, ``class_id`` and ``kept`` flag."""
    sketch = apply_text_udf(
        lambda texts: _compute_sketches(texts, config), _SKETCH_SCHEMA, col("text")
    )
    sketches = materialize(
        docs.select(_key(), sketch.alias("it")).select("key", "it.*")
    )
    nodes = materialize(
        sketches.filter("key.id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("key").alias("key"),
            *(first(c).alias(c) for c in ("words", "buckets")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    labelled = nodes.join(_label_near_duplicates(docs, nodes, config), "node", "left")
    label = coalesce("label", "node").alias("label")
    labelled = materialize(labelled.select("fingerprint", "key", label))
    canonical_keys = labelled.groupBy("label").agg(F.min("key").alias("first"))
    classes = join_group_aggregate(labelled, canonical_keys, "label").select(
        "fingerprint", "first"
    )
    canonical_key = when(isnull("key.id"), col("key")).otherwise(col("first"))
    return join_group_aggregate(sketches, classes, "fingerprint", "left").select(
        "key",
        canonical_key["id"].alias("class_id"),
        (canonical_key == col("key")).alias("kept"),
    )


def _label_near_duplicates(
    docs: DataFrame, nodes: DataFrame, config: TextDedupConfig
) -> DataFrame:
    """Assign a class ``label`` to each ``node`` (distinct text) that shares a bucket."""
    load = greatest(col("words") / config.block_words, lit(1 / _BLOCK_TEXTS))
    shingle_count = (col("words") - config.shingle_words + 1).alias("shingles")
    bucket = explode("buckets").alias("bucket")
    entries = nodes.select("node", load.alias("load"), shingle_count, bucket)
    hubs = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    members = materialize(
        join_group_aggregate(entries, hubs.filter("size > 1").drop("size"), "bucket")
    )
    assignments = materialize(
        _assign_blocks(materialize(_select_hubs(members)), xxhash64("hub"))
    )
    assignments = assignments.withColumn("label", col("node"))
    candidates = assignments.filter("hub = first_hub")
    candidate_keys = nodes.select("key", "node").join(candidates, "node", "left_semi")
    # Sorted ids are much smaller than keys, so they are more likely to fit in a broadcast join.
    ids = (
        candidate_keys.select(col("key.id").alias("doc_id"))
        .distinct()
        .sortWithinPartitions("doc_id")
    )
    texts = join_group_aggregate(
        docs.select("doc_id", _key(), "text"), ids, "doc_id", "left_semi"
    )
    texts = materialize(
        texts.dropDuplicates(["key"]).join(candidate_keys, "key").select("node", "text")
    )

    def merge_labels(labelled: DataFrame, tiles: DataFrame) -> DataFrame:
        roots = connected_components(
            _find_similarity_links(tiles.join(texts, "node"), config)
        )
        joined = labelled.join(roots.toDF("label", "root"), "label", "left")
        return joined.withColumn("label", coalesce("root", "label")).drop("root")

    labelled = materialize(
        merge_labels(candidates, _build_neighbourhood_tiles(assignments))
    )
    unresolved = materialize(
        _find_unresolved_members(members.select("bucket", "node"), labelled)
    )
    unresolved = _prune_hot_buckets(unresolved, labelled, texts, config)
    if not unresolved.isEmpty():
        labelled = merge_labels(labelled, _bucket_tiles(unresolved))
    return labelled.select("node", "label")


def _select_hubs(members: DataFrame) -> DataFrame:
    """Return a row for each text's smallest ``hub``, and one for its most frequent if different."""
    size_aggs = F.max("load").alias("load"), F.min("shingles").alias("shingles")
    hub_counts = members.groupBy("node", "hub").agg(
        F.count("*").alias("votes"), *size_aggs
    )
    hub_aggs = F.min("hub").alias("first_hub"), max_by("hub", "votes").alias(
        "usual_hub"
    )
    hub = explode(array_distinct(array("first_hub", "usual_hub")))
    return (
        hub_counts.groupBy("node")
        .agg(*hub_aggs, *size_aggs)
        .withColumn("hub", hub)
        .drop("usual_hub")
    )


def _assign_blocks(texts: DataFrame, group: Column) -> DataFrame:
    """Add each text's ``group``, the group's number of ``blocks`` and the text's ``block`` key.

    Small blocks balance load across tasks, while large blocks replicate each text to fewer tiles.
    Block size therefore grows with the square root of the group size, as far as memory allows.
    """
    grouped = texts.withColumn("group", group)
    count = F.count("*")
    blocks_for_balance = least(count / _SMALL_BLOCK_TEXTS, sqrt(count) / 2)
    num_blocks = least(ceil(greatest(F.sum("load"), blocks_for_balance)), count)
    with_counts = join_group_aggregate(
        grouped, grouped.groupBy("group").agg(num_blocks.alias("blocks")), "group"
    )
    return with_counts.withColumn(
        "block", _block_key(col("group"), _hash_block_index(0))
    )


def _hash_block_index(seed: int) -> Column:
    return pmod(xxhash64("node", lit(seed)), col("blocks"))


def _block_key(group: Column, block_index: Column) -> Column:
    return xxhash64(group, block_index.cast("long"))


def _build_neighbourhood_tiles(labelled: DataFrame) -> DataFrame:
    """Hash each text into two blocks of its neighbourhood so classes can merge across blocks."""
    tiles = array_distinct(
        array("block", _block_key(col("group"), _hash_block_index(1)))
    )
    return labelled.select(explode(tiles).alias("tile"), "node", "label")


def _find_unresolved_members(members: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple classes and multiple blocks."""
    joined = members.join(labelled.drop("hub"), "node")
    is_unresolved = (F.min("label") < F.max("label")) & (
        F.min("block") < F.max("block")
    )
    buckets = joined.groupBy("bucket").agg(
        is_unresolved.alias("mixed"), F.min("label").alias("hub")
    )
    columns = "bucket", "node", "label", "hub", "load", "shingles"
    return join_group_aggregate(joined, buckets.filter("mixed"), "bucket").select(
        *columns
    )


def _prune_hot_buckets(
    unsettled: DataFrame, labelled: DataFrame, texts: DataFrame, config: TextDedupConfig
) -> DataFrame:
    """Drop hot bucket members that cannot match another class, and return those still unresolved.

    Texts with ``a`` and ``b`` shingles reach the threshold ``t`` only if they share at least
    ``t * (a + b) / (1 + t)`` shingles, and never fewer than ``t * a``.
    """
    classes = unsettled.groupBy("bucket", "label").agg(
        F.min("shingles").alias("shortest")
    )
    bucket_stats = classes.groupBy("bucket").agg(F.min("shortest"), F.count("*"))
    bucket_stats = bucket_stats.toDF("bucket", "shortest", "classes")
    hot_buckets = materialize(
        bucket_stats.filter(col("classes") > config.crowded_classes)
    )
    if hot_buckets.isEmpty():
        return unsettled
    hot_nodes = (
        unsettled.join(hot_buckets, "bucket", "left_semi")
        .select("node", "label")
        .distinct()
    )
    shared_counts = _count_shared_shingles(texts.join(hot_nodes, "node"), config)
    t, size = config.threshold, col("shingles")
    min_overlap = (
        greatest(t * size, t * (size + col("shortest")) / (1 + t)) - _ROUNDING_TOLERANCE
    )
    members = join_group_aggregate(
        unsettled.join(hot_buckets, "bucket", "left"), shared_counts, "node", "left"
    )
    candidates = members.filter(isnull("shortest") | (col("shared") >= min_overlap))
    return materialize(
        _find_unresolved_members(
            materialize(candidates.select("bucket", "node")), labelled
        )
    )


def _count_shared_shingles(texts: DataFrame, config: TextDedupConfig) -> DataFrame:
    """For each ``node``, count the shingles ``shared`` with any text that has a different label."""

    def compute_strips(batch: list[str]) -> list[np.ndarray]:
        return [
            _compute_shingle_strips(hashes, config).view(np.int64)
            for hashes in _hash_words(batch)
        ]

    strip = explode(apply_text_udf(compute_strips, "array<bigint>", col("text"))).alias(
        "strip"
    )
    strips = texts.select("node", "label", strip)
    strip_flags = strips.groupBy("strip").agg(
        (F.min("label") < F.max("label")).alias("several")
    )
    shared = join_group_aggregate(
        strips, strip_flags.filter("several").select("strip"), "strip"
    )
    return shared.groupBy("node").agg(F.count("*").alias("shared"))


def _bucket_tiles(unsettled: DataFrame) -> DataFrame:
    """Build tiles covering every pair of texts in the same bucket but different classes."""
    texts = unsettled.groupBy("node", "label", "load").agg(F.min("hub").alias("hub"))
    classes = texts.groupBy("label").agg((F.sum("load") > 1).alias("large"))
    group = xxhash64("large", when(col("large"), col("label")).otherwise(col("hub")))
    texts = materialize(
        _assign_blocks(join_group_aggregate(texts, classes, "label"), group)
    )
    members = unsettled.select("bucket", "node").join(texts, "node")
    partner_groups = members.groupBy(
        "bucket", struct("group", "blocks").alias("partner")
    ).agg(F.min("label").alias("lowest"), F.max("label").alias("highest"))
    partner_block = _block_key(col("partner.group"), col("number"))
    tile = xxhash64(least("block", partner_block), greatest("block", partner_block))
    return (
        members.join(partner_groups, "bucket")
        .filter("label != lowest OR label != highest")
        .select("node", "label", "block", "partner")
        .distinct()
        .withColumn("number", explode(sequence(lit(0), col("partner.blocks") - 1)))
        .select(tile.alias("tile"), "node", "label")
    )


def _find_similarity_links(tiles: DataFrame, config: TextDedupConfig) -> DataFrame:
    """Return edges connecting the labels of texts that reach the threshold within each tile."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        texts = tile["text"].combine_chunks()
        hashes = (
            h
            for rows in iter_batch_slices(texts)
            for h in _hash_words(texts[rows].to_pylist())
        )
        strip_sets = [
            _compute_shingle_strips(word_hashes, config) for word_hashes in hashes
        ]
        non_empty = np.flatnonzero([len(strips) for strips in strip_sets])
        labels, nodes = np.unique(
            tile["label"].to_numpy()[non_empty], return_inverse=True
        )
        left, right = np.nonzero(
            pairwise_jaccard([strip_sets[i] for i in non_empty]) >= config.threshold
        )
        roots = labels[find_local_roots(len(labels), nodes[left], nodes[right])]
        return pa.table(
            {"label": labels[roots != labels], "root": roots[roots != labels]}
        )

    grouped = tiles.select("tile", "label", "text").groupBy("tile")
    return grouped.applyInArrow(build_spanning_forest, "label long, root long")


def _compute_sketches(texts: list[str], config: TextDedupConfig) -> list[tuple]:
    return [
        (
            xxhash.xxh3_128_digest(word_hashes.tobytes()),
            len(word_hashes),
            compute_band_keys(
                _compute_shingle_strips(word_hashes, config),
                config.bands,
                config.band_rows,
            ),
        )
        for word_hashes in _hash_words(texts)
    ]


def _hash_words(texts: list[str]) -> list[np.ndarray]:
    words = CodePointBatch(texts).words(is_visible)
    return [words.hashes[span] for span in words.by_text()]


def _compute_shingle_strips(
    word_hashes: np.ndarray, config: TextDedupConfig
) -> np.ndarray:
    return hash_unit_strips(rolling_hashes(word_hashes, config.shingle_words))
