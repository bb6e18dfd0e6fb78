"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled, concatenated and split into blocks of equal word count.
Slot ``n`` of the mix is assigned to the source whose share of the unit interval contains the
fractional part of ``n`` times the golden ratio, and a source's ``k``-th slot gets its ``k``-th
block. Every contiguous range of slots therefore has the target proportions, to within a few blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from tillbook.llm.rows import join_group_aggregate, row_key
from tillbook.sources.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_FIXED_POINT_SCALE = 1 << 62
_GOLDEN_RATIO_STEP = (
    math.isqrt(5 * _FIXED_POINT_SCALE * _FIXED_POINT_SCALE) - _FIXED_POINT_SCALE
) // 2
_ROWS_PER_WINDOW = 100_000
_LOOKUP_BINS = 1024


@dataclass(frozen=True)
class MixingConfig:
    """Settings for the size of a mix and its blocks."""

    share: float = 1.0
    """Size of the mix, as a multiple of the corpus word count."""
    max_epochs: int = 3
    """Maximum number of passes over a source."""
    block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``schedule`` has one row per document segment in a block. ``slot`` and ``position`` give the
    training order, and the segment spans ``words`` words starting at ``first_word``. Slots assigned
    to a source that has already met its target stay empty, which happens only at the very end.
    """

    documents: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return each input row's size, source size, source target and sampled word count."""
        columns = "doc_id", "size", "source_size", "target", "taken", "source"
        return self._with_taken().select(*columns)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of ``docs`` as many times as the mix samples it.

        Texts are never truncated: the document that crosses its source's target is rounded to the
        nearest whole number of copies.
        """
        copies = F.round(try_divide(F.sum("taken"), F.sum("size"))).cast("int")
        copy_counts = self._with_taken().groupBy("key").agg(copies.alias("copies"))
        keyed_docs = docs.select(_key().alias("key"), struct("*").alias("row"))
        return (
            join_group_aggregate(keyed_docs, copy_counts.filter("copies > 0"), "key")
            .select("row", explode(sequence(lit(1), "copies")))
            .select("row.*")
        )

    def _with_taken(self) -> DataFrame:
        sampled_word_counts = self.schedule.groupBy("row_no").agg(
            F.sum("words").alias("taken")
        )
        return self.documents.join(sampled_word_counts, "row_no", "left").fillna(
            {"taken": 0}
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = get(lit([float(value) for value in weights]), source_index % len(weights))
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixingConfig = MixingConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` (doc_id, source, text) in proportion to ``weights`` (source, weight).

    A source's target is capped at ``max_epochs`` times its size, and the excess is redistributed
    to the others by weight. Each source then contributes its target, rounded to a whole word. The
    result is deterministic regardless of input partitioning.

    Null is treated as a regular source. Sources without a positive weight and null or empty texts
    contribute nothing. Long texts span multiple blocks. Rows with null or duplicate ids count as
    separate documents, extra columns are ignored, and empty input produces an empty mix.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = docs.select(
        "doc_id", "source", _key().alias("key"), word_count.alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row_no", monotonically_increasing_id())
    )
    sources = materialize(_compute_source_targets(doc_sizes, weights, config))
    num_blocks, max_source_rows = sources.agg(F.sum("blocks"), F.max("rows")).first()
    documents = _join_on_source(doc_sizes, sources)
    segments = _split_into_blocks(documents, max_source_rows or 1, config)
    schedule = segments.join(
        _assign_block_slots(sources, num_blocks or 0), ["source_no", "block"]
    )
    columns = (
        "slot",
        "position",
        "doc_id",
        "source",
        "epoch",
        "first_word",
        "words",
        "row_no",
    )
    return MixPlan(documents, schedule.select(*columns))


def _key() -> Column:
    return row_key("doc_id", "source", "text")


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    renamed_lookup = source_lookup.withColumnRenamed("source", "same_source")
    join_condition = col("source").eqNullSafe(col("same_source"))
    return df.join(renamed_lookup, join_condition, "left").drop("same_source")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixingConfig
) -> DataFrame:
    """Return one row per source with its target word count and block range."""
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    weight = coalesce("weight", lit(0.0))
    cap = col("source_size") * config.max_epochs
    global_window = Window.partitionBy()
    name_window = Window.orderBy(col("source").asc_nulls_last())
    saturation_window = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    # Water-filling: assume only the sources that saturate before this one are capped, and split
    # the remaining budget by weight. The highest of these candidate levels is the solution.
    capped_words = (
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, 0))
        - cap
    )
    uncapped_weight = F.sum(weight).over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    budget = F.sum("source_size").over(global_window) * config.share
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return (
        _join_on_source(source_sizes, weights)
        .withColumn("level", try_divide(budget - capped_words, uncapped_weight))
        .withColumn("target", least(cap.cast("double"), level * weight))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", ceil(col("quota") / config.block_words))
        .withColumn("source_no", row_number().over(name_window))
        .withColumn("blocks_before", F.sum("blocks").over(name_window) - col("blocks"))
        .drop("level")
    )


def _assign_block_slots(sources: DataFrame, num_blocks: int) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of every source."""
    bin_width = num_blocks // _LOOKUP_BINS + 1
    low = col("blocks_before")
    high = col("blocks_before") + col("blocks") - 1
    bins = explode(
        sequence(_integer_divide(low, bin_width), _integer_divide(high, bin_width))
    ).alias("bin")
    source_ranges = sources.filter("blocks > 0").select(
        "source_no", "blocks", "blocks_before", bins
    )
    scaled_fraction = pmod(
        (col("slot") + 1).cast("decimal(18,0)") * _GOLDEN_RATIO_STEP,
        lit(_FIXED_POINT_SCALE),
    )
    # No gap between n golden-ratio points is wider than 2 / n, so generating twice as many points
    # as blocks guarantees every source enough slots.
    source_slots = (
        sources.sparkSession.range(2 * num_blocks)
        .toDF("slot")
        .withColumn(
            "point", _integer_divide(scaled_fraction * num_blocks, _FIXED_POINT_SCALE)
        )
        .withColumn("bin", _integer_divide(col("point"), bin_width))
        .join(source_ranges, "bin")
        .filter(col("point").between(low, high))
        .withColumn("stretch", _integer_divide(col("slot"), math.isqrt(num_blocks) + 1))
    )
    ranked = _with_exclusive_prefix_sum(
        source_slots, "block", lit(1), ["source_no"], ["slot"]
    )
    return ranked.filter("block < blocks").select("source_no", "block", "slot")


def _split_into_blocks(
    documents: DataFrame, max_source_rows: int, config: MixingConfig
) -> DataFrame:
    """Reshuffle each source every epoch and split it into blocks up to its quota."""
    last_epoch = _integer_divide(col("quota") - 1, col("source_size"))
    bucket_bits = max(8, (max_source_rows // _ROWS_PER_WINDOW).bit_length())
    shuffled = (
        documents.filter("size > 0 AND quota > 0")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("draw", xxhash64("key", "epoch", lit(config.seed)))
        .withColumn("stretch", shiftright("draw", 64 - bucket_bits))
    )
    partition_cols = ["source_no", "epoch"]
    order_cols = ["draw", "key", "row_no"]
    with_offsets = _with_exclusive_prefix_sum(
        shuffled, "before", col("size"), partition_cols, order_cols
    )
    start = col("epoch") * col("source_size") + col("before")
    end = least(start + col("size"), "quota")
    block_words = config.block_words
    block_start = col("block") * block_words
    segment_start = greatest(start, block_start)
    return (
        with_offsets.filter(start < end)
        .withColumn(
            "block",
            explode(
                sequence(
                    _integer_divide(start, block_words),
                    _integer_divide(end - 1, block_words),
                )
            ),
        )
        .withColumn("position", segment_start - block_start)
        .withColumn("first_word", segment_start - start)
        .withColumn("words", least(end, block_start + block_words) - segment_start)
    )


def _with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    partition_cols: list[str],
    order_cols: list[str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows with the same ``partition_cols``.

    The ``stretch`` column must split the sort order into contiguous buckets. Each bucket is summed
    independently, so even a heavily skewed key is distributed across the cluster.
    """
    running_total = F.sum("total").over(
        Window.partitionBy(*partition_cols).orderBy("stretch")
    )
    buckets = df.groupBy(*partition_cols, "stretch").agg(F.sum(value).alias("total"))
    buckets = buckets.select(
        *partition_cols, "stretch", (running_total - col("total")).alias("run_start")
    )
    bucket_window = Window.partitionBy(*partition_cols, "stretch").orderBy(*order_cols)
    local_prefix_sum = (
        F.sum(value).over(bucket_window.rowsBetween(Window.unboundedPreceding, 0))
        - value
    )
    joined = df.withColumn(output_col, local_prefix_sum).join(
        buckets, [*partition_cols, "stretch"]
    )
    return joined.withColumn(output_col, col(output_col) + col("run_start"))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
