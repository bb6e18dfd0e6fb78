"""Ranking, top-group selection, quantiles and deterministic sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    concat_ws,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tillbook.functions.arithmetic import as_double, total
from tillbook.sources.workspace import materialize


def with_rank(
    df: DataFrame,
    label_col: str,
    score_col: str,
    *,
    lowest_first: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``rank`` by ``score_col``, nulls last, breaking ties by lowest ``label_col``.

    Each ``partition_by`` key is ranked in a single task, which suits low-cardinality labels such as
    regions or features. Use :func:`with_distributed_rank` when cardinality grows with the data.
    """
    window = Window.partitionBy(*partition_by).orderBy(
        *_rank_ordering(label_col, score_col, lowest_first)
    )
    return df.withColumn("rank", row_number().over(window))


def with_distributed_rank(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Add a global ``rank`` by descending ``score_col`` without moving all rows to one partition.

    Rows are range-partitioned and sorted. The rank is the position within a partition plus the row
    count of all preceding partitions. Range boundaries are sampled, so the sorted rows are
    materialized first.
    """
    sorted_df = materialize(
        df.orderBy(
            *_rank_ordering(label_col, score_col, lowest_first=False)
        ).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    preceding_rows = F.sum("_rows").over(Window.orderBy("_range")) - col("_rows")
    partition_offsets = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select("_range", (preceding_rows + 1 - col("_first")).alias("_shift"))
    )
    rank = (col("_serial") + col("_shift")).cast("int").alias("rank")
    return sorted_df.join(broadcast(partition_offsets), "_range").select(
        *df.columns, rank
    )


def select_top_group(
    df: DataFrame, label_col: str, score_col: str, *, lowest_first: bool = False
) -> DataFrame:
    """Return one row with the top-ranked label as ``answer`` and its score as ``value``.

    Both are null if no group has a score.
    """
    scored = df.filter(col(score_col).isNotNull())
    top_group = scored.orderBy(
        *_rank_ordering(label_col, score_col, lowest_first)
    ).limit(1)
    return top_group.agg(
        F.max(label_col).cast("string").alias("answer"),
        as_double(F.max(score_col)).alias("value"),
    )


def histogram_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles of a low-cardinality ``value_col`` with counts in ``weight_col``.

    Only the histogram is sorted, never the observations. Returns, per key, the observation count
    ``n``, the ``median``, and for each of ``quantiles`` the lowest value whose cumulative share
    reaches it.
    """
    key_window = Window.partitionBy(*keys)
    histogram = df.groupBy(*keys, value_col).agg(F.sum(weight_col).alias(weight_col))
    cumulative = histogram.withColumns(
        {
            "_so_far": F.sum(weight_col).over(key_window.orderBy(value_col)),
            "_all": F.sum(weight_col).over(key_window),
        }
    )
    cum_weight = col("_so_far")
    total_weight = col("_all")

    def min_value_where(condition: Column) -> Column:
        return F.min(when(condition, col(value_col)))

    middle_sum = min_value_where(2 * cum_weight >= total_weight) + min_value_where(
        2 * cum_weight > total_weight
    )
    return cumulative.groupBy(*keys).agg(
        total(weight_col).alias("n"),
        (middle_sum / 2).alias("median"),
        *(
            min_value_where(cum_weight >= total_weight * q).alias(name)
            for name, q in quantiles.items()
        ),
    )


def deterministic_sample(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample the ``size`` rows whose keys have the lowest seeded MD5 digests, numbered by ``draw``.

    For a given seed the sample depends only on the keys, not on row order or file layout.
    """
    digest = md5(
        concat_ws(":", *(col(key).cast("string") for key in keys), lit(str(seed)))
    )
    sort_cols = ["_digest", *keys]
    sampled = df.withColumn("_digest", digest).orderBy(*sort_cols).limit(size)
    return sampled.withColumn(
        "draw", row_number().over(Window.orderBy(*sort_cols))
    ).drop("_digest")


def _rank_ordering(label_col: str, score_col: str, lowest_first: bool) -> list[Column]:
    # Round so that floating-point noise from summation order does not break ties.
    rounded = F.round(score_col, 12)
    return [
        rounded.asc_nulls_last() if lowest_first else rounded.desc_nulls_last(),
        asc(label_col),
    ]
