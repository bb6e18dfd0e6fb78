"""Join operators that handle data skew."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)

from tillbook.session import run_concurrently

# Approximate stored bytes to sample per task for hot key detection. This gives an average of at
# least a few hundred sampled rows per task, regardless of the number of tasks.
_SAMPLE_BYTES_PER_TASK = 1 << 15
# Keys with fewer sampled rows than this are not worth salting, even if they dominate a small table.
_FEW_ROWS = 200
# Salts are hash partitioned, so several are needed per task to distribute the load evenly.
_SALTS_PER_TASK = 4
# Runs of 2^10 consecutive rows share a salt seed so that the salt column compresses well.
_RUN_BITS = 10


class Dimension(NamedTuple):
    """A dimension table with its unique join key (``key``) and join type (``how``)."""

    rows: DataFrame
    key: str
    how: Literal["inner", "left"] = "inner"


def join_dimensions(
    fact_df: DataFrame, *dimensions: Dimension, in_fixed_order: bool = True
) -> DataFrame:
    """Join a stored fact table to each dimension in order.

    Dimensions within the session's broadcast threshold are broadcast. Larger ones need a shuffle
    join, where a hot key, such as a best-selling product or a huge order, would overload one task.
    Hot keys, including null, are therefore salted in proportion to their row counts, and only their
    dimension rows are replicated for each salt. Hot keys are detected by sampling, which affects
    only partition balance and never the join result.

    ``in_fixed_order`` means that a retried task returns rows in the same order, as a scan does, so
    salts can be derived from row position. Pass ``False`` for facts that have been shuffled: only
    their partition assignment is deterministic.
    """
    shuffle_keys = [dim.key for dim in dimensions if not _fits_broadcast(dim.rows)]
    hot_keys_by_column = dict(
        zip(
            shuffle_keys,
            run_concurrently(
                partial(_find_hot_keys, fact_df, key) for key in shuffle_keys
            ),
        )
    )
    if any(hot_keys_by_column.values()):
        # Compute the salt seed once, before all joins, because it blocks predicate pushdown.
        run_id = shiftright(monotonically_increasing_id(), _RUN_BITS)
        salt_seed = F.hash(spark_partition_id()) + (run_id if in_fixed_order else 0)
        fact_df = fact_df.withColumn("_dealt", salt_seed)
    for dimension in dimensions:
        dim_df, key, how = dimension
        if hot_keys_by_column.get(key):
            fact_df = _salted_join(fact_df, dimension, hot_keys_by_column[key])
        else:
            fact_df = fact_df.join(
                dim_df if key in shuffle_keys else broadcast(dim_df), key, how
            )
    return fact_df.drop("_dealt")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def full_outer_join_all(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Full outer join summaries that each have one row per key, using a single shuffle.

    A summary's columns are null for keys it lacks. With no keys, combine single-row summaries.
    """
    union_df = union_all(summaries)
    agg_exprs = [
        F.max(name).alias(name) for name in union_df.columns if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*agg_exprs)


def _salted_join(
    fact_df: DataFrame, dimension: Dimension, hot_keys: Mapping[int, list]
) -> DataFrame:
    dim_df, key, how = dimension
    num_salts = lit(1)
    for salt_count, key_values in hot_keys.items():
        is_hot = col(key).isin([value for value in key_values if value is not None])
        num_salts = when(
            is_hot | (isnull(key) & (None in key_values)), salt_count
        ).otherwise(num_salts)
    replicated_dim_df = dim_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_fact_df = fact_df.withColumn("_salt", pmod("_dealt", num_salts).cast("int"))
    return salted_fact_df.join(replicated_dim_df, [key, "_salt"], how).drop("_salt")


def _find_hot_keys(rows: DataFrame, key: str) -> dict[int, list]:
    """Return keys with at least an average task's row count, grouped by required number of salts.

    There are at most as many hot keys as tasks, and their total salt count is a small multiple of
    the task count. Adaptive query execution balances the remaining keys.
    """
    keys_df = rows.select(key)
    num_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = num_tasks * _SAMPLE_BYTES_PER_TASK / max(_estimated_bytes(keys_df), 1)
    sample_df = keys_df.sample(min(1.0, fraction), seed=0)
    counts_df = sample_df.rollup(key).agg(
        grouping(key).alias("_is_all"), count("*").alias("_rows")
    )
    # The first row is the rollup's grand total for the sample.
    top_counts = counts_df.orderBy(desc("_is_all"), desc("_rows")).take(1 + num_tasks)
    hot_keys = defaultdict(list)
    for row in top_counts[1:]:
        skew_factor = row["_rows"] / top_counts[0]["_rows"] * num_tasks
        if skew_factor >= 1 and row["_rows"] >= _FEW_ROWS:
            hot_keys[_SALTS_PER_TASK << math.ceil(math.log2(skew_factor))].append(
                row[key]
            )
    return hot_keys


def _fits_broadcast(rows: DataFrame) -> bool:
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
