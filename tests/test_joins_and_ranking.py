"""Test the distributed join and ranking operators against simple reference implementations."""

import random
import statistics

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.support import get_physical_plan, collect_sorted_rows
from tillbook.operators.joins import Dimension, join_dimensions, full_outer_join_all
from tillbook.operators.ranking import (
    histogram_quantiles,
    deterministic_sample,
    with_distributed_rank,
    with_rank,
)
from tillbook.operators.reshape import reindex_by_labels

FACT_ROW_COUNT = 24_000


def create_skewed_fact_df(spark, partitions=16):
    """Create a fact table with one hot key (1/3 of rows), null keys (1/6) and unmatched keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 1100)
    return spark.range(FACT_ROW_COUNT, numPartitions=partitions).select(
        key.alias("key")
    )


def create_dimension_df(spark):
    return spark.range(1000).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(shuffling_spark, how):
    fact_df = create_skewed_fact_df(shuffling_spark)
    dim_df = create_dimension_df(shuffling_spark)
    joined_df = join_dimensions(fact_df, Dimension(dim_df, "key", how))
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )


@pytest.mark.parametrize("partitions", [1, 16])
def test_salted_join_distributes_hot_and_null_keys(spark, settings, partitions):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    joined_df = join_dimensions(
        create_skewed_fact_df(spark, partitions),
        Dimension(create_dimension_df(spark), "key", "left"),
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), count("twice")
    )
    assert (
        max(row_count for _, row_count, _ in partition_sizes_df.collect())
        < FACT_ROW_COUNT / 6
    )


def test_salt_does_not_depend_on_nondeterministic_row_order(shuffling_spark):
    fact_df = create_skewed_fact_df(shuffling_spark).repartition(4)
    dimension = Dimension(create_dimension_df(shuffling_spark), "key")
    plan = get_physical_plan(join_dimensions(fact_df, dimension, in_fixed_order=False))
    assert "_salt" in plan and "monotonically_increasing_id" not in plan


def test_salted_join_distributes_each_of_many_hot_keys(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "250",
        }
    )
    fact_df = spark.range(100_000, numPartitions=2).select(
        (col("id") % 100).alias("key")
    )
    joined_df = join_dimensions(fact_df, Dimension(create_dimension_df(spark), "key"))
    key_partitions = joined_df.select("key", spark_partition_id()).toPandas()
    assert (
        len(key_partitions) == 100_000
        and key_partitions.value_counts().max() <= 100_000 / 250
    )


def test_unskewed_facts_are_not_salted(shuffling_spark):
    fact_df = shuffling_spark.range(FACT_ROW_COUNT).select(
        (col("id") % 50).alias("key")
    )
    assert "_salt" not in get_physical_plan(
        join_dimensions(fact_df, Dimension(create_dimension_df(shuffling_spark), "key"))
    )


def test_dimension_is_broadcast_only_within_threshold(spark, settings):
    fact_df = create_skewed_fact_df(spark)
    dimension = Dimension(create_dimension_df(spark), "key")
    assert "BroadcastHashJoin" in get_physical_plan(join_dimensions(fact_df, dimension))
    settings({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in get_physical_plan(join_dimensions(fact_df, dimension))


def test_salted_join_is_correct_after_task_retry(shuffling_spark):
    def fail_first_attempt(batches):
        yield from batches
        context = TaskContext.get()
        if context.partitionId() == 3 and context.attemptNumber() == 0:
            raise RuntimeError("This task fails on purpose")

    fact_df = create_skewed_fact_df(shuffling_spark)
    dim_df = create_dimension_df(shuffling_spark)
    flaky_df = fact_df.mapInArrow(fail_first_attempt, fact_df.schema)
    joined_df = join_dimensions(flaky_df, Dimension(dim_df, "key"))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key")
    )


def test_full_outer_join_all_keeps_unmatched_rows(spark):
    left_df = spark.createDataFrame([(1, 10), (2, 20)], "month int, sessions int")
    right_df = spark.createDataFrame([(2, 3), (3, 4)], "month int, orders int")
    joined_df = full_outer_join_all(["month"], left_df, right_df)
    assert collect_sorted_rows(joined_df) == [(1, 10, None), (2, 20, 3), (3, None, 4)]


def test_reindex_adds_missing_labels_and_drops_unlisted_labels(spark):
    summary_df = spark.createDataFrame(
        [("b", 1), ("z", 2), (None, 3)], "label string, n int"
    )
    assert collect_sorted_rows(reindex_by_labels(summary_df, "label", ["b", "a"])) == [
        ("a", 2, None),
        ("b", 1, 1),
    ]


def test_distributed_rank_matches_global_window_rank(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    scores = [(f"reason {i}", rng.choice([None, 1, 1, 1, 2, 50])) for i in range(3000)]
    scores_df = spark.createDataFrame(scores, "label string, score bigint")
    expected = collect_sorted_rows(with_rank(scores_df, "label", "score"))
    assert (
        collect_sorted_rows(with_distributed_rank(scores_df, "label", "score"))
        == expected
    )


def test_histogram_quantiles_match_exact_quantiles(spark):
    rng = random.Random(1)
    histogram = [
        (k, rng.randint(0, 9), rng.randint(1, 4))
        for k in range(20)
        for _ in range(k + 1)
    ]
    df = spark.createDataFrame(histogram, "k int, value int, weight int")
    for row in histogram_quantiles(
        df, ["k"], "value", "weight", {"p25": 0.25}
    ).collect():
        values = sorted(
            v for k, v, weight in histogram if k == row.k for _ in range(weight)
        )
        assert (row.n, row.median) == (len(values), statistics.median(values))
        assert row.p25 == values[(len(values) - 1) // 4]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500)
    sampled_rows = collect_sorted_rows(deterministic_sample(df, ["id"], 20, seed=1))
    assert sorted(draw for _, draw in sampled_rows) == list(range(1, 21))
    assert (
        collect_sorted_rows(deterministic_sample(df.repartition(5), ["id"], 20, seed=1))
        == sampled_rows
    )
    assert (
        collect_sorted_rows(deterministic_sample(df, ["id"], 20, seed=2))
        != sampled_rows
    )
