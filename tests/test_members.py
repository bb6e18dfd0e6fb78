"""Test how each ensemble member is fitted, and check Shapley values against brute force."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, unix_date, when

from tests.support import assert_same_rows
from tillbook.models.boosting import BoostingConfig
from tillbook.models.ensemble import TREE_MEMBER_NAMES, train
from tillbook.models.examples import ALL_FEATURES, build_training_set
from tillbook.models.factorization import compute_second_moments, solve_als
from tillbook.models.huber import fit_huber_regression
from tillbook.models.linear import HUBER_THRESHOLD
from tillbook.models.network import RandomNetwork
from tillbook.models.scaling import Scaler
from tillbook.plans.features import read_historical_examples
from tillbook.sources.tables import SourceTables

EXPLAINABLE_MEMBER_NAMES = (*TREE_MEMBER_NAMES, "tweedie", "huber")
STORE_DATE_KEYS = ["store_id", "date"]


@pytest.fixture(scope="module")
def examples(spark, seasonal_data):
    return read_historical_examples(SourceTables(spark, seasonal_data), ["revenue"])[0]


@pytest.fixture(scope="module")
def members(examples):
    return {member.name: member for member in train([examples])}


def collect_feature_matrix(member, df):
    feature_cols = [column.alias(name) for name, column in member.inputs.items()]
    return df.orderBy(STORE_DATE_KEYS).select(feature_cols).toPandas().to_numpy()


def replace_labels(examples, split, label):
    label_col = when(col("split") == split, label).otherwise(col("label"))
    return replace(examples, rows=examples.rows.withColumn("label", label_col))


def brute_force_shapley_values(nodes, row):
    """Compute a tree's Shapley values from its expected output for every feature subset."""

    def expected_output(node, subset):
        if node.left < 0:
            return node.value
        left, right = nodes[node.left], nodes[node.right]
        if node.feature in subset:
            return expected_output(
                left if row[node.feature] <= node.threshold else right, subset
            )
        return (
            left.rows * expected_output(left, subset)
            + right.rows * expected_output(right, subset)
        ) / node.rows

    split_features = {node.feature for node in nodes.values() if node.left >= 0}
    subsets = [
        frozenset(s)
        for size in range(len(split_features) + 1)
        for s in combinations(split_features, size)
    ]
    expectations = {subset: expected_output(nodes[0], subset) for subset in subsets}
    values = np.zeros(len(row))
    for subset in subsets:
        for feature in split_features - subset:
            normalizer = len(split_features) * math.comb(
                len(split_features) - 1, len(subset)
            )
            values[feature] += (
                expectations[subset | {feature}] - expectations[subset]
            ) / normalizer
    return values


def test_boosting_stops_early_when_validation_error_stops_improving(examples):
    shallow_config = BoostingConfig(trees=4, depth=2)
    mislabelled_examples = replace_labels(examples, "validation", lit(1.0))
    trained_members = train(
        [examples, mislabelled_examples], ["squared", "log"], shallow_config
    )
    assert [member.model.getNumTrees for member in trained_members] == [4, 4, 1, 4]


def test_only_squared_member_uses_early_stopping_by_default(members):
    tree_counts = {name: members[name].model.getNumTrees for name in TREE_MEMBER_NAMES}
    assert (
        members["squared"].model.getMaxIter() == 1000
        and 1 < tree_counts["squared"] < 1000
    )
    assert (
        tree_counts["log"]
        == tree_counts["sqrt"]
        == BoostingConfig().fixed_schedule
        == 22
    )


def test_input_features_are_not_rounded_or_clipped(examples, members):
    outliers = {
        "lag_364": -3.21,
        "lag_371": 47.123,
        "lag_728": 1.017,
        "tf": 0.0,
        "mf": 25.013,
    }
    outlier_df = examples.training.limit(1).withColumns(
        {k: lit(value) for k, value in outliers.items()}
    )
    values = outlier_df.select(*ALL_FEATURES).toPandas().iloc[0]
    training_pdf = examples.split("train").select(*ALL_FEATURES).toPandas()
    z_scores = (values - training_pdf.mean()) / training_pdf.std(ddof=0)
    arcsinh_values = values.copy()
    arcsinh_values[["tf", "df", "mf"]] = np.arcsinh(values[["tf", "df", "mf"]] / 0.04)
    arcsinh_values[values.filter(like="lag").index] = np.arcsinh(
        values.filter(like="lag")
    )
    expected_by_member = dict.fromkeys(TREE_MEMBER_NAMES, values) | {
        "tweedie": arcsinh_values
    }
    for name, member in members.items():
        expected = expected_by_member.get(name, z_scores)[list(member.inputs)]
        np.testing.assert_allclose(
            collect_feature_matrix(member, outlier_df)[0], expected, atol=1e-9
        )


def test_training_set_keeps_all_labelled_rows_and_scales_partition_count(
    examples, monkeypatch
):
    monkeypatch.setattr("tillbook.models.examples._PARTITION_BYTES", 4096)
    training_df = build_training_set(examples)
    assert training_df.count() == examples.rows.dropna(subset="label").count()
    assert training_df.select(spark_partition_id()).distinct().count() > 128


def test_tweedie_fit_converges_to_zero_gradient(examples, members):
    member = members["tweedie"]
    training_df = examples.training.where("label >= 0")
    scored_pdf = (
        member.with_raw_output(training_df, "raw").orderBy(STORE_DATE_KEYS).toPandas()
    )
    mean = np.exp(scored_pdf.raw.to_numpy())
    features = collect_feature_matrix(member, training_df)
    gradient = (
        (scored_pdf.label.to_numpy() - mean)
        / np.sqrt(mean)
        @ (features / features.std(axis=0))
    )
    np.testing.assert_allclose(gradient / len(scored_pdf), 0, atol=1e-3)


def test_huber_fit_converges_to_zero_gradient(examples, members):
    member = members["huber"]
    scored_pdf = (
        member.with_raw_output(examples.training, "raw")
        .orderBy(STORE_DATE_KEYS)
        .toPandas()
    )
    clipped_residuals = np.clip(
        (scored_pdf.label - scored_pdf.raw).to_numpy(),
        -HUBER_THRESHOLD,
        HUBER_THRESHOLD,
    )
    gradient = np.append(
        clipped_residuals @ collect_feature_matrix(member, examples.training),
        clipped_residuals.sum(),
    )
    np.testing.assert_allclose(gradient / len(scored_pdf), 0, atol=1e-4)


def test_huber_fit_raises_when_not_converged(spark, monkeypatch):
    df = spark.range(50).selectExpr("id / 50 AS x", "1000 * id AS y")
    assert fit_huber_regression(df, [df.x], df.y, 0.5) == pytest.approx(
        [0, 50_000], abs=1e-3
    )
    monkeypatch.setattr("tillbook.models.huber._MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="still improving"):
        fit_huber_regression(df, [df.x], df.y, 0.5)


def test_only_network_learns_three_way_interaction(spark):
    x = np.random.default_rng(0).normal(size=(3000, 3))
    y = x.prod(axis=1)
    df = spark.createDataFrame(np.column_stack([x, y]).tolist(), ["a", "b", "c", "y"])
    feature_cols = [df.a, df.b, df.c]
    network = RandomNetwork.untrained(3, 256, seed=0)
    network = network.fitted(
        compute_second_moments(df, feature_cols, df.y, network.terms)
    )
    fm_model = solve_als(
        compute_second_moments(df, feature_cols, df.y), features=3, rank=3, seed=0
    )
    assert (
        np.std(network.predict(x) - y) < 0.3 and np.std(fm_model.predict(x) - y) > 0.9
    )


def test_factorization_machine_learns_pairwise_interaction(spark):
    x = np.random.default_rng(0).normal(size=(3000, 3))
    y = 1 + 0.5 * x[:, 0] - 2 * x[:, 1] * x[:, 2]
    df = spark.createDataFrame(np.column_stack([x, y]).tolist(), ["a", "b", "c", "y"])
    moments = compute_second_moments(df, [df.a, df.b, df.c], df.y)
    np.testing.assert_allclose(
        solve_als(moments, features=3, rank=2, seed=0).predict(x), y, atol=0.05
    )


def test_scaler_uses_population_stddev_and_handles_constants_and_nulls(spark):
    rows = [(1.0, 0.1, None), (3.0, 0.1, None), (None, 0.1, None)]
    df = spark.createDataFrame(rows, "varied double, constant double, absent double")
    scaler = Scaler.fit(df, df.columns)
    assert_same_rows(
        df.select(*map(scaler.standardised, df.columns)).collect(),
        [(-1.0, 0.0, None), (1.0, 0.0, None), (None, 0.0, None)],
    )


def test_tree_contributions_are_exact_shapley_values(examples, members):
    member = members["log"]
    sample_df = examples.observed.where(unix_date("date") % 900 == 0)
    nodes = member.nodes.collect()
    trees = [
        {n.id: n for n in nodes if n.tree == i} for i in range(member.model.getNumTrees)
    ]
    expected = [
        sum(
            w * brute_force_shapley_values(tree, row)
            for w, tree in zip(member.model.treeWeights, trees)
        )
        for row in collect_feature_matrix(member, sample_df)
    ]
    actual = (
        sample_df.select(*STORE_DATE_KEYS, member.contributions())
        .orderBy(STORE_DATE_KEYS)
        .collect()
    )
    np.testing.assert_allclose([row[-1] for row in actual], expected, atol=1e-12)


def test_train_rejects_unknown_member(examples):
    with pytest.raises(ValueError, match="forest"):
        train([examples], ["forest"])
