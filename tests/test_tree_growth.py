"""Test boosted tree training for parity with MLlib's GBTRegressor and for resource usage."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, exp, lit, log1p, rand, randn, sqrt

from tillbook.models import tree_growth
from tillbook.models.boosting import BoostingConfig, TreeMemberConfig, fit_boosted_trees
from tillbook.models.examples import CORE_FEATURES, Examples, assemble_features

NUM_DAYS = 16_000


@pytest.fixture(scope="module")
def days(spark):
    features = {name: randn(seed) for seed, name in enumerate(CORE_FEATURES)}
    features |= {"yr": col("id") % 7, "is_p": lit(0), "d1": lit(3)}
    label = exp(col("tf") * col("mf") / 4) + col("yr") / 9 + 3 * rand(99)
    df = spark.range(NUM_DAYS, numPartitions=4).withColumns(features)
    return df.withColumns(
        {"label": label, "is_validation": col("id") % 5 == 0}
    ).checkpoint()


def fit(member_config, df, boosting_config):
    return fit_boosted_trees(
        member_config, Examples("revenue", (), df), df, boosting_config
    )


@pytest.mark.parametrize(
    "recipe, boosting",
    [
        (
            TreeMemberConfig("squared", 42, stop_early=True),
            BoostingConfig(12, learning_rate=0.5, depth=4),
        ),
        (TreeMemberConfig("log", 43, "log"), BoostingConfig(trees=4)),
        (
            TreeMemberConfig("sqrt", 44, "sqrt"),
            BoostingConfig(trees=2, depth=2, bins=300),
        ),
    ],
)
def test_boosted_trees_match_mllib(days, monkeypatch, recipe, boosting):
    monkeypatch.setattr(tree_growth, "_LINEAGE_TREES", 2)
    monkeypatch.setattr(tree_growth, "_FEWEST_TASK_ROWS", 5000)
    member = fit(recipe, days, boosting)

    label_transform = {None: col, "log": log1p, "sqrt": sqrt}[recipe.transform]
    df = days.withColumn("label", label_transform("label")).select(
        "*", assemble_features(member.inputs.values())
    )
    estimator = GBTRegressor(
        maxIter=boosting.trees,
        stepSize=boosting.learning_rate,
        maxDepth=boosting.depth,
        maxBins=boosting.bins,
        minInstancesPerNode=boosting.min_leaf_days,
        validationTol=tree_growth.MIN_GAIN,
        seed=recipe.seed,
    )
    if recipe.stop_early:
        mllib_model = estimator.setValidationIndicatorCol("is_validation").fit(df)
        assert 1 < mllib_model.getNumTrees < boosting.trees
    else:
        mllib_model = estimator.fit(df.where("NOT is_validation"))
    assert member.model.treeWeights == mllib_model.treeWeights
    actual, expected = (
        model.transform(df).select("prediction").toPandas()
        for model in (member.model, mllib_model)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9)
    np.testing.assert_allclose(
        member.model.featureImportances, mllib_model.featureImportances
    )


def test_training_cache_is_compact_and_unpersisted_after_fit(spark, days, monkeypatch):
    def get_cached_rdd_sizes():
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): info.memSize() + info.diskSize() for info in rdd_infos}

    def grow_spy(*args):
        cache_sizes.append(
            sum(
                size
                for rdd_id, size in get_cached_rdd_sizes().items()
                if rdd_id not in baseline
            )
        )
        return original_grow(*args)

    baseline = get_cached_rdd_sizes()
    cache_sizes = []
    original_grow = tree_growth._grow
    monkeypatch.setattr(tree_growth, "_grow", grow_spy)
    fit(TreeMemberConfig("log", 1, "log"), days, BoostingConfig(trees=4, depth=2))
    assert 0 < max(cache_sizes) < 25 * NUM_DAYS
    assert get_cached_rdd_sizes().keys() <= baseline.keys()


@pytest.mark.parametrize("setting", [{"trees": 0}, {"bins": 1}, {"learning_rate": 1.5}])
def test_boosting_config_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match="No trees"):
        BoostingConfig(**setting)


def test_block_rdd_has_at_most_one_partition_per_million_rows(days):
    block_rdd = tree_growth._build_block_rdd(
        days.select("tf", "label", "is_validation"), 3_000_000, [[0.0]]
    )
    assert block_rdd.getNumPartitions() <= 3
