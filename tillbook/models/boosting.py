"""Gradient-boosted tree members of the ensemble."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expm1, lit, log1p, sqrt

from tillbook.models.base import AttributableMember
from tillbook.models.encoding import FeatureEncoding
from tillbook.models.examples import (
    CORE_FEATURES,
    NEUTRAL_LABEL,
    Examples,
    assemble_features,
)
from tillbook.models.mllib_trees import to_mllib_model, find_thresholds
from tillbook.models.tree_growth import MIN_GAIN, boost_trees
from tillbook.models.tree_shapley import Tree, make_shapley_udf
from tillbook.sources.filesystem import join_path
from tillbook.sources.workspace import create_scratch_folder


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Spark scans the training set once per level of every tree.

    With early stopping, a member adds up to ``trees`` trees while the validation error decreases.
    Other members must not use the validation error, and train :attr:`fixed_schedule` trees.
    """

    trees: int = 1000
    learning_rate: float = 0.2
    depth: int = 5
    bins: int = 64
    min_leaf_days: int = 20
    residual_share: float = 0.01

    def __post_init__(self):
        is_too_small = (
            min(self.trees, self.min_leaf_days) < 1 or self.depth < 0 or self.bins < 2
        )
        if is_too_small or not 0 < self.learning_rate <= 1:
            raise ValueError(f"No trees can be grown with {self}")

    @property
    def fixed_schedule(self) -> int:
        """The number of trees needed to shrink the learnable residual to ``residual_share``.

        The first tree has full weight, and each later one removes a ``learning_rate`` fraction of
        the remaining residual. The result is capped at ``trees``.
        """
        decay = max(1 - self.learning_rate, self.residual_share)
        return min(1 + math.ceil(math.log(self.residual_share, decay)), self.trees)


class _LabelTransform(NamedTuple):
    forward: Callable[[Column], Column]
    inverse: Callable[[Column], Column]


# Supported label transforms. Log and square root dampen spikes.
_LABEL_TRANSFORMS = {
    None: _LabelTransform(lit, lit),
    "log": _LabelTransform(log1p, expm1),
    "sqrt": _LabelTransform(sqrt, lambda raw: raw * raw),
}


@dataclass(frozen=True)
class TreeMemberConfig:
    """Settings for a member boosted with squared loss on the label or a ``transform`` of it.

    With ``stop_early``, training stops once the validation error no longer decreases. Validation
    labels are used only for early stopping.
    """

    name: str
    seed: int
    transform: str | None = None
    stop_early: bool = False


@dataclass(frozen=True)
class BoostedTrees(AttributableMember):
    """A trained gradient-boosted tree member."""

    model: GBTRegressionModel
    transform: str | None

    def with_raw_output(self, df: DataFrame, output_col: str) -> DataFrame:
        scored = self.model.transform(
            df.select("*", assemble_features(self.inputs.values()))
        )
        return scored.withColumnRenamed("prediction", output_col).drop("features")

    def in_label_units(self, raw_output: Column) -> Column:
        return _LABEL_TRANSFORMS[self.transform].inverse(raw_output)

    @property
    def base_value(self) -> float:
        return sum(tree.expected_value for tree in self._trees)

    def contributions(self) -> Column:
        return make_shapley_udf(self._trees)(*self.inputs.values())

    @cached_property
    def nodes(self) -> DataFrame:
        """One row per node of every tree, read from the saved model.

        Its size is bounded by :class:`BoostingConfig` alone. ``rows`` counts the training rows that
        reach the node. For leaves, ``left`` and ``right`` are -1.
        """
        spark = self.examples.rows.sparkSession
        path = join_path(create_scratch_folder(spark), "model")
        self.model.save(path)
        return spark.read.parquet(join_path(path, "data")).selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.prediction AS value",
            "nodeData.impurityStats[0] AS `rows`",
            "nodeData.gain",
            "nodeData.leftChild AS `left`",
            "nodeData.rightChild AS `right`",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        )

    @cached_property
    def _trees(self) -> list[Tree]:
        weights = self.model.treeWeights
        nodes_by_tree: list[dict] = [{} for _ in weights]
        for node in self.nodes.collect():
            nodes_by_tree[node.tree][node.id] = node
        return [
            Tree.from_nodes(nodes, weight)
            for nodes, weight in zip(nodes_by_tree, weights)
        ]


def fit_boosted_trees(
    recipe: TreeMemberConfig,
    examples: Examples,
    days: DataFrame,
    boosting: BoostingConfig,
) -> BoostedTrees:
    """Train a tree member on ``days``, the output of ``build_training_set(examples)``.

    Rows with negative labels are excluded when a label transform is set.
    """
    is_validation = col("is_validation")
    encoding = FeatureEncoding()
    df = days if recipe.stop_early else days.filter(~is_validation)
    if recipe.transform:
        df = df.filter(col("label") >= 0)
    num_train, num_validation = df.agg(
        count_if(~is_validation), count_if(is_validation)
    ).first()
    max_trees = boosting.trees if num_validation else boosting.fixed_schedule
    if not num_train:
        df = _build_fallback_training_set(df.sparkSession)
        num_train = 1
        num_validation = 0
        max_trees = 1
    inputs = [column.alias(name) for name, column in encoding.inputs().items()]
    label = _LABEL_TRANSFORMS[recipe.transform].forward(col("label")).alias("label")
    train_df = df.filter(~is_validation).select(inputs)
    thresholds = find_thresholds(train_df, num_train, boosting.bins, recipe.seed)
    trees = boost_trees(
        df.select(*inputs, label, is_validation),
        num_train + num_validation,
        thresholds,
        max_trees,
        boosting.learning_rate,
        boosting.depth,
        boosting.min_leaf_days,
    )
    parameters = {
        "maxIter": max_trees,
        "stepSize": float(boosting.learning_rate),
        "maxDepth": boosting.depth,
        "maxBins": boosting.bins,
        "minInstancesPerNode": boosting.min_leaf_days,
        "validationTol": MIN_GAIN,
        "seed": recipe.seed,
    }
    model = to_mllib_model(df.sparkSession, trees, thresholds, parameters)
    return BoostedTrees(recipe.name, examples, encoding, model, recipe.transform)


def _build_fallback_training_set(spark: SparkSession) -> DataFrame:
    """Build a one-row training set that yields a constant model when there is no history."""
    columns = dict.fromkeys([*CORE_FEATURES, "label"], lit(NEUTRAL_LABEL))
    return spark.range(1, numPartitions=1).withColumns(
        columns | {"is_validation": lit(False)}
    )
