"""MLlib compatibility for fitted trees: split thresholds and the saved model format."""

import json
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.models.tree_growth import FittedTree, Node
from tillbook.sources.filesystem import join_path
from tillbook.sources.workspace import create_scratch_folder

_THRESHOLD_SAMPLE_ROWS = 10_000
_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


def find_thresholds(
    df: DataFrame, row_count: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Return each column's candidate split thresholds, matching ``GBTRegressor`` for ``seed``.

    Thresholds are quantiles of a bounded sample. The JVM sampler is required to get the same rows.
    """
    spark, max_bins = df.sparkSession, min(max_bins, row_count)
    fraction = min(max(max_bins * max_bins, _THRESHOLD_SAMPLE_ROWS) / row_count, 1.0)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sample_jrdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
        sample_jdf = spark._jsparkSession.createDataFrame(sample_jrdd, df._jdf.schema())
        df = DataFrame(sample_jdf, spark)
    columns = np.array(df.collect(), dtype=float).T
    return [
        _compute_quantile_thresholds(values, fraction * row_count, max_bins)
        for values in columns
    ]


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[FittedTree],
    thresholds: Sequence[np.ndarray],
    params: Mapping[str, float],
) -> GBTRegressionModel:
    """Convert the trees to an MLlib model for JVM scoring. Node impurities are unused, so NaN."""

    def build_metadata_json(class_name: str, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "sparkVersion": spark.version,
        }
        identity = {"uid": f"{class_name}_{uuid.uuid4().hex[:12]}", "timestamp": 0}
        settings = {
            "paramMap": {"impurity": "variance"} | (dict(params) if sizes else {})
        }
        return json.dumps(
            header | identity | settings | {"defaultParamMap": {}} | sizes
        )

    def serialize_node(index: int, node: Node) -> tuple:
        threshold = [thresholds[node.feature][node.bin]] if node.left >= 0 else []
        stats = [node.rows, node.rows * node.value, np.nan]
        split = (node.feature, threshold, -1)
        return (
            index,
            node.value,
            np.nan,
            stats,
            node.rows,
            node.gain,
            node.left,
            node.right,
            split,
        )

    def create_df(rows: list[tuple], schema: str) -> DataFrame:
        records = pa.array(rows, pa.struct(to_arrow_schema(StructType.fromDDL(schema))))
        return spark.createDataFrame(pa.Table.from_struct_array(records)).coalesce(1)

    model_metadata = build_metadata_json(
        "GBTRegressionModel", numFeatures=len(thresholds), numTrees=len(trees)
    )
    tree_metadata = build_metadata_json("DecisionTreeRegressionModel")
    tree_rows = [(i, tree_metadata, tree.weight) for i, tree in enumerate(trees)]
    node_rows = [
        (i, serialize_node(*node))
        for i, tree in enumerate(trees)
        for node in enumerate(tree.nodes)
    ]
    path = join_path(create_scratch_folder(spark), "model")
    create_df([(model_metadata,)], "value string").write.text(
        join_path(path, "metadata")
    )
    create_df(tree_rows, "treeID int, metadata string, weights double").write.parquet(
        join_path(path, "treesMetadata")
    )
    create_df(node_rows, _NODES_SCHEMA).write.parquet(join_path(path, "data"))
    return GBTRegressionModel.load(path)


def _compute_quantile_thresholds(
    sample: np.ndarray, expected_rows: float, max_bins: int
) -> np.ndarray:
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    # Like MLlib, infer the zero count as the expected sample size minus the non-zero count.
    zero_count = expected_rows - counts.sum()
    if zero_count > np.finfo(float).eps * counts.sum() * 100:
        index = np.searchsorted(values, 0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts.astype(float), index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    thresholds = []
    cum_counts = counts.cumsum().tolist()
    target = stride = expected_rows / max_bins
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(cum_count - target) < abs(next_cum_count - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)
