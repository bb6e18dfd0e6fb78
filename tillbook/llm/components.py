"""Connected components of the links between near-duplicates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tillbook.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For links given as two id columns, each ``node`` with the smallest id it reaches, ``root``.

    A node that is its own root has no row. In each pass, every node skips to its smallest
    grandparent and hands its other links to its smallest parent. The links never grow in number,
    long chains halve, and no neighbourhood is ever gathered in one row. Each pass is written to the
    shared folder.
    """
    ends = links.columns
    edges = links.select(greatest(*ends).alias("node"), least(*ends).alias("parent"))
    edges = materialize(edges.filter("node != parent"))
    moving = edges
    while not moving.isEmpty():
        edges = materialize(_compress_paths(edges))
        moving = edges.filter("moved")
    return edges.select("node", col("parent").alias("root"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    # Stored, so that the join on a root with very many children can be split.
    smallest = materialize(edges.groupBy("node").agg(F.min("parent").alias("smallest")))
    is_smallest = col("parent") == col("smallest")
    near = when(is_smallest, col("node")).otherwise(col("smallest"))
    far = coalesce("grandparent", "parent")
    return (
        edges.join(smallest.toDF("parent", "grandparent"), "parent", "left")
        .join(smallest, "node")
        .groupBy(greatest(near, far).alias("node"), least(near, far).alias("parent"))
        .agg(bool_or(~is_smallest | col("grandparent").isNotNull()).alias("moved"))
        .filter("node != parent")
    )


def find_local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes ``0..count - 1`` and links held by one task, the smallest node each reaches."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(skipped := roots[roots], roots):
            roots = skipped
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots
