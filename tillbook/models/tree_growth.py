"""Gradient-boosted regression trees with squared loss, fitted from histograms aggregated in Spark.

Threshold, split and stopping rules match MLlib's ``GBTRegressor``. MLlib caches several objects per
row and scans them at each level of each tree. This implementation caches one byte per feature plus
the residual for each row, and each level reads only the smaller child of each split.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tillbook.session import register_module_by_value

register_module_by_value(__name__)

# Early stopping: the minimum relative improvement in validation error for boosting to continue.
MIN_GAIN = 1e-6
_SMALL_ERROR = 0.01
# Split gains within this relative tolerance are treated as ties, and the first split is chosen.
_TIE_TOLERANCE = 1e-10
_BLOCK_ROWS = 1 << 17
# Up to this many thresholds, vectorised comparisons are faster than a binary search per value.
_COMPARED_THRESHOLDS = 128
# Rows per task: enough to justify the task overhead, but at most about 100 MB per cached partition.
_FEWEST_TASK_ROWS = 1 << 21
_MOST_TASK_ROWS = 1 << 22
_TREE_REDUCE_FAN_IN = 16
# Recompute residuals from the labels after this many trees to truncate the RDD lineage.
_LINEAGE_TREES = 40


@dataclass
class Node:
    """A tree node with its count of ``rows`` and mean ``value``. Bins <= ``bin`` go ``left``."""

    rows: int
    value: float
    gain: float = -1.0
    feature: int = -1
    bin: int = -1
    left: int = -1
    right: int = -1


@dataclass(frozen=True)
class FittedTree:
    """A tree's ``nodes``, with parents before children, and the ``weight`` of its output."""

    nodes: list[Node]
    weight: float


@dataclass(frozen=True)
class _BinnedBlock:
    """A block of training or validation rows: ``bins`` of shape (features, rows) and residuals."""

    is_validation: bool
    bins: np.ndarray
    residuals: np.ndarray


def boost_trees(
    rows: DataFrame,
    row_count: int,
    thresholds: Sequence[np.ndarray],
    trees: int,
    learning_rate: float,
    depth: int,
    min_leaf_rows: int,
) -> list[FittedTree]:
    """Fit up to ``trees`` trees on feature columns followed by ``label`` and ``is_validation``.

    Validation rows are held out from training. If there are any, boosting stops early at the first
    tree that fails to reduce the validation error, and that tree is discarded.
    """
    labelled_rdd = _build_block_rdd(rows, row_count, thresholds)
    ensemble = []
    best_error = math.inf
    width = max(2, *(len(edges) + 1 for edges in thresholds))
    cached_rdds: list[RDD] = []
    try:
        while True:
            reset_lineage = len(ensemble) % _LINEAGE_TREES == 0
            source_rdd, pending_trees = (
                (labelled_rdd, ensemble[:])
                if reset_lineage
                else (cached_rdds[-1], ensemble[-1:])
            )
            blocks = source_rdd.map(partial(_update_residuals, pending_trees)).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            cached_rdds.append(blocks)
            root_hist, val_sse, val_count = _aggregate_blocks(
                blocks, partial(_compute_root_histogram_and_error, width)
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if ensemble and val_count:
                error = val_sse / val_count
                if best_error - error < MIN_GAIN * max(error, _SMALL_ERROR):
                    return ensemble[:-1]
                best_error = error
            if len(ensemble) == trees:
                return ensemble
            # The first tree fits the labels. Later trees fit the negative gradient (2 * residual).
            scale, weight = (2.0, learning_rate) if ensemble else (1.0, 1.0)
            ensemble.append(
                FittedTree(
                    _grow(blocks, root_hist, scale, depth, min_leaf_rows), weight
                )
            )
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()


def _build_block_rdd(
    rows: DataFrame, row_count: int, thresholds: Sequence[np.ndarray]
) -> RDD:
    bin_type = np.min_scalar_type(max(map(len, thresholds)))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            *features, labels, flags = (column.to_numpy() for column in table.columns)
            bins = np.array(list(map(_bucketize, thresholds, features)), bin_type)
            for is_validation in np.unique(flags).tolist():
                mask = flags == is_validation
                fields = (
                    is_validation,
                    bins.compress(mask, axis=1).tobytes(),
                    labels[mask].tobytes(),
                )
                yield pa.record_batch(
                    [[field] for field in fields], ["flag", "bins", "labels"]
                )

    def unpack_block(row: Row) -> _BinnedBlock:
        bins = np.frombuffer(row.bins, bin_type).reshape(len(thresholds), -1)
        return _BinnedBlock(row.flag, bins, np.frombuffer(row.labels))

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    partition_count = max(
        min(parallelism, row_count / _FEWEST_TASK_ROWS), row_count / _MOST_TASK_ROWS
    )
    typed_df = rows.withColumn("label", col("label").cast("double"))
    packed_df = typed_df.mapInArrow(
        pack_blocks, "flag boolean, bins binary, labels binary"
    )
    return packed_df.coalesce(math.ceil(partition_count)).rdd.map(unpack_block)


def _bucketize(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Bin each value by counting the sorted ``thresholds`` below it. NaN goes in the last bin."""
    if len(thresholds) > _COMPARED_THRESHOLDS or np.isnan(thresholds).any():
        return np.searchsorted(thresholds, values)
    bins = np.full(len(values), len(thresholds), np.uint8)
    for threshold in thresholds:
        bins -= (values <= threshold).view(np.uint8)
    return bins


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _aggregate_blocks(blocks: RDD, stats_fn: partial) -> tuple:
    stages = math.ceil(math.log(blocks.getNumPartitions(), _TREE_REDUCE_FAN_IN))
    return blocks.map(stats_fn).treeReduce(
        lambda a, b: tuple(map(add, a, b)), max(stages, 1)
    )


def _grow(
    blocks: RDD, root: np.ndarray, scale: float, depth: int, min_rows: int
) -> list[Node]:
    """Fit a tree to ``scale`` times the residuals, using one pass per level below the root."""
    count, total = root[:, 0].sum(axis=1)
    nodes = [Node(int(count), float(scale * total / count))]
    histograms = {0: root}
    for level in range(depth):
        splits = []
        for index, histogram in histograms.items():
            if children := _split_node(nodes, nodes[index], histogram, scale, min_rows):
                splits.append(
                    (histogram, *sorted(children, key=lambda child: nodes[child].rows))
                )
        if not splits or level == depth - 1:
            break
        smaller_ids = [smaller_id for _, smaller_id, _ in splits]
        smaller_hists = _aggregate_blocks(
            blocks,
            partial(_compute_node_histograms, root.shape[-1], nodes, smaller_ids),
        )
        histograms = {}
        for (parent_hist, smaller_id, larger_id), smaller_hist in zip(
            splits, smaller_hists
        ):
            histograms |= {
                smaller_id: smaller_hist,
                larger_id: parent_hist - smaller_hist,
            }
    return nodes


def _split_node(
    nodes: list[Node], node: Node, histogram: np.ndarray, scale: float, min_rows: int
) -> tuple[int, ...]:
    """Split ``node`` on the largest variance reduction, if any, and return the child indices."""
    counts, sums = histogram
    cum_counts = counts.cumsum(axis=1)
    cum_sums = scale * np.where(counts > 0, sums, 0).cumsum(axis=1)
    sizes = np.array([cum_counts, cum_counts[:, -1:] - cum_counts])
    means = np.array([cum_sums, cum_sums[:, -1:] - cum_sums]) / np.maximum(sizes, 1)
    gains = (sizes / node.rows).prod(axis=0) * (means[0] - means[1]) ** 2
    gains[sizes.min(axis=0) < min_rows] = 0
    if gains.max() <= np.finfo(float).eps:
        return ()
    best = tuple(np.argwhere(gains >= gains.max() * (1 - _TIE_TOLERANCE))[0].tolist())
    (node.feature, node.bin), node.gain = best, float(gains[best])
    node.left, node.right = len(nodes), len(nodes) + 1
    nodes += (
        Node(int(size[best]), float(mean[best])) for size, mean in zip(sizes, means)
    )
    return node.left, node.right


def _iter_node_masks(
    nodes: Sequence[Node], bins: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each node's index and a boolean mask of the rows that reach it."""
    stack = [(0, np.ones(bins.shape[1], dtype=bool))]
    while stack:
        index, mask = stack.pop()
        yield index, mask
        if (node := nodes[index]).left >= 0:
            left_mask = mask & (bins[node.feature] <= node.bin)
            stack += [(node.left, left_mask), (node.right, mask ^ left_mask)]


def _update_residuals(trees: Sequence[FittedTree], block: _BinnedBlock) -> _BinnedBlock:
    residuals = block.residuals
    for tree in trees:
        leaf_ids = np.zeros(len(residuals), np.min_scalar_type(len(tree.nodes)))
        for index, mask in _iter_node_masks(tree.nodes, block.bins):
            if tree.nodes[index].left < 0:
                leaf_ids += mask * leaf_ids.dtype.type(index)
        outputs = tree.weight * np.array([node.value for node in tree.nodes])
        residuals = residuals - outputs.take(leaf_ids)
    return _BinnedBlock(block.is_validation, block.bins, residuals)


def _compute_root_histogram_and_error(width: int, block: _BinnedBlock) -> tuple:
    """Return the training histogram, validation sum of squared errors and validation row count."""
    if block.is_validation:
        return 0.0, np.square(block.residuals).sum(), len(block.residuals)
    return _compute_histogram(width, block.bins, block.residuals), 0.0, 0


def _compute_node_histograms(
    width: int, nodes: Sequence[Node], wanted: Sequence[int], block: _BinnedBlock
) -> tuple:
    histograms = dict.fromkeys(wanted, 0.0)
    if not block.is_validation:
        for index, mask in _iter_node_masks(nodes, block.bins):
            if index in histograms:
                rows = np.flatnonzero(mask)
                histograms[index] = _compute_histogram(
                    width, block.bins.take(rows, 1), block.residuals[rows]
                )
    return tuple(histograms.values())


def _compute_histogram(
    width: int, bins: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Return row counts and residual sums, each of shape (features, bins)."""
    histogram = np.empty((2, len(bins), width))
    # Taking the marginals of a joint histogram of two features halves the work per row.
    for first in range(0, len(bins), 2):
        second = min(first + 1, len(bins) - 1)
        joint_bins = (
            bins[first].astype(np.min_scalar_type(width * width)) * width + bins[second]
        )
        joint_bins = joint_bins.astype(np.intp)
        for sums, weights in zip(histogram, (None, residuals)):
            joint_hist = np.bincount(joint_bins, weights, width * width).reshape(
                width, width
            )
            sums[first], sums[second] = joint_hist.sum(axis=1), joint_hist.sum(axis=0)
    return histogram
