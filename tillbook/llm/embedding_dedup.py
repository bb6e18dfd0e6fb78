"""Find near-duplicate embeddings by range search over a robust-pruned neighbour graph.

1. Deduplicate identical vectors into nodes, and assign each node to enough of its nearest clusters
   to share one with its farthest neighbours. Clusters too large for one task are split into shards.
2. Build a graph per shard, then merge each node's adjacency lists across its shards.
3. For each node, search the merged graph in every shard of its clusters, starting from the shard's
   medoid. Candidates are verified in double precision. Tasks emit only counts and a spanning forest.
4. Audit recall by brute force on a sample of nodes. If recall is too low for any group size, retry
   the search with more overlap and a wider beam.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.batches import broadcast_with_code
from tillbook.llm.components import connected_components, find_local_roots
from tillbook.llm.rows import sample_by_hash, join_group_aggregate, repartition_by_keys
from tillbook.llm.vector_clusters import Clusters, fit_clusters
from tillbook.llm.vector_graph import build_graph, range_search
from tillbook.sources.workspace import materialize

_SEARCH_RESULT_SCHEMA = "node long, links long, root long"
_GROUP_KEYS = ("cluster", "crowd")
# Search slightly beyond the threshold to bridge gaps between true neighbours.
_SEARCH_SLACK = 0.03
_AUDIT_BATCH_SIZE = 1024
_OVERLAP_GROWTH_FACTOR = 1.25


@dataclass(frozen=True)
class GraphSearchConfig:
    """Similarity threshold and tuning parameters for the graph search."""

    min_cosine: float = 0.9
    shard_nodes: int = 2048
    overlap: int = 3
    """Minimum number of clusters each node is assigned to."""
    min_together: float = 0.9
    """Overlap is increased until this fraction of pairs at the threshold share a cluster."""
    degree: int = 16
    beam: int = 16
    fit_sample: int = 16_384
    """Maximum number of nodes in the deterministic sample used to fit the clusters."""
    audit_sample: int = 2048
    """Number of nodes compared against all others to measure recall."""
    min_recall: float = 0.95


@dataclass(frozen=True)
class NearDuplicateResult:
    """One row per input vector, and the minimum audited recall across group sizes."""

    vectors: DataFrame
    recall: float


def find_near_duplicates(
    embeddings: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> NearDuplicateResult:
    """Link rows of ``embeddings`` (vec_id, embedding) with cosine similarity >= ``min_cosine``.

    Each row gets ``n_links`` (the number of other rows linked to it), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that id is its own). There are no
    false positive links.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null id are
    never linked, nor are vectors of different dimensions. Duplicate rows link to each other and
    each appear in the output. Other columns are ignored, and empty input gives empty output.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = is_finite & exists(vector, lambda x: x != 0) & col("vec_id").isNotNull()
    content_hash = struct(
        xxhash64(vector).alias("a"), xxhash64(lit(1), vector).alias("b")
    )
    hashed_rows = embeddings.select(
        "vec_id", when(is_valid, content_hash).alias("content"), vector
    )
    nodes = materialize(
        hashed_rows.filter("content IS NOT NULL")
        .groupBy("content", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    counts_by_dim = nodes.groupBy(size(vector)).count().filter("count > 1").collect()
    dim_results = [
        _search_with_recall_audit(nodes.filter(size(vector) == dim), count, config)
        for dim, count in counts_by_dim
    ]
    empty_df = embeddings.sparkSession.range(0).selectExpr(
        "id node", "id links", "id root"
    )
    results = reduce(DataFrame.union, (links for links, _ in dim_results), empty_df)

    roots = connected_components(results.select("node", "root"))
    linked_nodes = nodes.drop("embedding").join(roots, "node", "left")
    linked_nodes = linked_nodes.join(
        results.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    linked_nodes = materialize(
        linked_nodes.withColumn("root", coalesce("root", "node"))
    )
    min_ids = linked_nodes.groupBy("root").agg(F.min("first_id").alias("smallest"))
    n_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    component_id = coalesce("smallest", "vec_id").cast("long")
    vectors = hashed_rows.drop("embedding").join(
        join_group_aggregate(linked_nodes, min_ids, "root"), "content", "left"
    )
    is_canonical = component_id.eqNullSafe(col("vec_id")).alias("kept")
    columns = (
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        is_canonical,
    )
    return NearDuplicateResult(
        vectors.select(*columns), min([1.0, *(recall for _, recall in dim_results)])
    )


def _search_with_recall_audit(
    nodes: DataFrame, num_nodes: int, config: GraphSearchConfig
) -> tuple[DataFrame, float]:
    """Search same-dimension nodes until ``min_recall`` is met, and return the results and recall."""
    sample_size = config.fit_sample + config.audit_sample
    sample = sample_by_hash(
        nodes.select("content", "embedding"), "content", sample_size
    )
    clusters, config = _fit_clusters_and_overlap(
        _to_unit_vectors(sample.toArrow()["embedding"]), num_nodes, config
    )
    ground_truth = materialize(_count_true_links(nodes, config))
    while True:
        results = materialize(_search_links(nodes, clusters, config))
        recall = _recall(results, ground_truth)
        if recall >= config.min_recall:
            return results, recall
        if config.overlap >= len(clusters) and config.beam >= config.shard_nodes:
            raise RuntimeError(
                f"The widest search finds only {recall:.1%} of the links"
            )
        config = replace(config, overlap=2 * config.overlap, beam=2 * config.beam)


def _fit_clusters_and_overlap(
    sample: np.ndarray, num_nodes: int, config: GraphSearchConfig
) -> tuple[Clusters, GraphSearchConfig]:
    """Return clusters fitted for ``num_nodes`` nodes and a config with the overlap they require.

    More clusters separate more pairs. The audit cannot detect this when links are too rare to
    appear in its sample, so the overlap is first validated on synthetic neighbours. Training
    vectors lie unusually close to their centroids, so held-out vectors are used where available.
    """
    train_vectors = sample[: config.fit_sample]
    probes = sample[-config.audit_sample :]
    dense_group_fraction = config.shard_nodes / 4 / num_nodes
    while True:
        # Target two thirds of a shard per cluster so that few clusters need splitting.
        num_clusters = math.ceil(1.5 * config.overlap * num_nodes / config.shard_nodes)
        num_clusters = num_clusters if num_nodes > config.shard_nodes else 1
        clusters = fit_clusters(
            train_vectors, num_clusters, dense_group_fraction, config.min_cosine
        )
        colocation_rate = clusters.share_together(
            probes, config.min_cosine, config.overlap
        )
        if colocation_rate >= config.min_together:
            return clusters, config
        config = replace(
            config, overlap=math.ceil(_OVERLAP_GROWTH_FACTOR * config.overlap)
        )


def _recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the minimum recall across audited nodes bucketed by log10 of their true link count.

    In a single total, the easy links of a large group would mask missed isolated pairs.
    """
    link_counts = (
        results.join(broadcast(ground_truth), "node")
        .groupBy("node", "true_links")
        .sum("links")
    )
    found_links = col("sum(links)")
    recall = least(
        F.sum(found_links) / F.sum("true_links"), avg(found_links / col("true_links"))
    )
    recall_by_bucket = link_counts.groupBy(floor(log10("true_links"))).agg(
        recall.alias("recall")
    )
    return recall_by_bucket.agg(coalesce(F.min("recall"), lit(1.0))).first()[0]


def _count_true_links(nodes: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Count ``true_links`` per audited ``node`` by brute force, omitting nodes with no links."""
    audit_nodes = sample_by_hash(nodes, "content", config.audit_sample).toArrow()
    queries = audit_nodes["node"].to_numpy(), _to_unit_vectors(audit_nodes["embedding"])
    queries_bc = nodes.sparkSession.sparkContext.broadcast(queries)
    min_cosine = config.min_cosine

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, vectors = queries_bc.value
        link_counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BATCH_SIZE):
                block = batch.slice(start, _AUDIT_BATCH_SIZE)
                query_idx, row_idx = np.nonzero(
                    vectors @ _to_unit_vectors(block["embedding"]).T >= min_cosine
                )
                not_self = ids[query_idx] != block["node"].to_numpy()[row_idx]
                np.add.at(
                    link_counts,
                    query_idx[not_self],
                    block["copies"].to_numpy()[row_idx[not_self]],
                )
        yield pa.record_batch(
            {"node": ids[link_counts > 0], "links": link_counts[link_counts > 0]}
        )

    partial_counts = nodes.select("node", "copies", "embedding").mapInArrow(
        count_partition_links, "node long, links long"
    )
    return partial_counts.groupBy("node").agg(F.sum("links").alias("true_links"))


def _search_links(
    nodes: DataFrame, clusters: Clusters, config: GraphSearchConfig
) -> DataFrame:
    """Return one or more rows per node, with a partial ``links`` count and a reachable ``root``."""
    clustered_nodes = materialize(_placed(nodes, clusters, config.overlap))
    # Each dense group (``crowd``) gets dedicated shards in each of its clusters.
    groups = clustered_nodes.select(
        explode("clusters").alias("cluster"), "crowd"
    ).groupBy(*_GROUP_KEYS)
    shard_counts = materialize(
        groups.agg(ceil(F.count("*") / config.shard_nodes).alias("shards"))
    )
    graph_nodes = clustered_nodes.join(
        _build_merged_graph(_assign_shards(clustered_nodes, shard_counts), config),
        "node",
    )

    partners = shard_counts.select(
        "cluster", struct("crowd", "shards").alias("partner")
    )
    partner_shard = _shard_key(col("partner.crowd"), col("number"))
    tile_key = xxhash64(
        "cluster", least("shard", partner_shard), greatest("shard", partner_shard)
    )
    tiles = (
        _assign_shards(graph_nodes, shard_counts)
        .join(partners, "cluster")
        .filter("crowd != partner.crowd OR crowd < 0")
        .withColumn("number", explode(sequence(lit(0), col("partner.shards") - 1)))
        .withColumn("tile", tile_key)
        .drop("partner", "number", "shards", "crowd")
    )
    by_tile = repartition_by_keys(tiles, "tile").groupBy("tile")
    tile_links = by_tile.applyInArrow(
        lambda tile: _search_tile(tile, config), _SEARCH_RESULT_SCHEMA
    )

    dense_nodes = clustered_nodes.filter("crowd >= 0")
    dense_groups = dense_nodes.groupBy("crowd").agg(
        F.sum("copies").alias("n"), F.min("node").alias("root")
    )
    dense_group_links = join_group_aggregate(
        dense_nodes, dense_groups, "crowd"
    ).selectExpr("node", "n - copies", "root")
    return tile_links.union(dense_group_links)


def _placed(nodes: DataFrame, clusters: Clusters, overlap: int) -> DataFrame:
    """Assign each node its ``clusters``, dense group (``crowd``) and sharding hash (``draw``)."""
    clusters_bc = broadcast_with_code(nodes.sparkSession, clusters)

    def assign_clusters(embeddings: pa.Array) -> pa.Array:
        vectors = _to_unit_vectors(embeddings)
        fields = list(
            clusters_bc.value.nearest(vectors, overlap)
        ), clusters_bc.value.crowd_of(vectors)
        return pa.StructArray.from_arrays(fields, ["clusters", "crowd"])

    assign_clusters_udf = arrow_udf(
        assign_clusters, "clusters array<long>, crowd long"
    ).asNondeterministic()
    columns = "node", "copies", "embedding", "place.*", col("content.a").alias("draw")
    return nodes.withColumn("place", assign_clusters_udf("embedding")).select(*columns)


def _assign_shards(clustered_nodes: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Return one row per node and ``cluster``, with the node's ``shard`` in that cluster."""
    members = clustered_nodes.withColumn("cluster", explode("clusters")).join(
        shard_counts, list(_GROUP_KEYS)
    )
    return members.withColumn("shard", _shard_key(col("crowd"), pmod("draw", "shards")))


def _shard_key(dense_group: Column, shard_number: Column) -> Column:
    return xxhash64(dense_group, shard_number.cast("long"))


def _build_merged_graph(members: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Build a graph per shard and merge each node's ``neighbours`` across its shards."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        ids = shard["node"].to_numpy()
        vectors = _to_unit_vectors(shard["embedding"])
        graph = build_graph(vectors.astype(np.float32), config.degree, config.beam)
        return pa.table({"node": ids, "neighbours": list(ids[graph])})

    key_cols = "cluster", "shard"
    shards = repartition_by_keys(
        members.select(*key_cols, "node", "draw", "embedding"), *key_cols
    ).groupBy(*key_cols)
    adjacency_lists = shards.applyInArrow(
        build_shard_graph, "node long, neighbours array<long>"
    ).groupBy("node")
    return adjacency_lists.agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours")
    )


def _search_tile(tile: pa.Table, config: GraphSearchConfig) -> pa.Table:
    """Search a single shard against itself, or a pair of shards against each other."""
    tile = tile.sort_by([("shard", "ascending"), ("draw", "ascending")])
    ids = tile["node"].to_numpy()
    vectors = _to_unit_vectors(tile["embedding"])
    shards = tile["shard"].to_numpy()
    rows_by_shard = [np.flatnonzero(shards == shard) for shard in np.unique(shards)]
    is_match = np.zeros((len(ids), len(ids)), bool)
    for index_rows, query_rows in zip(rows_by_shard, reversed(rows_by_shard)):
        points = vectors[index_rows].astype(np.float32)
        queries = (
            points
            if query_rows is index_rows
            else vectors[query_rows].astype(np.float32)
        )
        graph = _extract_shard_subgraph(tile.take(index_rows))
        search_threshold = config.min_cosine - _SEARCH_SLACK
        for query, candidates in zip(
            query_rows,
            range_search(points, graph, queries, search_threshold, config.beam),
        ):
            candidates = index_rows[candidates]
            is_match[
                query,
                candidates[vectors[candidates] @ vectors[query] >= config.min_cosine],
            ] = True
    left, right = np.nonzero(np.triu(is_match | is_match.T, 1))

    # Two nodes may share several clusters. Count their link only in the lowest-numbered one.
    clusters = _to_matrix(tile["clusters"])
    current_cluster = tile["cluster"][0].as_py()
    for left_cluster in clusters.T:
        for right_cluster in clusters.T:
            is_new = (left_cluster[left] != right_cluster[right]) | (
                left_cluster[left] >= current_cluster
            )
            left, right = left[is_new], right[is_new]
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    ranks = np.argsort(np.argsort(ids))
    roots = np.sort(ids)[find_local_roots(len(ids), ranks[left], ranks[right])][ranks]
    return pa.table({"node": ids, "links": link_counts.astype(np.int64), "root": roots})


def _extract_shard_subgraph(shard: pa.Table) -> np.ndarray:
    """Return the subgraph of the merged graph induced by a shard's nodes, indexed by row number."""
    adjacency_lists = shard["neighbours"].combine_chunks()
    num_nodes = shard.num_rows
    targets = (
        pc.index_in(adjacency_lists.flatten(), shard["node"]).fill_null(-1).to_numpy()
    )
    edges = np.sort(
        (pc.list_parent_indices(adjacency_lists).to_numpy() * num_nodes + targets)[
            targets >= 0
        ]
    )
    sources, targets = np.divmod(edges, num_nodes)
    positions = np.arange(len(edges)) - np.searchsorted(sources, sources)
    graph = np.repeat(
        np.arange(num_nodes)[:, None], positions.max(initial=0) + 1, axis=1
    )
    graph[sources, positions] = targets
    return graph


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _to_matrix(embeddings).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
