"""Helpers for keying, joining and sampling corpus rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tillbook.sources.workspace import materialize


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a join key whose content hash distinguishes rows with null or duplicate ids."""
    return struct(
        col(id_column).alias("id"), xxhash64(*content_columns).alias("content")
    )


def join_group_aggregate(
    df: DataFrame, aggregates: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their per-group aggregates on a potentially skewed key.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from
    a shuffle, which an aggregate on the same key does not, so the aggregates are materialized
    first. This also gives Spark their size, allowing a broadcast join when they are small.
    """
    return df.join(materialize(aggregates), on, how)


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to a fixed count so Spark does not coalesce small, compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def sample_by_hash(df: DataFrame, id_column: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by id hash, deterministically across runs and partitionings."""
    return df.orderBy(xxhash64(id_column), id_column).limit(max_rows)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` of ``docs``, each with its binary ``label`` from ``labels``.

    Null ids and labels other than 0 or 1 are dropped. Rows are deduplicated by id, keeping the
    minimum label and the maximum row. Only the sampled texts are shuffled.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    sampled_labels = broadcast(sample_by_hash(valid_labels, "doc_id", max_examples))
    content = struct(*docs.drop("doc_id", "label").columns)
    return (
        docs.select("doc_id", content.alias("content"))
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("content").alias("content"))
        .select("doc_id", "label", "content.*")
    )
