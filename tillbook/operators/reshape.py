"""Helpers for exploding one row into several without a join."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tillbook.operators.joins import full_outer_join_all


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator for ``select`` that emits one row per record and one column per field.

    Fields are expressions or literals. Use it to pair rows with scenarios or to unpivot them.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def reindex_by_labels(
    summary: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Return one row per label with its 1-based ``position``; missing labels get null values."""
    labels_df = summary.sparkSession.range(1, numPartitions=1).select(
        explode_records(
            {label_col: label, "position": i} for i, label in enumerate(labels, start=1)
        )
    )
    return full_outer_join_all(
        [label_col], labels_df, summary.filter(col(label_col).isin(*labels))
    )
