"""Split the feature table into training, validation and future examples for each measure."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, when

from tillbook.functions.arithmetic import safe_divide
from tillbook.operators.features import (
    CYCLICAL_FEATURES,
    LAG_FEATURES,
    SHARED_FEATURES,
    lag_column_names,
)
from tillbook.operators.ledger import MEASURES, ForecastConfig
from tillbook.sources.workspace import materialize

CORE_FEATURES = SHARED_FEATURES + LAG_FEATURES
ALL_FEATURES = SHARED_FEATURES + CYCLICAL_FEATURES + LAG_FEATURES
# Labels are normalized by their yearly mean, so this is the best prediction when there is no data.
NEUTRAL_LABEL = 1.0
_BYTES_PER_DAY = 8 * (len(CORE_FEATURES) + 3)
_PARTITION_BYTES = 32 << 20
_MIN_PARTITIONS = 4


@dataclass(frozen=True)
class Examples:
    """A view of the feature table for one measure.

    ``rows`` has the ``keys``, ``date``, ``observed``, the ``split`` (train, validation or future),
    the ``actual`` value, its year's ``level``, their ratio as the ``label``, and all features.
    Labels are scale-free, so a single model can be trained across all series.
    """

    measure: str
    keys: tuple[str, ...]
    rows: DataFrame

    def split(self, name: str) -> DataFrame:
        """Return the rows of the named split, including unlabelled rows."""
        return self.rows.filter(col("split") == name)

    @property
    def training(self) -> DataFrame:
        """The labelled rows before the base year."""
        return self.split("train").filter(isnotnull("label"))

    @property
    def validation(self) -> DataFrame:
        """The labelled rows of the base year."""
        return self.split("validation").filter(isnotnull("label"))

    @property
    def observed(self) -> DataFrame:
        """All rows observed in the ledger, including unlabelled rows."""
        return self.rows.filter("observed")


def prepare_examples(
    features: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    base_year: int = ForecastConfig.base_year,
    passthrough_cols: Sequence[str] = (),
) -> list[Examples]:
    """Materialize the feature table, which training reads repeatedly, and return a view per measure.

    The ``passthrough_cols`` of ``features`` are retained in each view.
    """
    year = F.year("date")
    split = (
        when(year < base_year, "train")
        .when(year == base_year, "validation")
        .otherwise("future")
    )
    shared_cols = [
        *keys,
        "date",
        "observed",
        "split",
        *SHARED_FEATURES,
        *CYCLICAL_FEATURES,
        *passthrough_cols,
    ]
    measure_cols = [
        *measures,
        *(f"{measure}_level" for measure in measures),
        *lag_column_names(measures),
    ]
    materialized_df = materialize(
        features.withColumn("split", split).select(*shared_cols, *measure_cols)
    )

    def select_measure(measure: str) -> DataFrame:
        return materialized_df.select(
            *shared_cols,
            *(col(f"{measure}_{lag}").alias(lag) for lag in LAG_FEATURES),
            col(measure).alias("actual"),
            col(f"{measure}_level").alias("level"),
            safe_divide(measure, f"{measure}_level").alias("label"),
        )

    return [
        Examples(measure, tuple(keys), select_measure(measure)) for measure in measures
    ]


def build_training_set(examples: Examples) -> DataFrame:
    """Return the core features, ``label`` and ``is_validation`` of all labelled non-future rows.

    Tree split thresholds come from a sample of each partition. To make a seed reproducible across
    clusters and input file layouts, partitioning depends only on the data: rows are hash-partitioned
    and sorted by series and date, with a fixed target partition size. The result is cached on disk
    in columnar form until the caller unpersists it. A lost partition is recomputed with the same
    layout.
    """
    key_cols = [*examples.keys, "date"]
    labelled_df = examples.rows.filter((col("split") != "future") & isnotnull("label"))
    num_partitions = max(
        math.ceil(labelled_df.count() * _BYTES_PER_DAY / _PARTITION_BYTES),
        _MIN_PARTITIONS,
    )
    partitioned_df = labelled_df.repartition(
        num_partitions, *key_cols
    ).sortWithinPartitions(key_cols)
    is_validation = (col("split") == "validation").alias("is_validation")
    cached_df = partitioned_df.select(*CORE_FEATURES, "label", is_validation).persist(
        StorageLevel.DISK_ONLY
    )
    # Populate the cache eagerly, or concurrent fits would hold cores while blocked on each other.
    cached_df.count()
    return cached_df


def assemble_features(inputs: Iterable[Column | str]) -> Column:
    """Assemble ``inputs`` into the ``features`` vector column that MLlib expects."""
    return array_to_vector(array(*inputs)).alias("features")
