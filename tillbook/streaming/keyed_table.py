"""Upserts into plain Parquet, for clusters without a transactional table format."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tillbook.sources.filesystem import (
    escape_glob,
    count_matches,
    create_marker,
    join_path,
    iter_names_descending,
)
from tillbook.sources.sinks import overwrite_table
from tillbook.sources.workspace import materialize

# Year partition value for rows with a null date.
_UNDATED_PARTITION = 0


class _Version(NamedTuple):
    """A table version: either a ``full`` snapshot or a delta of a batch's ``changed`` rows."""

    number: int
    kind: str
    batch: str

    @classmethod
    def parse(cls, name: str) -> "_Version":
        number, kind, batch_id = name.split("-", 2)
        return cls(int(number), kind, batch_id)

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.batch}"


class KeyedTable:
    """A single-writer, merge-on-read table with one row per non-null ``key``, updated in batches.

    Each batch writes its changed rows to its own folder, followed by a commit marker. Readers see
    only committed folders, so an interrupted write leaves the last committed state intact, and a
    replayed batch is detected by its ID and skipped. Every ``compact_every`` batches the table is
    compacted into a snapshot to bound read cost. Nothing is deleted: folders older than the latest
    ``full`` snapshot are no longer read and can be left to a retention policy.

    ``dated_by`` optionally names a date column that never changes for a key. The table is then
    partitioned by year and sorted by that date, so a batch reads only the partitions and row groups
    for its own dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        dated_by: str | None = None,
        compact_every: int = 16,
    ):
        self._spark = spark
        self._path = str(path)
        self._schema = StructType([*schema, StructField("_version", LongType())])
        self._key = list(key)
        self._dated_by = dated_by
        self._compact_every = compact_every

    @classmethod
    def open(cls, spark: SparkSession, path: str, key: Sequence[str]) -> "KeyedTable":
        """Open the existing table at ``path``, inferring its schema from committed data."""
        for name in iter_names_descending(spark, join_path(path, "_complete", "*")):
            folder = escape_glob(join_path(path, name))
            # An empty batch in a partitioned table writes no file to infer the schema from.
            if count_matches(spark, join_path(folder, "{part-*,_year=*}")):
                stored_df = spark.read.parquet(folder).drop("_version", "_year")
                return cls(spark, path, stored_df.schema, key)
        raise FileNotFoundError(f"{path} holds no complete batch")

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._current(lambda df: df)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in ``rows``. A small batch avoids shuffling them."""
        date_filter = self._on_dates_of(rows) if self._dated_by else lit(True)
        return self._current(
            lambda df: df.filter(date_filter).join(rows, self._key, "left_semi")
        )

    def has_batch(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return bool(self._versions_of(batch_id))

    def written_by(self, batch_id: int | str) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        return self._load(self._versions_of(batch_id)[:1]).drop("_version", "_year")

    def upsert(self, rows: DataFrame, batch_id: int | str) -> None:
        """Insert ``rows``, replacing stored rows with the same key. Idempotent per batch."""
        if self.has_batch(batch_id):
            return
        num_active_versions = len(self._in_use())
        self._write(rows, "changed" if num_active_versions else "full", batch_id)
        if num_active_versions >= self._compact_every:
            self._write(self.read(), "full", batch_id)

    def merge(
        self,
        rows: DataFrame,
        batch_id: int | str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``rows`` with the stored rows that have the same key. Idempotent per batch.

        ``rows`` must have one row per key. ``merge_fn`` receives the union of the new and matching
        stored rows and must also return one row per key.
        """
        if self.has_batch(batch_id):
            return
        if self._in_use():
            new_df = materialize(rows)
            rows = merge_fn(new_df.unionByName(self.matching(new_df)))
        self.upsert(rows, batch_id)

    def _current(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the latest row for each key after applying ``filter_fn``."""
        active_versions = self._in_use()
        df = filter_fn(self._load(active_versions[:1]))
        if len(active_versions) > 1:
            changes_df = filter_fn(self._load(active_versions[1:]))
            version_rank = row_number().over(
                Window.partitionBy(self._key).orderBy(desc("_version"))
            )
            latest_df = (
                changes_df.withColumn("_age", version_rank)
                .filter(col("_age") == 1)
                .drop("_age")
            )
            df = latest_df.unionByName(df.join(changes_df, self._key, "left_anti"))
        return df.select(self._schema.names).drop("_version")

    def _on_dates_of(self, rows: DataFrame) -> Column:
        """Build a filter for the dates in ``rows``. Distinct dates are few enough to collect."""
        dates = {date for (date,) in rows.select(self._dated_by).distinct().collect()}
        non_null_dates = sorted(dates - {None})
        date_col = col(self._dated_by)
        years = sorted({date.year if date else _UNDATED_PARTITION for date in dates})
        return col("_year").isin(years) & (
            date_col.isin(non_null_dates) | date_col.isNull()
        )

    def _write(self, rows: DataFrame, kind: str, batch_id: int | str) -> None:
        latest = next(self._newest_first(), None)
        version = _Version(
            latest.number + 1 if latest else 0, kind, _encode_batch_id(batch_id)
        )
        versioned_df = rows.withColumn("_version", lit(version.number)).select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        if self._dated_by:
            year = coalesce(F.year(self._dated_by), lit(_UNDATED_PARTITION))
            rebalanced_df = versioned_df.withColumn("_year", year).hint(
                "rebalance", "_year"
            )
            versioned_df = rebalanced_df.sortWithinPartitions("_year", self._dated_by)
        overwrite_table(
            versioned_df, self._path, version.name, ["_year"] if self._dated_by else []
        )
        create_marker(self._spark, join_path(self._path, "_complete", version.name))

    def _newest_first(self, pattern: str = "*") -> Iterator[_Version]:
        marker_glob = join_path(self._path, "_complete", pattern)
        return map(_Version.parse, iter_names_descending(self._spark, marker_glob))

    def _versions_of(self, batch_id: int | str) -> list[_Version]:
        encoded_id = _encode_batch_id(batch_id)
        return sorted(
            version
            for version in self._newest_first(f"*-{encoded_id}")
            if version.batch == encoded_id
        )

    def _in_use(self) -> list[_Version]:
        """Return the latest full snapshot and all subsequent deltas, oldest first."""
        active_versions = []
        for version in self._newest_first():
            active_versions.insert(0, version)
            if version.kind == "full":
                break
        return active_versions

    def _load(self, versions: list[_Version]) -> DataFrame:
        schema = StructType([*self._schema, StructField("_year", IntegerType())])
        paths = [
            [escape_glob(join_path(self._path, version.name))] for version in versions
        ] or [[]]
        return reduce(
            DataFrame.union,
            (self._spark.read.schema(schema).parquet(*p) for p in paths),
        )


def _encode_batch_id(batch_id: int | str) -> str:
    return quote(str(batch_id), safe="")
