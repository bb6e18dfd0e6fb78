"""Writers for output tables."""

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import run_concurrently
from tillbook.sources.filesystem import (
    escape_glob,
    count_matches,
    exists,
    is_file,
    join_path,
    move,
    qualify_path,
    staging_folder,
)

# Files Spark writes to an output folder: part files, their checksums and commit metadata.
_PART_FILE_GLOB = "part-[0-9][0-9][0-9][0-9][0-9]*-*c[0-9][0-9][0-9]*"
_SPARK_OUTPUT_GLOBS = (
    f"{_PART_FILE_GLOB},.{_PART_FILE_GLOB}.crc,_SUCCESS,._SUCCESS.crc,_temporary"
)


def replace_folder(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], None],
    partition_by: Sequence[str] = (),
) -> None:
    """Write to a staging folder with ``write_fn``, then move the output to ``path`` on success.

    A failed write leaves the previous output intact. A successful one moves the previous output to
    ``_replaced`` next to ``path``, which is never cleaned up automatically.

    Raises ``FileExistsError`` if ``path`` contains anything other than Spark output.
    """
    path = qualify_path(spark, path)
    parent, _, name = path.rpartition("/")
    if exists(spark, path) and not _contains_only_spark_output(
        spark, path, partition_by
    ):
        raise FileExistsError(
            f"{path} holds files that Spark did not write, so it is not replaced"
        )
    with staging_folder(spark, parent) as staging_dir:
        write_fn(staged_path := join_path(staging_dir, "output"))
        if exists(spark, path):
            move(
                spark, path, join_path(parent, "_replaced", f"{name}-{time.time_ns()}")
            )
        move(spark, staged_path, path)


def overwrite_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``folder`` and read it back."""
    path = join_path(folder, name)
    writer = rows.write.partitionBy(*partition_by)
    replace_folder(rows.sparkSession, path, writer.parquet, partition_by)
    return _read_with_matching_columns(rows, path)


def create_table_if_not_exists(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Return the Parquet table ``name`` in ``folder``, creating it from ``rows`` if missing."""
    path = join_path(folder, name)
    table_exists = exists(rows.sparkSession, path)
    return (
        _read_with_matching_columns(rows, path)
        if table_exists
        else overwrite_table(rows, folder, name)
    )


def publish_all(
    tables: Mapping[str, DataFrame], folder: str, partition_by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Overwrite independent tables concurrently and return the written tables by name."""
    writes = (
        partial(overwrite_table, df, folder, name, partition_by)
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(writes)))


def append_new_rows(
    rows: DataFrame, folder: str, name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Append rows whose key is not yet in the Parquet table ``name`` and return the full table.

    Loads are idempotent: keys are checked against the table itself, so a repeated or resumed load
    appends only the missing rows. ``rows`` must be unique on ``key_columns``.
    """
    path = join_path(folder, name)
    new_df = rows
    if exists(rows.sparkSession, path):
        new_df = rows.join(
            _read_with_matching_columns(rows, path), list(key_columns), "left_anti"
        )
    # Write each load to its own partition. Appending to a shared folder would also commit any
    # pending output left by the completed tasks of a killed load.
    overwrite_table(new_df, path, f"load={uuid.uuid4()}")
    return _read_with_matching_columns(rows, path)


def _contains_only_spark_output(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> bool:
    level_glob = escape_glob(path)
    for column in [*partition_by, None]:
        allowed_glob = (
            f"{{{_SPARK_OUTPUT_GLOBS},{column}=*}}"
            if column
            else f"{{{_SPARK_OUTPUT_GLOBS}}}"
        )
        total_count, allowed_count = (
            count_matches(spark, join_path(level_glob, pattern))
            for pattern in ("*", allowed_glob)
        )
        if total_count > allowed_count:
            return False
        level_glob = join_path(level_glob, f"{column}=*")
    return not is_file(spark, path)


def _read_with_matching_columns(rows: DataFrame, path: str) -> DataFrame:
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
    return (
        stored_df
        if stored_df.columns == rows.columns
        else stored_df.select(*rows.columns)
    )
