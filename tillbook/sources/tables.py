"""Batch and streaming readers for the source tables in a data folder."""

from collections.abc import Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.parsing import parse_as
from tillbook.sources.csv_files import CsvFiles
from tillbook.sources.filesystem import count_matches, exists, is_file, join_path
from tillbook.sources.schemas import (
    SCHEMAS,
    InputError,
    Schema,
    get_declared_schema,
    require_columns,
)

_STREAM_OPTIONS = {
    "maxBytesPerTrigger": 256 << 30,
    # By default, Spark silently skips files more than a week older than the latest file.
    "maxFileAge": "36500d",
}


class SourceTables:
    """Reader for the tables under ``data_dir`` that selects columns by name with declared types.

    A table is ``NAME.parquet`` or ``NAME.csv``, either a file or a folder of files, or a folder
    ``NAME`` containing files of either format. ``schemas`` declares the available tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        schemas: Mapping[str, Schema] = SCHEMAS,
    ):
        self._spark = spark
        self._schemas = schemas
        self._data_dir = str(data_dir)
        # Opening a table triggers a Spark job, so memoize the result per path.
        self._open_parquet = cache(spark.read.parquet)
        self._open_csv = cache(partial(CsvFiles, spark))

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, defaulting to all declared columns.

        Raises :class:`InputError` if the table or a requested column is missing.
        """
        schema = get_declared_schema(table, columns, self._schemas)
        path = self._locate(table)
        if self._holds_csv(path):
            return self._open_csv(path).read(schema)
        return _conform_to_schema(self._open_parquet(path), schema, path)

    def stream(self, table: str, *columns: str) -> DataFrame:
        """Like :meth:`read`, but return a streaming DataFrame over the table's Parquet files."""
        path = self._locate(table)
        if self._holds_csv(path):
            raise InputError(
                f"{path} holds CSV, but only Parquet tables can be read as a stream"
            )
        stored_schema = self._open_parquet(path).schema
        reader = self._spark.readStream.schema(stored_schema).options(**_STREAM_OPTIONS)
        # The streaming file source accepts a single file only through a glob pattern.
        pattern = f"{path[:-1]}[{path[-1]}]" if is_file(self._spark, path) else path
        schema = get_declared_schema(table, columns, self._schemas)
        return _conform_to_schema(reader.parquet(pattern), schema, path)

    def _locate(self, table: str) -> str:
        candidates = (f"{table}.parquet", f"{table}.csv", table)
        for name in candidates:
            if exists(self._spark, path := join_path(self._data_dir, name)):
                return path
        raise InputError(
            f"{self._data_dir} has no table {table}; looked for {', '.join(candidates)}"
        )

    def _holds_csv(self, path: str) -> bool:
        if path.endswith((".parquet", ".csv")):
            return path.endswith(".csv")
        return count_matches(self._spark, join_path(path, "*.csv*")) > 0


def _conform_to_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    require_columns(source, df.columns, schema)
    stored_types = {name.lower(): dtype for name, dtype in df.dtypes}

    def cast_to_declared_type(name: str) -> Column | str:
        if stored_types[name] == schema[name]:
            return name
        if stored_types[name] == "string":
            return parse_as(col(name), schema[name]).alias(name)
        return col(name).try_cast(schema[name]).alias(name)

    return df.select(*map(cast_to_declared_type, schema))
