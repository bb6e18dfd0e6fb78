"""Read and write CSV files with headers, preserving text values exactly."""

import csv
from collections import defaultdict
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, size, split, when

from tillbook.functions import parsing
from tillbook.sources.csv_records import (
    describe_files,
    read_lines,
    validate_records,
    assemble_records,
)
from tillbook.sources.filesystem import escape_glob
from tillbook.sources.schemas import Schema, require_columns
from tillbook.sources.sinks import replace_folder
from tillbook.sources.workspace import materialize

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the folder at ``path`` with one CSV per partition, with headers and ISO dates."""
    writer = rows.write.options(**_CSV_OPTIONS, dateFormat="yyyy-MM-dd", lineSep="\n")
    replace_folder(rows.sparkSession, path, writer.csv)


class _Layout(NamedTuple):
    """A group of files with the same ``header`` and ``plain`` flag (one valid record per line)."""

    header: list[str]
    plain: bool
    first_file: str
    paths: list[str]


class CsvFiles:
    """Reader for a CSV file or folder that resolves columns by header name and never drops rows.

    Spark applies a schema by position, assumes one header for a whole folder, and silently repairs
    malformed records. To avoid this, a first pass reads each file's header and validates its lines.
    Files with one valid record per line use Spark's CSV reader; for the rest, records are assembled
    from raw lines. Both kinds are read in parallel splits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._layouts = _find_layouts(spark, path)
        self._records: dict[str, DataFrame] = {}

    def read(self, schema: Schema) -> DataFrame:
        """Read the columns in ``schema``, returning null for empty or unparseable values.

        Other columns are ignored. Raises :class:`InputError` with the file name if a file is
        missing a column, has a stray quote, or has a record with the wrong number of fields.
        """
        if not self._layouts:
            return self._spark.createDataFrame([], _schema_to_ddl(schema))
        raw_df = reduce(
            DataFrame.union, (self._texts(layout, schema) for layout in self._layouts)
        )
        return raw_df.select(
            [
                parsing.parse_as(raw_df[name], dtype).alias(name)
                for name, dtype in schema.items()
            ]
        )

    def _texts(self, layout: _Layout, schema: Schema) -> DataFrame:
        require_columns(layout.first_file, layout.header, schema)
        header = [name.lower() for name in layout.header]
        # For duplicate column names, read the first. Unused columns get unique placeholder names.
        names_by_index = {header.index(name.lower()): name for name in schema}
        if layout.plain:
            raw_schema = {
                names_by_index.get(i, f"_unused_{i}"): "string"
                for i in range(len(header))
            }
            reader = self._spark.read.options(**_CSV_OPTIONS)
            return reader.csv(layout.paths, schema=_schema_to_ddl(raw_schema)).select(
                *schema
            )
        records_df = self._records_of(layout)
        fields = col("fields")
        # Two stray quotes can enclose whole records and still be valid CSV. Only free text can
        # legitimately contain a newline and a record's worth of commas, so check the other columns.
        strict_indices = [i for i, name in enumerate(header) if name.endswith("_id")]
        strict_indices += [
            i for i, name in names_by_index.items() if schema[name] != "string"
        ]
        strict_text = concat_ws("", *(fields[i] for i in strict_indices))
        has_embedded_records = strict_text.contains("\n") & (
            size(split(strict_text, ",")) >= len(header)
        )
        validate_records(
            records_df.withColumn(
                "fault", when(has_embedded_records, "lines between stray quotes")
            )
        )
        return records_df.select(
            [
                parsing.unquote(fields[i]).alias(names_by_index[i])
                for i in names_by_index
            ]
        )

    def _records_of(self, layout: _Layout) -> DataFrame:
        if layout.first_file not in self._records:
            records_df = assemble_records(
                read_lines(self._spark, layout.paths), len(layout.header)
            )
            fields = parsing.split_csv_line(col("record"))
            self._records[layout.first_file] = records_df.withColumn("fields", fields)
        return self._records[layout.first_file]


def _find_layouts(spark: SparkSession, path: str) -> list[_Layout]:
    """Group files by layout, collecting the file list to the driver only if layouts differ."""
    files_df = materialize(describe_files(read_lines(spark, [path])))
    layout_rows = files_df.groupBy("header", "plain").agg(F.min("file")).collect()
    paths_by_layout = defaultdict(list)
    if len(layout_rows) > 1:
        for file, *layout_key in files_df.toLocalIterator():
            paths_by_layout[*layout_key].append(escape_glob(unquote(file)))
    return [
        _Layout(
            _parse_header(header),
            plain,
            unquote(first_file),
            paths_by_layout[header, plain] or [path],
        )
        for header, plain, first_file in layout_rows
    ]


def _parse_header(header: str) -> list[str]:
    return next(csv.reader(header.splitlines()))


def _schema_to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
