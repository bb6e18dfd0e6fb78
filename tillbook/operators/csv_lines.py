"""Parse raw CSV lines into typed rows with a validation result for each line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnull,
    size,
    transform,
    when,
)

from tillbook.functions.parsing import (
    split_csv_line,
    is_valid_csv_line,
    parse_as,
    unquote,
)
from tillbook.operators.joins import Dimension, join_dimensions
from tillbook.sources.schemas import Schema

LINE_KEY = ["file_name", "line_no"]


def parse_csv_lines(raw_lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse rows of ``file_name``, ``line_no`` and ``line``, where line 1 is each file's header.

    Return one row per non-empty data line, deduplicating redelivered lines. Malformed lines have
    ``accepted`` set to false, the raw ``line``, a rejection ``reason`` and null values. Accepted
    lines have the ``schema`` columns, matched by exact header name. Missing, empty or unparseable
    values become null and do not cause the line to be rejected.

    Headers are joined to data lines instead of grouping lines by file, avoiding skew on large files.
    """
    line = col("line")
    is_header = col("line_no") == 1
    header_names = transform(split_csv_line(line), unquote)
    headers = (
        raw_lines.filter(is_header & (line != "") & is_valid_csv_line(line))
        .select("file_name", "line")
        .distinct()
        .select("file_name", header_names.alias("names"))
        .select(
            "file_name",
            size("names").alias("_width"),
            *(_header_index(name).alias(f"_{name}_at") for name in schema),
        )
    )
    data_lines = raw_lines.filter(~is_header & (line != ""))
    rejection_reason = (
        when(isnull("_width"), "no_header")
        .when(isnull("_fields"), "bad_quoting")
        .when(size("_fields") != col("_width"), "wrong_field_count")
    )
    is_accepted = isnull("reason")
    raw_values = {
        name: when(is_accepted, unquote(get("_fields", col(f"_{name}_at"))))
        for name in schema
    }
    return (
        join_dimensions(data_lines, Dimension(headers, "file_name", "left"))
        .withColumn("_fields", when(is_valid_csv_line(line), split_csv_line(line)))
        .withColumn("reason", rejection_reason)
        .withColumns(raw_values)
        .select(
            *LINE_KEY,
            is_accepted.alias("accepted"),
            *(
                parse_as(col(name), data_type).alias(name)
                for name, data_type in schema.items()
            ),
            when(~is_accepted, line).alias("line"),
            "reason",
        )
        .distinct()
    )


def _header_index(name: str) -> Column:
    """Return the zero-based index of the first header field matching ``name``, or -1 if absent."""
    return (array_position("names", name) - 1).cast("int")
