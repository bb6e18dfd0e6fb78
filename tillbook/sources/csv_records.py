"""Validate CSV records and assemble multiline records.

Spark's reader treats a stray quote as opening a field that runs to the end of the file, and pads or
truncates records with the wrong number of fields. Here both raise an error that names the file.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    bool_and,
    col,
    collect_list,
    collect_set,
    concat_ws,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substring,
    trim,
    when,
)

from tillbook.functions.parsing import split_csv_line, is_valid_csv_line
from tillbook.sources.schemas import InputError
from tillbook.sources.workspace import materialize

_MAX_RECORD_BYTES = 64 << 20
_MAX_EXCERPT_CHARS = 120


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each LF-delimited ``line`` with its ``file``, ``split`` and in-split order (``place``)."""
    return spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header`` and ``plain`` flag (all lines valid, with equal field counts)."""
    line = col("line")
    delimiter_count = when(
        is_valid_csv_line(line) & ~line.contains("\r"), _count_delimiters(line)
    ).otherwise(-1)
    # Including collect_set makes Spark use hash-based rather than sort-based aggregation.
    distinct_counts = collect_set(delimiter_count)
    return (
        lines_df.withColumn("line", _strip_carriage_return(line))
        .filter(trim(line) != "")
        .groupBy("file")
        .agg(
            min_by(line, when(col("split") == 0, col("place"))).alias("header"),
            ((size(distinct_counts) == 1) & (array_min(distinct_counts) >= 0)).alias(
                "plain"
            ),
        )
    )


def assemble_records(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Assemble lines into (``file``, ``record``) rows, excluding headers. Records may span splits.

    A line starts inside a quoted field if an odd number of quotes precede it in its file. Raises
    :class:`InputError` unless every record is correctly quoted and has ``num_fields`` fields.
    """
    line = col("line")
    starts_in_quotes = col("quotes_before") % 2 == 1
    ends_in_quotes = (col("quotes_before") + col("quotes")) % 2 == 1
    annotated_df = materialize(
        _with_preceding_sum(
            lines_df.withColumn("quotes", _count_occurrences(line, '"')), "quotes"
        )
        .withColumn(
            "line", when(ends_in_quotes, line).otherwise(_strip_carriage_return(line))
        )
        .filter(starts_in_quotes | (trim(line) != ""))
        .withColumn("ends", (~ends_in_quotes).cast("int"))
    )
    lines_by_record = _with_preceding_sum(annotated_df, "ends").groupBy(
        "file", col("ends_before").alias("n")
    )
    balanced_line = concat_ws(
        "", when(starts_in_quotes, '"'), line, when(ends_in_quotes, '"')
    )
    is_well_formed = bool_and(
        is_valid_csv_line(balanced_line)
        & ~_remove_quoted_text(balanced_line).contains("\r")
    )
    error = (
        when(F.sum("ends") == 0, "a quote that is never closed")
        .when(~is_well_formed, "a stray quote or carriage return")
        .when(
            F.sum(octet_length(line)) > _MAX_RECORD_BYTES,
            "a quote that stays open too long",
        )
        .when(
            F.sum(_count_delimiters(balanced_line)) + 1 != num_fields,
            f"a record without exactly {num_fields} fields",
        )
    )
    sortable_line = struct("split", "place", line)
    validate_records(
        lines_by_record.agg(
            error.alias("fault"), F.min(sortable_line).line.alias("record")
        )
    )
    record_text = array_join(sort_array(collect_list(sortable_line)).line, "\n")
    return materialize(
        lines_by_record.agg(record_text.alias("record")).filter("n > 0").drop("n")
    )


def validate_records(records_df: DataFrame) -> None:
    """Raise :class:`InputError` with the file and an excerpt if a record has a non-null ``fault``."""
    excerpt = substring("record", 1, _MAX_EXCERPT_CHARS)
    for file, error, text in (
        records_df.select("file", "fault", excerpt).dropna().take(1)
    ):
        raise InputError(f"{unquote(file)} has {error}, at {text!r}")


def _with_preceding_sum(lines_df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_before``, the running total over the preceding lines of the same file.

    The total is computed per split to avoid shuffling a whole file into one partition.
    """

    def preceding_sum(*keys: str, order_by: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*keys).orderBy(order_by)) - col(
            column
        )

    split_totals_df = lines_df.groupBy("file", "split").agg(F.sum(column).alias(column))
    offsets_df = split_totals_df.select(
        "file", "split", preceding_sum("file", order_by="split").alias("carried")
    )
    within_split_df = lines_df.withColumn(
        "within", preceding_sum("file", "split", order_by="place")
    )
    running_total = (col("carried") + col("within")).alias(f"{column}_before")
    return within_split_df.join(offsets_df, ["file", "split"]).select(
        *lines_df.columns, running_total
    )


def _count_delimiters(line: Column) -> Column:
    """Count the field delimiters in a well-formed line, ignoring commas inside quotes."""
    return when(line.contains('"'), size(split_csv_line(line)) - 1).otherwise(
        _count_occurrences(line, ",")
    )


def _remove_quoted_text(line: Column) -> Column:
    return regexp_replace(line, '"[^"]*+"', "")


def _count_occurrences(line: Column, character: str) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(character)))


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), line.substr(lit(1), length(line) - 1)).otherwise(
        line
    )
