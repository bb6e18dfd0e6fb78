"""Strict parsing of CSV lines and numeric strings.

Spark's CSV reader repairs stray quotes and its casts accept ``NaN`` or non-ASCII digits, which
hides malformed exports. These patterns use possessive quantifiers, so they run in linear time and
constant stack space on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    when,
)

# An RFC 4180 field: quoted with inner quotes doubled, or unquoted with no quotes or commas.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
# Capture groups: integer digits, fractional digits, exponent.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?+[0-9]++))?+ *+\z"
)
_PLAIN_INTEGER_PATTERN = r"\A-?+[0-9]++\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?+[0-9]++\.?+[0-9]*+\z"


def is_valid_csv_line(line: Column) -> Column:
    """Check that every quote in the line either encloses a field or is escaped inside one."""
    return ~line.contains('"') | line.rlike(_CSV_LINE_PATTERN)


def split_csv_line(line: Column) -> Column:
    """Split a valid CSV line into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a valid CSV field, returning null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as the SQL type ``data_type``, returning null if it is invalid or out of range."""
    if data_type in ("int", "bigint"):
        return _parse_integer(text, data_type)
    if data_type.startswith("decimal"):
        return _parse_decimal(text, data_type)
    return text.try_cast(data_type)


def _parse_decimal(text: Column, data_type: str) -> Column:
    # Treat underflow as 0: the decimal cast would try to expand 1e-999999999 in full to round it.
    rounds_to_zero = text.try_cast("double") == 0
    normalized_text = when(rounds_to_zero, "0").otherwise(text)
    valid_text = when(text.rlike(_PLAIN_DECIMAL_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), normalized_text
    )
    return valid_text.try_cast(data_type)


def _parse_integer(text: Column, data_type: str) -> Column:
    integer_digits, fraction_digits, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = length(rtrim(concat(integer_digits, fraction_digits), lit("0")))
    decimal_point_pos = length(integer_digits) + coalesce(
        exponent.try_cast("double"), lit(0)
    )
    is_integer = last_nonzero_pos <= greatest(decimal_point_pos, lit(0))
    return when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast(data_type)).when(
        is_integer, _parse_decimal(text, "decimal(19,0)").try_cast(data_type)
    )
