"""Tests for loading raw CSV lines. All files are synthetic, and many are intentionally malformed."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tests.datasets import write_tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    read_output_table,
)
from tillbook.functions.parsing import parse_as
from tillbook.plans.loading import order_item_csv_load
from tillbook.sources.schemas import MONEY, SCHEMAS
from tillbook.sources.tables import SourceTables

COLUMNS = SCHEMAS["order_items"]
HEADER = ",".join(COLUMNS)
NUMERIC_STRINGS = [
    *(
        "7",
        "-7",
        "+7",
        " 7 ",
        "007",
        "2.0",
        "2.",
        ".5",
        "2.5",
        "-0",
        "1e2",
        "1E-2",
        "15e-1",
    ),
    *("10e-1", "0e99", "1e99", "1e-99"),
    *("0.00005", "-0.00005", "0.00004999", "1.00000000000000000001"),
    *(
        "2147483647",
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "9" * 50,
    ),
    *("0" * 50 + "3", "3." + "0" * 50, "99999999999999.99994", "99999999999999.99995"),
    *("", " ", ".", "-", "e5", "1e", "1 2", "NaN", "inf", "n/a"),
    *("0x1", "1_0", "1d", "\t1", "１２", "٣"),
]


def reference_split_line(line):
    """Split an RFC 4180 line into fields, or return None if a quote is misplaced or unclosed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else fields


def reference_parse_value(text, data_type):
    if data_type == "string":
        return text or None
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return None
    number = Decimal(text)
    if data_type == MONEY:
        in_range = number.copy_abs() < Decimal("99999999999999.99995")
        return number.quantize(Decimal("0.0001"), ROUND_HALF_UP) if in_range else None
    limit = 2**31 if data_type == "int" else 2**63
    return int(number) if -limit <= number < limit and number == int(number) else None


def reference_load_csv(data_dir):
    _, lines = run_sql(
        "SELECT DISTINCT * FROM order_item_csv WHERE line <> ''", data_dir
    )
    headers = {
        file_name: reference_split_line(line)
        for file_name, line_no, line in lines
        if line_no == 1
    }
    for file_name, line_no, line in lines:
        header = headers.get(file_name)
        fields = reference_split_line(line)
        accepted = bool(header and fields) and len(header) == len(fields)
        raw_values = dict(reversed(list(zip(header, fields)))) if accepted else {}
        values = [
            reference_parse_value(raw_values.get(name, ""), data_type)
            for name, data_type in COLUMNS.items()
        ]
        if line_no != 1:
            yield file_name, line_no, accepted, *values


def write_csv_delivery(data_dir, files):
    lines = [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    return write_tables(data_dir, {"order_item_csv": lines + lines[::3]})


@pytest.mark.parametrize("kind", ["int", "bigint", MONEY])
def test_numeric_parsing_matches_decimal_reference(spark, kind):
    texts_df = spark.createDataFrame(
        [(text,) for text in NUMERIC_STRINGS], "text string"
    )
    parsed = dict(texts_df.select("text", parse_as(col("text"), kind)).collect())
    assert parsed == {
        text: reference_parse_value(text, kind) for text in NUMERIC_STRINGS
    }


def test_load_matches_reference_parser_on_sample_data(spark, sample_data):
    assert_same_rows(
        order_item_csv_load(spark, sample_data).collect(),
        reference_load_csv(sample_data),
    )


def test_load_matches_reference_parser_on_malformed_files(shuffling_spark, tmp_path):
    rng = random.Random(0)
    quoted = ['"4"', '""', '"a,b"', '"a""b"', '""""']
    misquoted = ['a"b', '"a"b', '"open', ' "4"']
    field_values = [*NUMERIC_STRINGS, *quoted, *misquoted, "\\"]

    def generate_lines(num_fields):
        field_counts = rng.choices(
            [num_fields - 1, num_fields, num_fields + 1], [1, 12, 1], k=400
        )
        return [",".join(rng.choices(field_values, k=count)) for count in field_counts]

    long_note = '"' + 'x,""' * 50_000 + '"'
    data_dir = write_csv_delivery(
        tmp_path,
        {
            "plain": [HEADER, None, "", *generate_lines(6)],
            "reordered": [
                'note,"quantity",Order_id,quantity',
                f"{long_note},3,1,4",
                *generate_lines(4),
            ],
            "no header": [None, *generate_lines(6)],
            "broken header": ['order_id,"quantity', *generate_lines(2)],
        },
    )
    loaded_df = order_item_csv_load(shuffling_spark, data_dir)
    assert_same_rows(loaded_df.collect(), reference_load_csv(data_dir))


def test_rejected_lines_are_quarantined_with_raw_text_and_reason(spark, tmp_path):
    files = {"a": ["order_id,quantity", "1,x", "1", '1,"2'], "b": [None, "1,2"]}
    order_item_csv_load(
        spark, write_csv_delivery(tmp_path / "in", files), tmp_path / "out"
    )
    order_items_df = SourceTables(spark, tmp_path / "out").read("order_items")
    quarantine_df = read_output_table(spark, tmp_path / "out", "quarantine")
    assert collect_sorted_rows(order_items_df, "order_id", "quantity") == [(1, None)]
    assert collect_sorted_rows(quarantine_df, "line", "reason") == [
        ("1", "wrong_field_count"),
        ('1,"2', "bad_quoting"),
        ("1,2", "no_header"),
    ]


def test_reload_appends_only_missing_rows(spark, tmp_path):
    partial_dir = write_csv_delivery(tmp_path / "part", {"a": ["order_id", "1", '"']})
    full_dir = write_csv_delivery(
        tmp_path / "whole", {"a": ["order_id", "1", '"', "1"], "b": ["order_id", "2"]}
    )
    for data_dir in (partial_dir, full_dir, full_dir):
        loaded_df = order_item_csv_load(spark, data_dir, tmp_path / "out")
    assert_same_rows(loaded_df.collect(), reference_load_csv(full_dir))


def test_uncommitted_output_from_interrupted_load_is_ignored(spark, tmp_path):
    data_dir = write_csv_delivery(tmp_path / "in", {"a": ["order_id", "1", "2"]})
    output_dir = tmp_path / "out"
    order_item_csv_load(spark, data_dir, output_dir)
    # Simulate an application crash after the tasks finish but before the job commits.
    for file in list((output_dir / "order_items").rglob("part-*")):
        staging_dir = file.parent / "_temporary" / "0" / "task_0_0000_m_000000"
        staging_dir.mkdir(parents=True, exist_ok=True)
        file.rename(staging_dir / file.name)
    assert_same_rows(
        order_item_csv_load(spark, data_dir, output_dir).collect(),
        reference_load_csv(data_dir),
    )
