"""Test reading tables by column name and writing outputs, using synthetic edge-case strings."""

import datetime as dt
import gzip
import random
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.support import collect_sorted_rows, read_output_table
from tillbook.sources.csv_files import CsvFiles, write_csv
from tillbook.sources.schemas import InputError
from tillbook.sources.sinks import overwrite_table
from tillbook.sources.tables import SourceTables
from tillbook.sources.workspace import materialize, resolve_output_folder

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
SPECIAL_CHARACTERS = ["é", "e\N{COMBINING ACUTE ACCENT}", "😀", BYTE_ORDER_MARK, "\0"]
SINGLE_LINE_FRAGMENTS = [
    "a",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\\",
    "#",
    "'",
    "null",
    *SPECIAL_CHARACTERS,
]
LINE_BREAKS = ["\n", "\r", "\r\n", "\N{LINE SEPARATOR}"]


@pytest.mark.parametrize(
    "pieces",
    [
        SINGLE_LINE_FRAGMENTS,
        [*SINGLE_LINE_FRAGMENTS, "\r"],
        SINGLE_LINE_FRAGMENTS + LINE_BREAKS,
    ],
    ids=["none", "return", "all"],
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, pieces):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(pieces, k=rng.randint(0, 4))) or None

    rows = [(random_text(), i, random_text()) for i in range(2000)]
    rows += [(None, None, None), ("x" * 100_000, 0, "007")]
    df = spark.createDataFrame(rows, "first string, id bigint, last string")
    write_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        CsvFiles(spark, str(tmp_path)).read(dict(df.dtypes))
    ) == collect_sorted_rows(df)


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    table_dir = tmp_path / "daily_sales"
    table_dir.mkdir()
    (table_dir / "a.csv").write_bytes(
        b"store_id,Date,Revenue,COGS\r\n1,2022-01-01,1.5,n/a\r\n"
    )
    (table_dir / "b [1].csv").write_bytes(
        b'cogs,note,revenue,date,store_id\n2,"x\ny",,2022-01-02,2\n'
    )
    (table_dir / "c.csv").write_text(
        "date,store_id,revenue,cogs\nsoon,3,3,3\n", encoding="utf-8-sig"
    )
    (table_dir / "d.csv.gz").write_bytes(
        gzip.compress(b"store_id,date,revenue,cogs\n4,,4,4\n")
    )
    assert collect_sorted_rows(SourceTables(spark, tmp_path).read("daily_sales")) == [
        (1, dt.date(2022, 1, 1), Decimal("1.5"), None),
        (2, dt.date(2022, 1, 2), None, 2),
        (3, None, 3, 3),
        (4, None, 4, 4),
    ]


def test_source_columns_are_cast_to_schema_types(spark, tmp_path):
    raw_df = spark.createDataFrame(
        [("x", 2.5, "3")], ["extra", "Payment_Value", "installments"]
    )
    raw_df.write.parquet(str(tmp_path / "payments"))
    payments_df = SourceTables(spark, tmp_path).read(
        "payments", "installments", "payment_value"
    )
    assert payments_df.dtypes == [
        ("installments", "int"),
        ("payment_value", "decimal(18,4)"),
    ]
    assert collect_sorted_rows(payments_df) == [(3, Decimal("2.5"))]


def test_input_error_reports_missing_column_or_table(spark, tmp_path):
    (tmp_path / "products.csv").write_text("product_id,price\n1,2\n")
    spark.range(1).toDF("order_id").write.parquet(str(tmp_path / "payments.parquet"))
    tables = SourceTables(spark, tmp_path)
    assert collect_sorted_rows(tables.read("products", "price")) == [(2,)]
    with pytest.raises(InputError, match="products.csv lacks .* cogs"):
        tables.read("products", "price", "cogs")
    with pytest.raises(
        InputError, match="payments.parquet lacks .* installments, payment_value"
    ):
        tables.read("payments")
    with pytest.raises(InputError, match="no table inventory"):
        tables.read("inventory")


def test_overwrite_removes_stale_partitions(spark, settings, tmp_path):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    df = spark.range(3).withColumn("part", col("id"))
    overwrite_table(df, tmp_path, "table", ["part"])
    assert collect_sorted_rows(
        overwrite_table(df.filter("id = 1"), tmp_path, "table", ["part"])
    ) == [(1, 1)]


@pytest.mark.parametrize(
    "name", ["notes.txt", "_my_notes.txt", ".env", "part-list.txt", "a=b"]
)
def test_non_spark_files_are_never_overwritten(spark, tmp_path, name):
    (tmp_path / "table").mkdir()
    user_file = tmp_path / "table" / name
    user_file.write_text("keep")
    with pytest.raises(FileExistsError):
        overwrite_table(spark.range(1), tmp_path, "table")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(user_file))
    assert user_file.read_text() == "keep"


def test_failed_write_preserves_previous_output(spark, tmp_path):
    valid_df = spark.range(3)
    csv_path = str(tmp_path / "csv")
    failing_df = spark.range(9, numPartitions=3).selectExpr(
        "if(id < 8, id, raise_error('stop')) id"
    )
    for write in (
        lambda df: overwrite_table(df, tmp_path, "table"),
        partial(write_csv, path=csv_path),
    ):
        write(valid_df)
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path, "table")
    ) == collect_sorted_rows(valid_df)
    assert collect_sorted_rows(
        CsvFiles(spark, csv_path).read({"id": "bigint"})
    ) == collect_sorted_rows(valid_df)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["csv", "table"]


def write_order_items_csv(data_dir, malformed_lines):
    """Write a CSV of 2,000 order items, substituting ``malformed_lines`` by row index."""
    lines = [malformed_lines.get(n, f"{n},1,1,10,0,P1") for n in range(2000)]
    header = "order_id,product_id,quantity,unit_price,discount_amount,promo_id"
    (data_dir / "order_items.csv").write_text("\n".join([header, *lines, ""]))


@pytest.mark.parametrize(
    "replaced, fault",
    [
        ({9: '9,1,1,10,0,"P1'}, "never closed"),
        ({9: '9,1,1,10,0,"P1', 1500: '1500,1,1,10,0,"P1'}, "stray quote"),
        ({9: '9,1,1,10,0,"P1', 1500: '1500,1,1,10,0,P1"'}, "between stray quotes"),
        ({9: '9,1,1,10,0,P"1"'}, "stray quote"),
        ({9: "9,1,2,1,250.00,0,P1"}, "exactly 6 fields"),
        ({9: "9,1,2"}, "exactly 6 fields"),
    ],
)
def test_malformed_record_raises_input_error(
    spark, settings, tmp_path, replaced, fault
):
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    write_order_items_csv(tmp_path, replaced)
    with pytest.raises(InputError, match=f"order_items.csv has .*{fault}.* at '9,1,"):
        SourceTables(spark, tmp_path).read("order_items", "quantity")


def test_multiline_fields_are_parsed_across_input_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1k"})
    rows = [(n, 'a "b",\r\n\n' * (n % 200) or None) for n in range(0, 900, 37)]
    write_csv(
        spark.createDataFrame(rows, "n bigint, note string").coalesce(1),
        tmp_path / "notes",
    )
    notes_df = CsvFiles(spark, str(tmp_path / "notes")).read(
        {"n": "bigint", "note": "string"}
    )
    assert collect_sorted_rows(notes_df) == rows


def test_scratch_tables_and_default_output_use_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)
    assert resolve_output_folder(session, None, "job").startswith(str(tmp_path))
    assert resolve_output_folder(session, None, "job") != resolve_output_folder(
        session, None, "job"
    )
