"""Jobs for CSV ingestion, CSV export and data quality checks on loaded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tillbook.functions.arithmetic import total
from tillbook.operators import quality
from tillbook.operators.csv_lines import LINE_KEY, parse_csv_lines
from tillbook.operators.joins import Dimension, join_dimensions, union_all
from tillbook.sources.csv_files import CsvFiles, write_csv
from tillbook.sources.filesystem import exists, join_path
from tillbook.sources.schemas import InputError, get_declared_schema
from tillbook.sources.sinks import append_new_rows, overwrite_table, publish_all
from tillbook.sources.tables import SourceTables
from tillbook.sources.workspace import materialize, resolve_output_folder

# Foreign keys as (child table, column, parent table). The column has the same name in both tables.
_FOREIGN_KEYS = (
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("order_returns", "order_id", "shop_orders"),
    ("order_returns", "product_id", "products"),
    ("inventory", "product_id", "products"),
    ("shop_orders", "customer_id", "shop_customers"),
    ("shop_orders", "zip", "zip_regions"),
)
# Maps each source table to its CSV file in a single shop's export.
_EXPORT_FILES = {
    "shop_orders": "orders.csv",
    "order_items": "order_items.csv",
    "products": "products.csv",
    "shop_customers": "customers.csv",
    "payments": "payments.csv",
    "order_returns": "returns.csv",
    "inventory": "inventory.csv",
    "web_traffic": "web_traffic.csv",
    "daily_sales": "sales.csv",
    "promotions": "promotions.csv",
    "zip_regions": "geography.csv",
}


def import_shop_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, store_id: int = 1
) -> DataFrame:
    """Convert one shop's CSV export to typed Parquet source tables and return their profiles.

    The files have no store column, so it is populated from ``store_id``. Missing files are
    skipped. The output folder can then be used as ``data_dir`` for every other job.
    """
    paths = {
        table: join_path(data_dir, filename)
        for table, filename in _EXPORT_FILES.items()
    }
    available_tables = [table for table, path in paths.items() if exists(spark, path)]
    if not available_tables:
        raise InputError(
            f"{data_dir} has none of the files {', '.join(_EXPORT_FILES.values())}"
        )

    def read_typed_table(table: str) -> DataFrame:
        schema = get_declared_schema(table)
        csv_schema = {
            name: data_type for name, data_type in schema.items() if name != "store_id"
        }
        df = CsvFiles(spark, paths[table]).read(csv_schema)
        return df.withColumn("store_id", lit(store_id).cast("bigint")).select(*schema)

    folder = resolve_output_folder(spark, output_dir, "import_shop_export")
    return quality.table_profiles(
        publish_all(
            {table: read_typed_table(table) for table in available_tables}, folder
        )
    )


def order_item_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw order item CSV lines into a typed table and quarantine malformed lines.

    Accepted lines are appended to ``order_items``, which other jobs can read as a source table.
    Rejected lines are appended to ``quarantine`` with the raw ``line`` and a ``reason``. Previously
    loaded lines are skipped. Returns the result for every line loaded so far.
    """
    raw_lines = SourceTables(spark, data_dir).read("order_item_csv")
    schema = get_declared_schema("order_items")
    folder = resolve_output_folder(spark, output_dir, "order_item_csv_load")
    parsed_lines = materialize(parse_csv_lines(raw_lines, schema))

    def append_lines(table: str, accepted: bool, *columns: str) -> DataFrame:
        df = parsed_lines.filter(col("accepted") == accepted).select(
            *LINE_KEY, *columns
        )
        return append_new_rows(df, folder, table, LINE_KEY).withColumn(
            "accepted", lit(accepted)
        )

    load_results = [
        append_lines("order_items", True, *schema),
        append_lines("quarantine", False, "line", "reason"),
    ]
    return union_all(load_results).select(*LINE_KEY, "accepted", *schema)


def returns_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export returns with order date and zip to the ``returns`` CSV folder and read them back.

    All values are preserved except empty strings, which CSV cannot distinguish from null.
    """
    tables = SourceTables(spark, data_dir)
    returns = tables.read("order_returns")
    orders = tables.read("shop_orders", "order_id", "order_date", "zip")
    joined = join_dimensions(returns, Dimension(orders, "order_id", "left"))
    export = joined.select(*returns.columns, "order_date", "zip")
    path = join_path(
        resolve_output_folder(spark, output_dir, "returns_csv_round_trip"), "returns"
    )
    write_csv(export, path)
    return CsvFiles(spark, path).read(dict(export.dtypes))


def source_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and year range of each main source table to check load completeness."""
    tables = SourceTables(spark, data_dir)
    column_by_table = {
        "web_traffic": "date",
        "shop_orders": "order_date",
        "order_returns": "return_date",
        "daily_sales": "date",
        "shop_customers": "signup_date",
        "order_items": "order_id",
    }
    return quality.table_profiles(
        {name: tables.read(name, column) for name, column in column_by_table.items()}
    )


def source_reference_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count null and orphan rows per foreign key, which an inner join would silently drop.

    Orphan values and their row counts are written to ``orphan_keys`` for review.
    """
    tables = SourceTables(spark, data_dir)

    def get_key_usage(child_table: str, column: str, parent_table: str) -> DataFrame:
        usage = quality.key_usage(
            tables.read(child_table, column), tables.read(parent_table, column), column
        )
        return usage.withColumns(
            {"table_name": lit(child_table), "column_name": lit(column)}
        )

    # Matched values aggregate to one row per foreign key, so most materialized rows are orphans.
    group_keys = ["table_name", "column_name"]
    is_orphan = isnotnull("orphan")
    key_counts = materialize(
        union_all([get_key_usage(*foreign_key) for foreign_key in _FOREIGN_KEYS])
        .groupBy(*group_keys, "is_null", "orphan")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    orphans = (
        key_counts.filter(is_orphan)
        .drop("is_null")
        .withColumnRenamed("orphan", "value")
    )
    overwrite_table(
        orphans,
        resolve_output_folder(spark, output_dir, "source_reference_audit"),
        "orphan_keys",
    )
    return key_counts.groupBy(group_keys).agg(
        total("n_rows").alias("n_rows"),
        total("n_rows", where=col("is_null")).alias("null_rows"),
        total("n_rows", where=is_orphan).alias("orphan_rows"),
        count("orphan").alias("orphan_keys"),
    )
