"""Test that streaming results match batch results regardless of arrival order or failures."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.datasets import build_arrow_table, generate_edge_case_tables
from tests.support import (
    SQL_FILES,
    assert_matches_sql,
    get_scan_to_root_paths,
    get_physical_plan,
    collect_sorted_rows,
    create_source_df,
)
from tillbook.catalog import discover_jobs
from tillbook.operators.customers import customer_values
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.tables import SourceTables
from tillbook.streaming import keyed_table
from tillbook.streaming.customer_values import CustomerValueTable
from tillbook.streaming.keyed_table import KeyedTable

STREAMED_TABLE = {
    "stream_daily_sales": "order_items",
    "stream_no_stacking_alerts": "order_items",
    "stream_audit_locks": "inventory",
    "stream_organic_share_alerts": "web_traffic",
    "stream_returns_by_purchase_month": "order_returns",
    "stream_forecast_drift": "later_sales",
}


def write_incremental_batches(data_dir, streamed_table, parts):
    """Write the static tables, then one random batch of ``streamed_table`` per iteration."""
    tables = generate_edge_case_tables(1)
    for name in SCHEMAS.keys() - {streamed_table}:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    rows = tables[streamed_table]
    stream_dir = data_dir / f"{streamed_table}.parquet"
    random.Random(0).shuffle(rows)
    stream_dir.mkdir()
    for batch_id in range(parts):
        pq.write_table(
            build_arrow_table(streamed_table, rows[batch_id::parts]),
            stream_dir / f"{batch_id}.parquet",
        )
        yield batch_id


def inject_failure_before_commit(monkeypatch, table_name=""):
    """Make keyed table writes fail after writing the data but before creating the commit marker."""
    create_marker = keyed_table.create_marker

    def failing_create_marker(spark, path):
        if table_name in path:
            raise OSError("Stopped on purpose")
        create_marker(spark, path)

    monkeypatch.setattr(keyed_table, "create_marker", failing_create_marker)


def test_late_file_with_old_mtime_is_processed(spark, tmp_path):
    job_name = "stream_organic_share_alerts"
    for batch_id in write_incremental_batches(tmp_path, "web_traffic", parts=2):
        file = tmp_path / "web_traffic.parquet" / f"{batch_id}.parquet"
        os.utime(file, (0, file.stat().st_mtime - batch_id * 400 * 24 * 3600))
        shares_df = discover_jobs()[job_name](spark, tmp_path, tmp_path / "out")
        assert_matches_sql(shares_df, SQL_FILES[job_name], tmp_path)


def test_upsert_keeps_latest_value_per_key_across_compactions(spark, tmp_path):
    rng, expected = random.Random(0), {}
    schema = spark.createDataFrame([], "key int, value int").schema
    table = KeyedTable(spark, tmp_path, schema, ["key"], compact_every=3)
    assert table.read().isEmpty()
    for batch_id in range(7):
        updates = {
            key: rng.choice([None, batch_id])
            for key in rng.sample(range(8), batch_id % 4)
        }
        table.upsert(spark.createDataFrame(list(updates.items()), schema), batch_id)
        expected |= updates
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(
        KeyedTable.open(spark, tmp_path, ["key"]).read()
    ) == sorted(expected.items())


def test_batch_lookup_prunes_year_partitions(spark, tmp_path):
    def create_df(*rows):
        return spark.createDataFrame(list(rows), "key int, date date")

    table = KeyedTable(spark, tmp_path, create_df().schema, ["key"], dated_by="date")
    old_row = (1, dt.date(2015, 1, 1))
    new_row = (2, dt.date(2022, 1, 1))
    null_date_row = (3, None)
    for batch_id, batch_df in enumerate(
        [create_df(old_row, new_row), create_df(old_row, null_date_row), create_df()]
    ):
        table.upsert(batch_df, batch_id)
    assert collect_sorted_rows(KeyedTable.open(spark, tmp_path, ["key"]).read()) == [
        old_row,
        new_row,
        null_date_row,
    ]
    for file in tmp_path.glob("*/_year=2015/*.parquet"):
        file.write_text("Deliberately corrupted: reading this file would fail")
    assert collect_sorted_rows(table.matching(create_df(new_row, null_date_row))) == [
        new_row,
        null_date_row,
    ]


def test_small_batch_is_broadcast_to_avoid_shuffling_order_items(
    spark, tiny_data, tmp_path, monkeypatch
):
    plans, tables = [], SourceTables(spark, tiny_data)
    monkeypatch.setattr(
        KeyedTable, "merge", lambda *args: plans.append(get_physical_plan(args[1]))
    )
    batch_df = tables.read("shop_orders").filter("order_date = '2020-05-05'")
    CustomerValueTable(spark, tmp_path).merge(0, batch_df, tables.read("order_items"))
    (items_scan_path,) = (
        path for path in get_scan_to_root_paths(plans[0]) if "unit_price" in path[0]
    )
    assert "BroadcastHashJoin" in "".join(items_scan_path).split("Exchange hash")[0]


def test_incremental_merges_match_full_recompute(spark, awkward_data, tmp_path):
    tables = SourceTables(spark, awkward_data)
    orders_df = tables.read("shop_orders")
    items_df = tables.read("order_items")
    customer_table = CustomerValueTable(spark, tmp_path)
    for batch_id in (2, 0, 2, 1, 0):
        customer_table.merge(
            batch_id, orders_df.filter(col("order_id") % 3 == batch_id), items_df
        )
    expected_df = customer_values(orders_df, items_df).drop("first_order_date")
    assert collect_sorted_rows(customer_table.read()) == collect_sorted_rows(
        expected_df.to(customer_table.read().schema)
    )


def test_late_batch_updates_cohort_only_after_commit(spark, tmp_path):
    def create_order_df(order_id, date):
        columns = "order_id customer_id order_date order_status"
        return create_source_df(
            spark, "shop_orders", columns, (order_id, 1, date, "delivered")
        )

    items_df = create_source_df(
        spark, "order_items", "order_id promo_id", (1, "P"), (2, None)
    )
    customer_table = CustomerValueTable(spark, tmp_path)
    customer_table.merge("2021/05", create_order_df(2, "2021-05-01"), items_df)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        inject_failure_before_commit(patch)
        customer_table.merge("late", create_order_df(1, "2019-01-01"), items_df)
    assert collect_sorted_rows(customer_table.read(), "lifetime_orders", "cohort") == [
        (1, "organic")
    ]
    customer_table.merge("late", create_order_df(1, "2019-01-01"), items_df)
    assert collect_sorted_rows(customer_table.read(), "lifetime_orders", "cohort") == [
        (2, "promo")
    ]
