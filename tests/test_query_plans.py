"""Test the physical plan properties that the jobs rely on at scale."""

import re
from inspect import signature

import pytest

from tests.support import (
    SQL_FILES,
    get_scan_to_root_paths,
    get_physical_plan,
    collect_sorted_rows,
)
from tillbook.catalog import discover_jobs
from tillbook.operators.ledger import ForecastConfig
from tillbook.plans import profit_report, traffic_report
from tillbook.sources.tables import SourceTables

# These jobs return a lazy DataFrame with its full plan; the others return a table they have written.
LAZY_JOBS = [
    name
    for name in SQL_FILES
    if "output_dir" not in signature(discover_jobs()[name]).parameters
]
ROW_REDUCING_OPERATOR_PATTERN = re.compile("Aggregate|TakeOrderedAndProject")
GATHER_EXCHANGE_PATTERN = re.compile("Exchange SinglePartition|BroadcastExchange")


@pytest.fixture
def plan_of(shuffling_spark, tiny_data):
    shuffling_spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda job_name: get_physical_plan(
        discover_jobs()[job_name](shuffling_spark, tiny_data)
    )


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_job_avoids_python_udfs_and_reduces_rows_before_gather_exchange(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow", plan)
    paths = list(get_scan_to_root_paths(plan))
    assert paths
    for path in paths:
        operators = [
            op
            for op in path
            if ROW_REDUCING_OPERATOR_PATTERN.search(op)
            or GATHER_EXCHANGE_PATTERN.search(op)
        ]
        assert not operators or ROW_REDUCING_OPERATOR_PATTERN.search(operators[0]), path


def test_order_items_are_filtered_before_first_salted_join(
    shuffling_spark, awkward_data
):
    plan = get_physical_plan(
        discover_jobs()["promo_leakage"](shuffling_spark, awkward_data)
    )
    (items_scan_path,) = (
        path for path in get_scan_to_root_paths(plan) if "discount_amount" in path[0]
    )
    before_shuffle, *_ = "\n".join(items_scan_path).split("Exchange")
    assert "_salt" in before_shuffle
    assert re.search("^Filter .*discount_amount", before_shuffle, re.MULTILINE)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    waterfall_plan = plan_of("pnl_waterfall")
    assert "EqualTo(order_status,delivered)" in waterfall_plan
    assert "ReadSchema: struct<order_id:bigint,order_status:string>" in waterfall_plan
    assert "GreaterThanOrEqual(date,2019-01-01)" in plan_of("peak_share_gap")
    assert "EqualTo(year,2022)" in plan_of("markdown_scenarios")


def test_profit_report_materializes_only_aggregates(spark, awkward_data, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        profit_report, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    discover_jobs()["profit_inventory_report"](spark, awkward_data)
    (aggregated_df,) = materialized_dfs
    grain_df = aggregated_df.select("product_id", "year", "month", "below_cost")
    assert grain_df.distinct().count() == grain_df.count()


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_traffic_report_counts_input_rows_without_rescanning(
    spark, request, monkeypatch, data
):
    data_dir = request.getfixturevalue(data)
    published = {}
    monkeypatch.setattr(
        traffic_report,
        "publish_all",
        lambda tables, _: published.update(tables) or tables,
    )
    discover_jobs()["traffic_conversion_report"](spark, data_dir)
    files = [file for df in published.values() for file in df.inputFiles()]
    assert not any(str(data_dir) in file for file in files)
    row_counts = collect_sorted_rows(published["inputs"], "table_name", "n_rows")
    assert len(row_counts) == 4
    assert all(
        n_rows == SourceTables(spark, data_dir).read(name).count()
        for name, n_rows in row_counts
    )


def test_delivered_lines_writes_one_file_per_year_from_multiple_partitions(
    spark, tiny_data, tmp_path
):
    for name in ("order_items", "shop_orders", "products"):
        SourceTables(spark, tiny_data).read(name).repartition(6).write.parquet(
            str(tmp_path / name)
        )
    discover_jobs()["delivered_lines"](spark, tmp_path, tmp_path)
    partition_dirs = list(tmp_path.glob("delivered_lines/order_year=*"))
    assert (
        len(list(tmp_path.glob("delivered_lines/*/*.parquet")))
        == len(partition_dirs)
        > 5
    )
