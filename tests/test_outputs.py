"""Test job outputs, overwrite on rerun, CSV input and the CLI."""

import duckdb
import pytest

from tests.support import (
    SQL_FILES,
    assert_matches_sql,
    collect_sorted_rows,
    read_output_table,
)
from tillbook import cli
from tillbook.catalog import discover_jobs

# Output tables per report. Tables marked True must match the output of the job with the same name.
REPORT_TABLES = {
    "business_questions_report": {"answers": False},
    "profit_inventory_report": {
        "headlines": False,
        "pnl_waterfall": True,
        "below_cost_split": True,
        "promo_by_inventory_state": True,
        "promo_leakage": True,
        "phantom_inventory": False,
        "segment_risk_matrix": True,
        "seasonal_stockout": True,
        "days_of_supply_trend": True,
        "revenue_trend": False,
        "ltv_by_cohort": True,
        "markdown_scenarios": True,
        "depletion_curve": True,
    },
    "traffic_conversion_report": {
        "inputs": False,
        "monthly_sheet": False,
        "peak_low_months": False,
        "channel_correlation_screen": True,
        "hypothesis_tests": False,
        "intent_mix": False,
        "channel_mix": False,
        "organic_share_year_over_year": False,
        "peak_share_gap": False,
        "organic_share_trend": False,
        "organic_share_scenarios": True,
    },
}


def export_csv(data_dir, table_name, csv_path, columns="*"):
    with duckdb.connect() as connection:
        connection.sql(
            f"SELECT {columns} FROM '{data_dir}/{table_name}.parquet'"
        ).write_csv(str(csv_path))


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.mark.parametrize(
    "job, name",
    [
        ("audit_lock", "audit_locks"),
        ("delivered_lines", "delivered_lines"),
        ("forecast_feature_table", "features"),
    ],
)
def test_rerun_overwrites_output_table(
    spark, awkward_data, tiny_data, tmp_path, job, name
):
    for data_dir in (tiny_data, awkward_data):
        discover_jobs()[job](spark, data_dir, tmp_path)
    output_df = read_output_table(spark, tmp_path, name).drop("order_year")
    assert_matches_sql(output_df, SQL_FILES[job], awkward_data)


def test_delivered_lines_are_partitioned_by_year(spark, awkward_data, tmp_path):
    lines_df = discover_jobs()["delivered_lines"](spark, awkward_data, tmp_path)
    year_2022_df = read_output_table(spark, tmp_path, "delivered_lines/order_year=2022")
    null_year_df = read_output_table(spark, tmp_path, "delivered_lines").filter(
        "order_year IS NULL"
    )
    assert collect_sorted_rows(year_2022_df) == collect_sorted_rows(
        lines_df.filter("year(order_date) = 2022")
    )
    assert null_year_df.count() == lines_df.filter("order_date IS NULL").count() > 0


def test_imported_shop_export_feeds_downstream_jobs(spark, run, tiny_data, tmp_path):
    export_csv(
        tiny_data, "shop_orders", tmp_path / "orders.csv", "* EXCLUDE (store_id)"
    )
    tables_dir = tmp_path / "tables"
    output_dir = tmp_path / "out"
    assert (
        run("import_shop_export", tmp_path, "--output", tables_dir, "--store-id", 7)
        == 0
    )
    assert collect_sorted_rows(
        read_output_table(spark, tables_dir, "shop_orders")
        .select("store_id")
        .distinct()
    ) == [(7,)]
    assert run("median_order_gap", tables_dir, "--output", output_dir) == 0
    gap_df = read_output_table(spark, output_dir, "median_order_gap")
    assert_matches_sql(gap_df, SQL_FILES["median_order_gap"], tiny_data)


def test_cli_passes_options_to_job(spark, run, seasonal_data, tmp_path, capsys):
    assert (
        run("forecast_feature_table", seasonal_data, "--output", tmp_path, "--days", 2)
        == 0
    )
    assert (
        read_output_table(spark, tmp_path, "features")
        .filter("year(date) = 2023")
        .count()
        == 3 * 2
    )
    assert "payday_dow" in capsys.readouterr().out


def test_cli_reports_missing_input_column(run, tmp_path, capsys):
    (tmp_path / "order_items.csv").write_text("order_id\n1\n")
    assert run("promo_line_share", tmp_path) == 1
    assert "lacks the needed column(s) promo_id" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
