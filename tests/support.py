"""Test helpers for building small inputs and comparing results."""

import math
from pathlib import Path

import duckdb

import tillbook
from tests.datasets import build_arrow_table
from tillbook.sources.schemas import SCHEMAS

SQL_FILES = {
    path.stem: path
    for package in ("plans", "streaming")
    for path in sorted(Path(tillbook.__file__).parent.glob(f"{package}/sql/*.sql"))
}


def create_source_df(spark, table_name, columns, *rows):
    """Create a DataFrame with the table's full schema, populating the space-separated ``columns``."""
    records = [dict(zip(columns.split(), row)) for row in rows]
    return spark.createDataFrame(build_arrow_table(table_name, records))


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic order, optionally selecting ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def read_output_table(spark, output_dir, table_name):
    """Read a Parquet table written by a job."""
    return spark.read.parquet(str(Path(output_dir) / table_name))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_to_root_paths(plan):
    """Yield the operators on the path from each file scan to the root of the plan."""
    operator_stack = []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = (len(line) - len(operator)) // 3
        operator_stack[depth:] = [operator]
        if operator.startswith("FileScan"):
            yield operator_stack[::-1]


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql_file, data_dir):
    columns, expected = run_sql(Path(sql_file).read_text(encoding="utf-8"), data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]
