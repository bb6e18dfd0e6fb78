"""Test that seasonal window tasks process a bounded number of rows regardless of input size."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tillbook.catalog import discover_jobs
from tillbook.operators import ledger


class ShuffleIntercepted(Exception):
    """Raised to abort a job at its first shuffle and capture the shuffle's arguments."""


@pytest.mark.parametrize(
    "stores, known, ahead", [(200, 50, 0), (800, 50, 0), (800, 1, 49)]
)
def test_partition_size_stays_bounded_as_series_count_grows(
    spark, monkeypatch, stores, known, ahead
):
    monkeypatch.setattr(ledger, "_DAYS_PER_TASK", 1000, raising=False)
    sales_df = spark.range(stores * known).selectExpr(
        f"id DIV {known} AS store_id",
        f"DATE'2022-01-01' + int(id % {known}) AS date",
        "id AS revenue",
    )
    daily_df = ledger.build_daily_series(
        sales_df, ["store_id"], ["revenue"], ledger.ForecastConfig(days=ahead)
    )
    partition_sizes = [
        size for _, size in daily_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == stores * (known + ahead) and max(partition_sizes) < 2000
    )
