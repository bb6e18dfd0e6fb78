"""Job that builds the traffic and conversion report across all stores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, sequence, trunc

from tillbook.functions.arithmetic import total
from tillbook.functions.statistics import fit_linear_regression
from tillbook.operators import channels, conversion
from tillbook.operators.quality import table_profiles
from tillbook.operators.reshape import explode_records
from tillbook.operators.trends import correlation_test
from tillbook.plans.inputs import read_sessions
from tillbook.session import run_concurrently
from tillbook.sources.sinks import publish_all
from tillbook.sources.tables import SourceTables
from tillbook.sources.workspace import materialize, resolve_output_folder

# Suspected causes of low peak-season conversion, each mapped to the (x, y) columns to correlate.
_HYPOTHESES = {
    "organic": ("organic_share", "cvr"),
    "intent": ("high_intent_share", "cvr"),
    "returns": ("sessions", "return_rate"),
}
_METRIC_COLUMNS = (
    "sessions",
    "orders",
    "cvr",
    "revenue",
    "organic_share",
    "high_intent_share",
    "return_rate",
)


def traffic_conversion_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report and return traffic, order, revenue and return metrics by month of year.

    Each input is read once and aggregated by month. All output tables derive from those aggregates:
    monthly metrics, peak and low months, correlation tests, and organic share trends and uplift
    scenarios. ``inputs`` records the source row counts. A rerun overwrites every table.
    """
    traffic, order_history, sales = _build_monthly_summaries(
        SourceTables(spark, data_dir)
    )
    inputs = {
        "web_traffic": traffic,
        "shop_orders": order_history.select("date", col("all_orders").alias("n_rows")),
        "order_returns": order_history.select(col("return_rows").alias("n_rows")),
        "daily_sales": sales,
    }
    monthly_metrics = materialize(
        conversion.monthly_sheet(
            [],
            conversion.monthly_traffic(traffic),
            conversion.rollup_order_history(order_history),
            conversion.monthly_revenue(sales),
        )
    )
    diagnostic_tables = {
        "inputs": table_profiles(inputs, "n_rows"),
        "monthly_sheet": _with_correlations(monthly_metrics),
        "peak_low_months": conversion.peak_low_months(monthly_metrics),
        "channel_correlation_screen": conversion.channel_conversion_correlations(
            traffic, monthly_metrics
        ),
        "hypothesis_tests": _run_hypothesis_tests(monthly_metrics),
        "intent_mix": channels.intent_mix(traffic),
        "channel_mix": channels.channel_mix(traffic),
        "organic_share_year_over_year": channels.share_year_over_year(traffic),
        "peak_share_gap": channels.peak_share_gap(traffic),
        "organic_share_trend": channels.share_trend(traffic),
        "organic_share_scenarios": conversion.organic_share_scenarios(monthly_metrics),
    }
    folder = resolve_output_folder(spark, output_dir, "traffic_conversion_report")
    return publish_all(diagnostic_tables, folder)["monthly_sheet"]


def _build_monthly_summaries(tables: SourceTables) -> list[DataFrame]:
    """Materialize traffic, orders with their returns, and sales, aggregated by year and month."""

    def aggregate_by_month(df: DataFrame, value_column: str, *keys: str) -> DataFrame:
        grouped = df.groupBy(trunc("date", "month").alias("date"), *keys)
        return grouped.agg(
            total(value_column).alias(value_column), count("*").alias("n_rows")
        )

    orders = tables.read("shop_orders", "order_id", "order_date", "order_status")
    summaries = (
        aggregate_by_month(read_sessions(tables), "sessions", "traffic_source"),
        conversion.order_history(
            orders, tables.read("order_returns", "return_id", "order_id")
        ),
        aggregate_by_month(tables.read("daily_sales", "date", "revenue"), "revenue"),
    )
    return run_concurrently(partial(materialize, summary) for summary in summaries)


def _run_hypothesis_tests(monthly_metrics: DataFrame) -> DataFrame:
    observations = explode_records(
        {"hypothesis": name, "x": col(x), "y": col(y)}
        for name, (x, y) in _HYPOTHESES.items()
    )
    return correlation_test(
        monthly_metrics.select(observations), ["hypothesis"], "x", "y"
    )


def _with_correlations(monthly_metrics: DataFrame) -> DataFrame:
    """Return all twelve months, even those without data, with the three correlations on each row."""
    correlations = monthly_metrics.agg(
        *(
            fit_linear_regression(x, y)["r"].alias(f"{name}_r")
            for name, (x, y) in _HYPOTHESES.items()
        )
    )
    month_spine = correlations.withColumn("month", explode(sequence(lit(1), lit(12))))
    return month_spine.join(monthly_metrics, "month", "left").select(
        "month", *_METRIC_COLUMNS, *correlations.columns
    )
