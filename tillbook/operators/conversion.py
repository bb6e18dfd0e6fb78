"""Conversion funnel metrics (sessions, orders, revenue and returns) by month of the year.

The ``monthly_`` functions pre-aggregate each large table to at most twelve rows per key.
:func:`monthly_sheet` joins the aggregates an analysis needs into a single table for
downstream operators. All years are pooled, including those that only some of the tables cover.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    month,
    struct,
    trunc,
    when,
)

from tillbook.functions.arithmetic import as_double, percent, total
from tillbook.functions.retail import is_delivered
from tillbook.functions.statistics import predict_linear, fit_linear_regression
from tillbook.operators.channels import (
    ORGANIC,
    PEAK_MONTHS,
    high_intent_share,
    source_share,
)
from tillbook.operators.joins import full_outer_join_all
from tillbook.operators.ranking import with_rank
from tillbook.operators.reshape import explode_records
from tillbook.operators.trends import correlation_test

# Maps each percentage rate to its (numerator, denominator) columns.
_RATES = {
    "cvr": ("orders", "sessions"),
    "all_cvr": ("all_orders", "sessions"),
    "return_rate": ("n_returns", "orders"),
}


def monthly_traffic(traffic: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``sessions``, ``organic_share`` and ``high_intent_share`` per month."""
    return _group_by_month(traffic, keys, "date").agg(
        total("sessions").alias("sessions"),
        source_share(ORGANIC).alias("organic_share"),
        high_intent_share().alias("high_intent_share"),
    )


def monthly_orders(
    orders: DataFrame, keys: Sequence[str] = (), returns: DataFrame | None = None
) -> DataFrame:
    """Count delivered ``orders`` and ``all_orders`` per month; a count is null if no rows match.

    If ``returns`` is given, also compute ``n_returns``, the distinct returns for that month's orders
    of any status. Returns can lag orders by months, so grouping by return date would attribute a
    high-volume month's returns to a low-volume month.
    """
    agg_exprs = [_count_delivered_orders(), count("*").alias("all_orders")]
    if returns is not None:
        orders = orders.join(_returns_by_order(returns), "order_id", "left")
        agg_exprs += _sum_columns("n_returns")
    return _group_by_month(orders, keys, "order_date").agg(*agg_exprs)


def order_history(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute :func:`monthly_orders` counts per year and month, keyed by the month's start ``date``.

    Undated orders and returns with no matching order are grouped under a null date, so
    ``all_orders`` and ``return_rows`` reconcile with the row counts of the two input tables.
    """
    flagged_orders = orders.withColumn("known", lit(True))
    joined = flagged_orders.join(_returns_by_order(returns), "order_id", "full")
    return joined.groupBy(trunc("order_date", "month").alias("date")).agg(
        _count_delivered_orders(),
        count("known").alias("all_orders"),
        *_sum_columns("n_returns", "return_rows"),
    )


def rollup_order_history(history: DataFrame) -> DataFrame:
    """Roll up :func:`order_history` across years to match the output of :func:`monthly_orders`."""
    return _group_by_month(history, [], "date").agg(
        *_sum_columns("orders", "all_orders", "n_returns")
    )


def monthly_revenue(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum sales ledger ``revenue`` by month."""
    return _group_by_month(sales, keys, "date").agg(
        as_double(total("revenue")).alias("revenue")
    )


def monthly_sheet(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Join monthly summaries and add the conversion and return rates whose inputs are present."""
    metrics = full_outer_join_all([*keys, "month"], *summaries)
    available_cols = set(metrics.columns)
    rates = {
        name: percent(*cols)
        for name, cols in _RATES.items()
        if available_cols >= set(cols)
    }
    return metrics.withColumns(rates)


def filter_months_with_traffic(metrics: DataFrame) -> DataFrame:
    """Filter monthly metrics to rows with non-null ``sessions``."""
    return metrics.filter(col("sessions").isNotNull())


def peak_low_months(metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the months with the most and fewest sessions, breaking ties by earliest month."""

    def min_month_by(measure: Column) -> Column:
        return F.min(
            struct(measure.alias("measure"), "month", "sessions", "cvr", "revenue")
        )

    sessions = col("sessions")
    extremes = (
        filter_months_with_traffic(metrics)
        .groupBy(*keys)
        .agg(min_month_by(-sessions).alias("peak"), min_month_by(sessions).alias("low"))
    )
    return (
        extremes.unpivot(list(keys), ["peak", "low"], "kind", "row")
        .filter(col("row").isNotNull())
        .select(*keys, "kind", "row.month", "row.sessions", "row.cvr", "row.revenue")
    )


def channel_conversion_correlations(
    traffic: DataFrame, orders_by_month: DataFrame
) -> DataFrame:
    """Test the correlation between each source's monthly share and the overall conversion rate.

    ``orders_by_month`` is the output of :func:`monthly_orders` without keys. Sources are ranked by
    p-value, with no correction for multiple comparisons. ``r`` is also null for sources that cannot
    be tested, since any two points correlate perfectly.
    """
    month_window = Window.partitionBy("month")
    has_source = col("traffic_source").isNotNull()
    attributed_sessions = F.sum(when(has_source, col("sessions"))).over(month_window)
    observations = (
        _group_by_month(traffic, ["traffic_source"], "date")
        .agg(total("sessions").alias("sessions"))
        .join(broadcast(orders_by_month.select("month", "orders")), "month", "left")
        .select(
            "traffic_source",
            percent("sessions", attributed_sessions).alias("share"),
            percent("orders", F.sum("sessions").over(month_window)).alias("cvr"),
        )
        .filter(has_source)
    )
    correlations = correlation_test(
        observations, ["traffic_source"], "share", "cvr"
    ).select(
        "traffic_source",
        "n",
        when(isnotnull("p_value"), F.round("r", 4)).alias("r"),
        F.round("p_value", 4).alias("p_value"),
        "significant",
    )
    return with_rank(correlations, "traffic_source", "p_value", lowest_first=True)


def organic_share_scenarios(
    metrics: DataFrame,
    keys: Sequence[str] = (),
    target_shares: Sequence[int] = (30, 32, 34),
    peak_months: Sequence[int] = PEAK_MONTHS,
) -> DataFrame:
    """Estimate peak-season orders at each target organic share by regressing conversion on share.

    ``delta_orders`` is relative to the linear model's prediction at the current share rather than
    to actual orders, so the model's error cancels out.
    """

    def peak_only(col_name: str) -> Column:
        return when(col("month").isin(*peak_months), col(col_name))

    baseline = metrics.groupBy(*keys).agg(
        fit_linear_regression("organic_share", "cvr").alias("fit"),
        avg(peak_only("organic_share")).alias("share_today"),
        F.sum(peak_only("sessions")).alias("sessions"),
        F.sum(peak_only("orders")).alias("orders"),
    )

    def predict_orders(share_col: str) -> Column:
        return predict_linear(col("fit"), col(share_col)) / 100 * col("sessions")

    scenarios = [{"scenario": "status_quo", "share": col("share_today")}]
    scenarios += [
        {"scenario": f"target_{share}", "share": float(share)}
        for share in target_shares
    ]
    return baseline.select("*", explode_records(scenarios)).select(
        *keys,
        "scenario",
        "share",
        predict_linear(col("fit"), col("share")).alias("est_cvr"),
        predict_orders("share").alias("est_orders"),
        (predict_orders("share") - predict_orders("share_today")).alias("delta_orders"),
        percent("orders", "sessions").alias("actual_cvr"),
    )


def _count_delivered_orders() -> Column:
    return F.sum(when(is_delivered(), 1)).alias("orders")


def _returns_by_order(returns: DataFrame) -> DataFrame:
    agg_exprs = count_distinct("return_id").alias("n_returns"), count("*").alias(
        "return_rows"
    )
    return returns.groupBy("order_id").agg(*agg_exprs)


def _sum_columns(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def _group_by_month(df: DataFrame, keys: Sequence[str], date_col: str) -> GroupedData:
    return df.filter(col(date_col).isNotNull()).groupBy(
        *keys, month(date_col).alias("month")
    )
