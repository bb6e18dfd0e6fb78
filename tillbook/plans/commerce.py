"""Jobs for the ten standard business questions, individually and as a combined report."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.operators import commerce
from tillbook.operators.customers import order_gaps
from tillbook.operators.joins import union_all
from tillbook.operators.ranking import (
    histogram_quantiles,
    select_top_group,
    with_distributed_rank,
    with_rank,
)
from tillbook.sources.sinks import overwrite_table
from tillbook.sources.tables import SourceTables
from tillbook.sources.workspace import resolve_output_folder


@dataclass(frozen=True)
class _Question:
    """A business question defined by a query and a metric.

    ``measure`` builds the query, ``figure`` names the metric column, and ``group`` names the
    grouping column if the question asks for a top-ranked group.
    """

    measure: Callable[[SourceTables], DataFrame]
    figure: str
    group: str | None = None
    lowest_wins: bool = False

    def ranking(self, tables: SourceTables) -> DataFrame:
        metrics = self.measure(tables)
        return with_rank(
            metrics, self.group, self.figure, lowest_first=self.lowest_wins
        )

    def answer(self, tables: SourceTables) -> DataFrame:
        metrics = self.measure(tables)
        if self.group is None:
            return metrics.select(col(self.figure).alias("value"))
        return select_top_group(
            metrics, self.group, self.figure, lowest_first=self.lowest_wins
        )


def _median_order_gap(tables: SourceTables) -> DataFrame:
    gaps = order_gaps(tables.read("shop_orders", "customer_id", "order_date"))
    return histogram_quantiles(gaps, [], "gap_days", "gaps", {}).toDF(
        "gaps", "median_gap_days"
    )


_ORDER_GAP = _Question(_median_order_gap, figure="median_gap_days")
_SEGMENT_MARGIN = _Question(
    lambda tables: commerce.margin_by_segment(
        tables.read("products", "segment", "price", "cogs")
    ),
    figure="avg_gross_margin",
    group="segment",
)
_RETURN_REASON = _Question(
    lambda tables: commerce.return_reasons(
        tables.read("order_returns", "product_id", "return_reason"),
        tables.read("products", "product_id", "category"),
        category="Streetwear",
    ),
    figure="reason_count",
    group="return_reason",
)
_BOUNCE = _Question(
    lambda tables: commerce.bounce_by_source(
        tables.read("web_traffic", "traffic_source", "bounce_rate")
    ),
    figure="avg_bounce_rate",
    group="traffic_source",
    lowest_wins=True,
)
_PROMO_SHARE = _Question(
    lambda tables: commerce.promo_line_share(tables.read("order_items", "promo_id")),
    figure="pct",
)
_AGE_GROUP = _Question(
    lambda tables: commerce.orders_per_customer(
        tables.read("shop_customers", "customer_id", "age_group"),
        tables.read("shop_orders", "customer_id"),
        by="age_group",
    ),
    figure="avg_orders",
    group="age_group",
)
_REGION = _Question(
    lambda tables: commerce.revenue_by_region(
        tables.read("order_items", "order_id", "quantity", "unit_price"),
        tables.read("shop_orders", "order_id", "zip"),
        tables.read("zip_regions"),
    ),
    figure="total_revenue",
    group="region",
)
_CANCELLED_PAYMENT_METHOD = _Question(
    lambda tables: commerce.cancelled_payment_methods(
        tables.read("shop_orders", "order_status", "payment_method")
    ),
    figure="cancelled_count",
    group="payment_method",
)
_SIZE_RETURN_RATE = _Question(
    lambda tables: commerce.return_rate_by_size(
        tables.read("order_items", "product_id"),
        tables.read("order_returns", "product_id"),
        tables.read("products", "product_id", "size"),
    ),
    figure="return_rate",
    group="size",
)
_INSTALLMENTS = _Question(
    lambda tables: commerce.payment_by_installments(
        tables.read("payments", "installments", "payment_value")
    ),
    figure="avg_payment_value",
    group="installments",
)
_QUESTIONS = (
    _ORDER_GAP,
    _SEGMENT_MARGIN,
    _RETURN_REASON,
    _BOUNCE,
    _PROMO_SHARE,
    _AGE_GROUP,
    _REGION,
    _CANCELLED_PAYMENT_METHOD,
    _SIZE_RETURN_RATE,
    _INSTALLMENTS,
)


def business_questions_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all ten business questions and write the ``answers`` table.

    Questions are numbered in the order of this module's other jobs. ``answer`` is the top-ranked
    group, or null for questions with a scalar result, and ``value`` is the metric value.
    """
    tables = SourceTables(spark, data_dir)
    answers = [
        question.answer(tables).withColumn("question", lit(number))
        for number, question in enumerate(_QUESTIONS, start=1)
    ]
    report = union_all(answers).select("question", "answer", "value").repartition(1)
    folder = resolve_output_folder(spark, output_dir, "business_questions_report")
    return overwrite_table(report.sortWithinPartitions("question"), folder, "answers")


def median_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median number of days between repeat customers' consecutive orders."""
    return _ORDER_GAP.measure(SourceTables(spark, data_dir))


def margin_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product segments by average gross margin at list price."""
    return _SEGMENT_MARGIN.ranking(SourceTables(spark, data_dir))


def streetwear_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank Streetwear return reasons, most frequent first.

    Uses a distributed rank because reasons can be free text, so their cardinality may approach
    the number of returns.
    """
    reason_counts = _RETURN_REASON.measure(SourceTables(spark, data_dir))
    return with_distributed_rank(
        reason_counts, _RETURN_REASON.group, _RETURN_REASON.figure
    )


def bounce_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank traffic sources by average bounce rate, lowest first."""
    return _BOUNCE.ranking(SourceTables(spark, data_dir))


def promo_line_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of all order lines that have a promotion code."""
    return _PROMO_SHARE.measure(SourceTables(spark, data_dir))


def orders_per_customer_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank age groups by orders per customer, including customers with no orders."""
    return _AGE_GROUP.ranking(SourceTables(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank delivery regions by revenue before discounts."""
    return _REGION.ranking(SourceTables(spark, data_dir))


def cancelled_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment methods by number of cancelled orders."""
    return _CANCELLED_PAYMENT_METHOD.ranking(SourceTables(spark, data_dir))


def return_rate_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sizes S to XL by returns per order line."""
    return _SIZE_RETURN_RATE.ranking(SourceTables(spark, data_dir))


def payment_by_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank installment plans by average payment value."""
    return _INSTALLMENTS.ranking(SourceTables(spark, data_dir))
