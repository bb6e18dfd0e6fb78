"""Business rule monitors for streaming data.

The aggregations use no watermark, because rows can arrive many months late and must still be
counted. State size grows with the number of output rows, not the number of input rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from tillbook.functions.arithmetic import as_double, coalesce_false, percent, total
from tillbook.functions.dates import year_and_month
from tillbook.functions.retail import is_below_cost, is_discounted, needs_stock_count
from tillbook.operators.channels import ORGANIC
from tillbook.operators.joins import join_dimensions
from tillbook.operators.profit import unit_cost_dimension

# Organic traffic share, in percent, below which conversion has been observed to drop.
MIN_ORGANIC_SHARE = 30


def detect_discounts_below_cost(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return a batch's discounted lines priced below cost, with the pre-discount ``unit_loss``."""
    unit_loss = as_double(col("unit_cost") - col("unit_price")).alias("unit_loss")
    return (
        join_dimensions(items.filter(is_discounted()), unit_cost_dimension(products))
        .filter(is_below_cost())
        .select(
            "order_id",
            "product_id",
            "promo_id",
            unit_loss,
            as_double("discount_amount"),
        )
    )


def get_product_lock_status(inventory: DataFrame) -> DataFrame:
    """Return each product's latest snapshot, stock count lock flag and number of locked months."""
    locked = coalesce_false(needs_stock_count()).alias("locked")
    latest_snapshot = F.max(
        struct("year", "month", "stock_on_hand", "stockout_days", locked)
    )
    return (
        inventory.groupBy("product_id")
        .agg(
            latest_snapshot.alias("latest"),
            count_if(needs_stock_count()).alias("locked_months"),
        )
        .select("product_id", "latest.*", "locked_months")
    )


def flag_low_organic_share(
    traffic: DataFrame, min_share: float = MIN_ORGANIC_SHARE
) -> DataFrame:
    """Compute organic share per store and calendar month, flagging values below ``min_share``."""
    source = col("traffic_source")
    return (
        traffic.filter(source.isNotNull())
        .groupBy("store_id", *year_and_month("date"))
        .agg(
            total("sessions").alias("sessions"),
            total("sessions", where=source == ORGANIC).alias("organic_sessions"),
        )
        .withColumn("organic_share", percent("organic_sessions", "sessions"))
        .withColumn("below_floor", coalesce_false(col("organic_share") < min_share))
    )
