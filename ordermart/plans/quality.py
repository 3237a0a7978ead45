"""Consistency checks on the loaded fact tables. All stored rows are counted, including duplicates.

Joins between fact tables are hinted to use sort-merge. Spark estimates a narrow projection as a
fraction of the compressed file size, and would otherwise broadcast every order id in a fact table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import micros_between, to_micros, whole_seconds_between
from ordermart.operators.joins import skew_join
from ordermart.operators.ordered import OrderedGroups

SUCCESS_RANK_ORDER = ("success_rate_pct", "vendor_id")


def events_by_type(events: DataFrame) -> DataFrame:
    return events.groupBy("event_type").agg(F.count("*").alias("event_count"))


def paid_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders marked paid that have no matching payment; a failed payment also counts as a match."""
    payment_order_ids = payments.select("order_id").distinct().hint("merge")
    return orders.where(F.col("status") == "paid").join(
        payment_order_ids, "order_id", "left_anti"
    )


def with_refund_flags(
    refunds: DataFrame, orders: DataFrame, grace_period: timedelta = timedelta(0)
) -> DataFrame:
    """Flag refunds that are orphaned or late (more than ``grace_period`` after the order's last update)."""
    order_updates = orders.selectExpr(
        "order_id", "updated_at AS order_updated_at", "true AS has_order"
    )
    is_late = micros_between("order_updated_at", "refunded_at") > to_micros(
        grace_period
    )
    refund_columns = ("refund_id", "order_id", "vendor_id", "refunded_at")
    return skew_join(
        refunds.select(*refund_columns), order_updates.hint("merge"), "order_id"
    ).select(
        *refund_columns,
        "order_updated_at",
        F.isnull("has_order").alias("is_orphan"),
        F.coalesce(is_late, F.lit(False)).alias("is_late"),
        F.when(is_late, whole_seconds_between("order_updated_at", "refunded_at")).alias(
            "late_seconds"
        ),
    )


def success_rates(payments: DataFrame) -> DataFrame:
    """Compute each vendor's success rate as a percentage of all its payments, including pending and unknown."""
    counts = payments.groupBy("vendor_id").agg(
        F.count("*").alias("payment_count"),
        F.count_if(F.col("status") == "success").alias("success_count"),
    )
    # Use integer arithmetic for exact half-up rounding; a double may fall just below the midpoint.
    basis_points = "(20000 * success_count + payment_count) div (2 * payment_count)"
    return counts.withColumn("success_rate_pct", F.expr(basis_points) / 100)


def rank_by_success_rate(payments: DataFrame) -> DataFrame:
    """Return ``success_rates`` with a ``rank_no``, where 1 is the vendor with the lowest rate."""
    ranked = OrderedGroups.of(
        success_rates(payments), [], SUCCESS_RANK_ORDER
    ).with_row_number("rank_no")
    return ranked.rows.withColumn("rank_no", F.col("rank_no").cast("int"))
