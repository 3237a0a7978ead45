"""The daily summary: orders, revenue, refunds and payment outcomes per date and vendor."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import exact_sum, coalesce_zero, round_to_cents
from ordermart.functions.times import Day, is_on_dates, utc_date
from ordermart.operators.union import union_by_name


def daily_summary(
    orders: DataFrame,
    payments: DataFrame,
    refunds: DataFrame,
    dates: Collection[Day] | None = None,
) -> DataFrame:
    """Return one row per UTC date and vendor with orders, optionally filtered to ``dates``.

    Refunds and payments are attributed to their own date and vendor, not their order's, and are
    excluded if the vendor is null. Amounts are summed without currency conversion.
    """
    has_vendor = F.isnotnull("vendor_id")
    activity = _daily_activity(
        orders, payments.where(has_vendor), refunds.where(has_vendor), dates
    )
    return activity.where("total_orders > 0").drop("refund_count")


def activity_outside_summary(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Aggregate the refunds and payment outcomes excluded from the summary, per date and vendor.

    These have a null vendor or a vendor with no orders that day. Together with the summary, they
    reconcile to the fact table totals.
    """
    return (
        _daily_activity(orders.where(F.isnotnull("vendor_id")), payments, refunds, None)
        .where(
            "total_orders = 0 AND refund_count + successful_payments + failed_payments > 0"
        )
        .drop("total_orders", "gross_revenue", "net_revenue")
    )


def _daily_activity(
    orders: DataFrame,
    payments: DataFrame,
    refunds: DataFrame,
    dates: Collection[Day] | None,
) -> DataFrame:
    """Union and aggregate the three fact tables, which needs only one small shuffle and no join."""

    def select_activity(fact: DataFrame, time_column: str, *exprs: str) -> DataFrame:
        filtered = fact.where(
            F.isnotnull(time_column)
            if dates is None
            else is_on_dates(time_column, dates)
        )
        return filtered.select(
            utc_date(time_column).alias("report_date"), "vendor_id", *map(F.expr, exprs)
        )

    activity = union_by_name(
        select_activity(orders, "created_at", "true AS is_order", "gross_amount"),
        select_activity(
            refunds, "refunded_at", "true AS is_refund", "amount AS refunded"
        ),
        select_activity(payments, "attempted_at", "status AS outcome"),
    )
    gross = exact_sum("gross_amount")
    refunded = exact_sum("refunded")
    return activity.groupBy("report_date", "vendor_id").agg(
        F.count("is_order").alias("total_orders"),
        round_to_cents(gross).alias("gross_revenue"),
        F.count("is_refund").alias("refund_count"),
        coalesce_zero(round_to_cents(refunded)).alias("total_refunds"),
        round_to_cents(gross, minus=refunded).alias("net_revenue"),
        F.count_if(F.col("outcome") == "success").alias("successful_payments"),
        F.count_if(F.col("outcome") == "failed").alias("failed_payments"),
    )
