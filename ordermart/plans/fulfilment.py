"""Fulfilment analytics: order milestones, shipment tracking and carrier performance."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.times import (
    MICROS_PER_HOUR,
    get_date_bounds,
    hours_between,
    micros_between,
    utc_date,
    utc_month,
)
from ordermart.operators.calendar import fill_missing_days
from ordermart.operators.dedupe import get_current_rows
from ordermart.operators.ordered import OrderedGroups, exact_quantile, ranked_histogram
from ordermart.operators.union import union_by_name
from ordermart.plans.normalize import shipment_observations
from ordermart.sources.scratch import checkpointed

OVERDUE_AFTER_DAYS = 7


def order_lifecycles(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return each order's first payment, dispatch, delivery and refund times, and its furthest stage."""
    stages = ("paid", "dispatched", "delivered", "refunded")
    milestone_columns = [f"{stage}_at" for stage in stages]
    milestones = union_by_name(
        payments.where("status = 'success'").selectExpr(
            "order_id", "attempted_at AS paid_at"
        ),
        shipments.select("order_id", "dispatched_at", "delivered_at"),
        refunds.select("order_id", "refunded_at"),
    )
    first_milestones = milestones.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in milestone_columns)
    )
    reached_stages = [
        F.when(F.isnotnull(f"{stage}_at"), stage) for stage in reversed(stages)
    ]
    return orders.join(first_milestones, "order_id", "left").select(
        "order_id",
        "vendor_id",
        "created_at",
        *milestone_columns,
        F.coalesce(*reached_stages, F.lit("created")).alias("stage"),
        hours_between("created_at", "delivered_at").alias("hours_to_delivery"),
    )


def track_shipments(events: DataFrame) -> DataFrame:
    """Return each shipment's latest status and milestone times, regardless of event arrival order."""

    def first_status_time(status: str) -> Column:
        return F.min(F.when(F.col("status") == status, F.col("status_at")))

    return (
        shipment_observations(events)
        .groupBy("shipment_id")
        .agg(
            F.max_by("status", F.struct("status_at", "status")).alias("status"),
            F.max("status_at").alias("status_at"),
            F.coalesce(
                first_status_time("picked_up"), first_status_time("created")
            ).alias("dispatched_at"),
            first_status_time("delivered").alias("delivered_at"),
        )
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Compute the count and duration of transitions between consecutive shipment statuses."""
    observations = shipment_observations(events).distinct()
    transitions = (
        OrderedGroups.of(observations, ["shipment_id"], ["status_at", "status"])
        .with_previous("previous", F.struct("status", "status_at"))
        .rows.where(F.isnotnull("previous"))
    )
    hours = hours_between("previous.status_at", "status_at")
    return transitions.groupBy(
        F.col("previous.status").alias("from_status"),
        F.col("status").alias("to_status"),
    ).agg(
        F.count("*").alias("move_count"),
        F.count_distinct("shipment_id").alias("shipment_count"),
        F.avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )


def carrier_transit_times(shipments: DataFrame) -> DataFrame:
    """Compute delivery counts and mean, median and p90 transit times per carrier and dispatch month."""
    transit_micros = micros_between("dispatched_at", "delivered_at")
    transit_times = (
        get_current_rows(shipments, "shipment_id")
        .where(F.isnotnull("dispatched_at"))
        .select(
            "carrier",
            utc_month("dispatched_at").alias("dispatch_month"),
            F.when(transit_micros >= 0, transit_micros / MICROS_PER_HOUR).alias(
                "hours"
            ),
            (transit_micros < 0).alias("is_inverted"),
        )
    )
    group_keys = ["carrier", "dispatch_month"]
    delivered_count = F.sum(
        F.when(F.isnotnull("hours"), F.col("row_count")).otherwise(0)
    )
    return (
        ranked_histogram(
            transit_times,
            group_keys,
            "hours",
            F.count_if("is_inverted").alias("inverted"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("row_count").alias("shipment_count"),
            delivered_count.alias("delivered_count"),
            F.sum("inverted").alias("inverted_count"),
            F.try_divide(
                F.sum(F.col("hours") * F.col("row_count")), delivered_count
            ).alias("mean_hours"),
            exact_quantile("hours", Fraction(50, 100)).alias("median_hours"),
            exact_quantile("hours", Fraction(90, 100)).alias("p90_hours"),
        )
    )


def carrier_backlog(
    shipments: DataFrame, overdue_after_days: int = OVERDUE_AFTER_DAYS
) -> DataFrame:
    """Count each carrier's open and overdue shipments at the end of every day.

    A shipment increments a count on one day and decrements it on another. Running sums of these
    deltas give the backlog without exploding to one row per shipment per day.
    """
    shipment_counts = checkpointed(
        get_current_rows(shipments, "shipment_id")
        .where("""dispatched_at IS NOT NULL AND NOT status <=> 'failed'
               AND (delivered_at IS NULL OR delivered_at >= dispatched_at)""")
        .groupBy(
            "carrier",
            utc_date("dispatched_at").alias("left"),
            utc_date("delivered_at").alias("came"),
        )
        .count()
    )
    first_day, last_day = get_date_bounds(shipment_counts, "left")

    due_date = F.date_add("left", overdue_after_days)
    metrics = ("dispatched_count", "delivered_count", "overdue_change")

    def build_delta(day: Column, metric: str | None = None, sign: int = 0) -> Column:
        metric_deltas = (
            (F.col("count") * (sign if name == metric else 0)).alias(name)
            for name in metrics
        )
        return F.struct(day.alias("backlog_date"), *metric_deltas)

    deltas = F.array(
        build_delta(first_day),
        build_delta(F.col("left"), "dispatched_count", 1),
        build_delta(F.col("came"), "delivered_count", 1),
        build_delta(due_date, "overdue_change", 1),
        build_delta(
            F.when(F.isnotnull("came"), F.greatest("came", due_date)),
            "overdue_change",
            -1,
        ),
    )
    daily_deltas = (
        shipment_counts.select("carrier", F.inline(deltas))
        .groupBy("carrier", "backlog_date")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    running_window = Window.partitionBy("carrier").orderBy("backlog_date")
    return fill_missing_days(
        daily_deltas, ["carrier"], "backlog_date", last_day
    ).select(
        "carrier",
        "backlog_date",
        "dispatched_count",
        "delivered_count",
        F.sum(F.col("dispatched_count") - F.col("delivered_count"))
        .over(running_window)
        .alias("open_count"),
        F.sum("overdue_change").over(running_window).alias("overdue_count"),
    )
