"""Forecast each vendor's daily orders as a weekly level times a weekday share."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import coalesce_zero
from ordermart.plans.revenue import daily_order_counts
from ordermart.sources.scratch import checkpointed

# Exponential decay factor applied per week of history.
WEEKLY_DECAY = 0.8

# At this weighted order count, a vendor's weekday seasonality has the same weight as the global one.
OWN_PATTERN_ORDERS = 500

BASELINE_WEEKS = 4


def forecast_orders(
    orders: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start`` for every vendor with earlier orders.

    For evaluation, the result also includes the actual count and a baseline: the mean of the same
    weekday over the four weeks before ``start``.
    """
    counts = checkpointed(
        daily_order_counts(orders)
        .withColumn("offset", F.datediff("order_date", F.lit(start)))
        .withColumn("weekday", F.pmod("offset", F.lit(7)))
    )
    history = counts.where("offset < 0").withColumn(
        "weeks_back", F.expr("(-offset - 1) div 7")
    )
    weighted_count = F.sum(F.col("order_count") * F.pow(WEEKLY_DECAY, "weeks_back"))
    recent_count = F.sum(
        F.when(F.col("weeks_back") < BASELINE_WEEKS, F.col("order_count"))
    )
    by_weekday = history.groupBy("vendor_id", "weekday").agg(
        weighted_count.alias("weighted"), recent_count.alias("recent")
    )
    # The weekly weights since a vendor's first order form a geometric series.
    effective_weeks = (1 - F.pow(WEEKLY_DECAY, F.max("weeks_back") + 1)) / (
        1 - WEEKLY_DECAY
    )
    vendors = history.groupBy("vendor_id").agg(
        weighted_count.alias("total"), effective_weeks.alias("weeks")
    )

    global_counts = dict(history.groupBy("weekday").agg(weighted_count).collect())
    global_shares = [
        (global_counts.get(weekday, 0) + 1) / (sum(global_counts.values()) + 7)
        for weekday in range(7)
    ]
    share = (
        coalesce_zero("weighted")
        + OWN_PATTERN_ORDERS * F.lit(global_shares)[F.col("weekday")]
    ) / (F.col("total") + OWN_PATTERN_ORDERS)
    return (
        vendors.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .withColumn("weekday", F.pmod("offset", F.lit(7)))
        .join(by_weekday, ["vendor_id", "weekday"], "left")
        .join(
            counts.select("vendor_id", "offset", "order_count"),
            ["vendor_id", "offset"],
            "left",
        )
        .select(
            "vendor_id",
            F.date_add(F.lit(start), "offset").alias("forecast_date"),
            coalesce_zero("order_count").alias("actual_orders"),
            (coalesce_zero("recent") / BASELINE_WEEKS).alias("baseline_orders"),
            (share * F.col("total") / F.col("weeks")).alias("forecast_orders"),
        )
    )
