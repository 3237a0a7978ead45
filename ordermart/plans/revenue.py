"""Revenue and order volume over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import (
    exact_sum,
    coalesce_zero,
    sum_exact_amounts,
    round_to_cents,
)
from ordermart.functions.times import get_date_bounds, utc_date, utc_month
from ordermart.operators.calendar import fill_missing_days
from ordermart.operators.dedupe import get_current_rows
from ordermart.operators.union import union_by_name
from ordermart.plans.currency import RateCalendar
from ordermart.sources.scratch import checkpointed

# A day is anomalous if its deviation from the baseline exceeds both the stddev and order count thresholds.
BASELINE_DAYS = 28
ANOMALY_STDDEVS = 3
ANOMALY_MIN_ORDERS = 5


def revenue_rollup(
    orders: DataFrame, refunds: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate gross and net revenue in NGN by vendor and month, by month, by quarter and overall.

    Unlike the daily summary, this includes refunds whose vendor had no orders in the period.
    """
    common_columns = ("vendor_id", "currency")
    transactions = union_by_name(
        orders.selectExpr(
            *common_columns,
            "true AS is_order",
            "gross_amount AS amount",
            "created_at AS time"
        ),
        get_current_rows(refunds, "refund_id").selectExpr(
            *common_columns, "false AS is_order", "amount", "refunded_at AS time"
        ),
    )
    is_order = F.col("is_order")
    amount = F.col("amount_ngn")
    monthly = (
        RateCalendar.of(rates)
        .convert(transactions.where(F.isnotnull("time")), "amount", "time")
        .groupBy("vendor_id", utc_month("time").alias("month"))
        .agg(
            F.count_if(is_order).alias("orders"),
            F.count_if(~is_order).alias("refunds"),
            exact_sum(coalesce_zero(F.when(is_order, amount))).alias("gross"),
            exact_sum(coalesce_zero(F.when(~is_order, amount))).alias("refunded"),
            F.count_if(amount.isNull()).alias("unconverted"),
        )
        .withColumn("quarter", F.trunc("month", "quarter"))
    )
    grain = (
        F.when(F.grouping("vendor_id") == 0, "vendor_month")
        .when(F.grouping("month") == 0, "month")
        .when(F.grouping("quarter") == 0, "quarter")
        .otherwise("total")
    )
    grouping_sets = [("vendor_id", "month"), ("month",), ("quarter",), ()]
    gross = sum_exact_amounts(F.col("gross"))
    refunded = sum_exact_amounts(F.col("refunded"))
    totals = monthly.groupingSets(grouping_sets, "vendor_id", "month", "quarter").agg(
        grain.alias("grain"),
        F.sum("orders").alias("order_count"),
        F.sum("refunds").alias("refund_count"),
        round_to_cents(gross).alias("gross_ngn"),
        round_to_cents(refunded).alias("refunds_ngn"),
        round_to_cents(gross, minus=refunded).alias("net_ngn"),
        F.sum("unconverted").alias("unconverted_count"),
    )
    period_start = F.coalesce("month", "quarter").alias("period_start")
    return totals.select(
        "grain", period_start, *totals.drop("grain", "month", "quarter").columns
    )


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Count orders per vendor and UTC ``order_date``, omitting days without orders."""
    return (
        orders.dropna(subset=["vendor_id", "created_at"])
        .groupBy("vendor_id", utc_date("created_at").alias("order_date"))
        .agg(F.count("*").alias("order_count"))
    )


def vendor_trend(orders: DataFrame) -> DataFrame:
    """Compare each vendor's daily order count to a trailing four-week baseline and flag anomalies."""
    counts = checkpointed(daily_order_counts(orders))
    _, last_day = get_date_bounds(counts, "order_date")

    vendor_window = Window.partitionBy("vendor_id").orderBy("order_date")
    baseline_window = vendor_window.rowsBetween(-BASELINE_DAYS, -1)
    # Scaling by the baseline length keeps deviation and variance as integers, so comparisons are exact.
    count = F.col("order_count").cast("decimal(14, 0)")
    series = fill_missing_days(
        counts, ["vendor_id"], "order_date", last_day
    ).withColumns(
        {
            "running_count": F.sum("order_count").over(vendor_window),
            "count_7d": F.sum("order_count").over(vendor_window.rowsBetween(-6, 0)),
            "total": F.when(
                F.row_number().over(vendor_window) > BASELINE_DAYS,
                F.sum(count).over(baseline_window),
            ),
            "squares": F.sum(count * count).over(baseline_window),
        }
    )
    total = F.col("total")
    variance = BASELINE_DAYS * F.col("squares") - total * total
    deviation = F.abs(BASELINE_DAYS * count - total)
    is_unusual = (deviation * deviation > ANOMALY_STDDEVS**2 * variance) & (
        deviation > ANOMALY_MIN_ORDERS * BASELINE_DAYS
    )
    return series.withColumns(
        {
            "baseline_mean": total.cast("double") / BASELINE_DAYS,
            "baseline_stddev": F.sqrt(variance) / BASELINE_DAYS,
            "is_unusual": F.coalesce(is_unusual, F.lit(False)),
        }
    ).drop("total", "squares")
