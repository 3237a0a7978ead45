"""Customer analytics: cohort retention, RFM scoring and cross-vendor identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.entities import ORDER
from ordermart.functions.money import exact_sum, coalesce_zero, round_to_cents
from ordermart.functions.times import utc_date, utc_month
from ordermart.operators.components import connected_components
from ordermart.operators.joins import skew_join
from ordermart.operators.ordered import OrderedGroups
from ordermart.plans.currency import RateCalendar
from ordermart.plans.dimensions import clean_email
from ordermart.plans.events import read_events
from ordermart.sources.scratch import checkpointed

SCORE_LEVELS = 5


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first order."""
    monthly_activity = (
        orders.dropna(subset=["customer_id", "created_at"])
        .groupBy("customer_id", utc_month("created_at").alias("month"))
        .count()
    )
    # In both windows, each partition has at most one row per calendar month.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        monthly_activity.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), F.sum("count").alias("order_count")
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def customer_value(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each customer's recency, order count and spend in naira.

    Recency is the number of days from the customer's last order to the latest order overall.
    """
    valid_orders = orders.dropna(subset=["customer_id", "created_at"])
    totals = checkpointed(
        RateCalendar.of(rates)
        .convert(valid_orders, "gross_amount", "created_at")
        .groupBy("customer_id")
        .agg(
            F.unix_date(utc_date(F.max("created_at"))).alias("last_day"),
            F.count("*").alias("order_count"),
            coalesce_zero(round_to_cents(exact_sum("amount_ngn"))).alias("spend_ngn"),
        )
    )
    (latest_order_day,) = totals.agg(F.max("last_day")).first()
    recency_days = (F.lit(latest_order_day) - F.col("last_day")).alias("recency_days")
    return totals.select("customer_id", recency_days, "order_count", "spend_ngn")


def rfm_scores(customer_metrics: DataFrame) -> DataFrame:
    """Score each ``customer_value`` metric from 1 to 5 by the fraction of customers who rank lower.

    Ranking yields the minimum value for each score. These thresholds (at most fifteen) are then
    applied to every customer, which avoids joining the ranks back.
    """
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend_ngn"),
    }
    histogram = (
        customer_metrics.select(
            *(metric.cast("double").alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    thresholds = (
        OrderedGroups.of(histogram, ["measure"], ["merit"])
        .with_totals("worse", "customers", F.col("count"))
        .rows.groupBy(
            "measure",
            F.expr(f"1 + {SCORE_LEVELS} * worse div customers").alias("score"),
        )
        .agg(F.min("merit").alias("least"))
        .collect()
    )
    scores = {name: F.lit(1) for name in metrics}
    for score_col, score, threshold in sorted(thresholds):
        scores[score_col] = F.when(metrics[score_col] >= threshold, score).otherwise(
            scores[score_col]
        )
    return customer_metrics.withColumns(scores)


def resolve_identities(events: DataFrame) -> DataFrame:
    """Group customer IDs and emails linked by order events into identities, using connected components."""
    identifiers = read_events(events, ORDER, "customer_id", clean_email()).selectExpr(
        "concat('c:', customer_id) AS customer", "concat('e:', email) AS address"
    )
    edges = identifiers.dropna("all").select(
        F.coalesce("customer", "address"), F.coalesce("address", "customer")
    )
    node_components = connected_components(edges)
    identities = node_components.groupBy("component").agg(
        F.min("node").alias("identity_id"), F.count("*").alias("identity_size")
    )
    return skew_join(node_components, identities, "component").select(
        F.col("node").alias("identifier"), "identity_id", "identity_size"
    )
