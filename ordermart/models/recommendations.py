"""Recommend products using association rules mined from customers' consecutive purchases."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.times import timestamp_literal
from ordermart.operators.dedupe import top_per_key
from ordermart.operators.joins import measured_lookup
from ordermart.operators.ordered import OrderedGroups
from ordermart.operators.union import union_by_name
from ordermart.sources.scratch import checkpointed

# Minimum confidence of an association rule, which limits each product to at most 50 rules.
MIN_CONFIDENCE = 0.02

# Added to the denominator of every rule's confidence to down-weight rarely purchased products.
CONFIDENCE_SMOOTHING = 20


def recommend(purchases: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each customer's ``top_k`` products not yet purchased, ranked by ``rank_no``.

    The score is the summed confidence of the rules from the customer's products to the candidate,
    plus its share of all purchases. ``purchases`` are order lines with a customer, SKU and timestamp.
    """
    first_purchases = checkpointed(
        purchases.groupBy("customer_id", "sku").agg(
            F.min(F.struct("created_at", "order_id", "line_no")).alias("first_bought")
        )
    )
    buyer_counts = first_purchases.groupBy("sku").agg((-F.count("*")).alias("negated"))
    popularity = checkpointed(
        OrderedGroups.of(buyer_counts, [], ["negated", "sku"])
        .with_row_number("place")
        .rows.select(
            "sku",
            "place",
            (-F.col("negated") / max(first_purchases.count(), 1)).alias("share"),
        )
    )

    rule_candidates = measured_lookup(
        first_purchases, checkpointed(_rules(first_purchases)), "sku"
    ).selectExpr("customer_id", "suggested AS sku", "confidence")
    # A product with no matching rule can only be recommended if it is within this popularity rank.
    max_rank = F.count("*") + top_k
    popular_candidates = (
        first_purchases.groupBy("customer_id")
        .agg(F.sequence(F.lit(1), max_rank).alias("places"))
        .select("customer_id", F.explode("places").alias("place"))
        .transform(measured_lookup, popularity, "place")
        .select("customer_id", "sku")
    )
    candidates = (
        union_by_name(
            rule_candidates,
            popular_candidates,
            first_purchases.selectExpr("customer_id", "sku", "true AS is_owned"),
        )
        .groupBy("customer_id", "sku")
        .agg(
            F.sum("confidence").alias("confidence"), F.count("is_owned").alias("owned")
        )
        .where("owned = 0")
        .transform(measured_lookup, popularity, "sku")
        .withColumn("score", F.expr("round(coalesce(confidence, 0) + share, 12)"))
    )
    ranked = top_per_key(
        candidates, ["customer_id"], [F.desc("score"), "sku"], top_k, "rank_no"
    )
    return ranked.select("customer_id", "rank_no", "sku")


def backtest_recommendations(
    order_lines: DataFrame, cutoff: datetime, top_k: int = 5
) -> DataFrame:
    """Recommend from purchases before ``cutoff``; ``is_hit`` flags products bought from then on."""
    purchases = checkpointed(
        order_lines.select(
            "customer_id", "sku", "created_at", "order_id", "line_no"
        ).dropna()
    )
    is_training = F.col("created_at") < timestamp_literal(cutoff)
    test_df = (
        purchases.where(~is_training)
        .selectExpr("customer_id", "sku", "true AS is_hit")
        .distinct()
    )
    recommendations = recommend(purchases.where(is_training), top_k)
    return recommendations.join(test_df, ["customer_id", "sku"], "left").select(
        *recommendations.columns, F.isnotnull("is_hit").alias("is_hit")
    )


def _rules(first_purchases: DataFrame) -> DataFrame:
    """Mine association rules from each customer's consecutive first purchases.

    This yields one pair per purchase instead of all pairs. A customer's row count is bounded by
    the catalogue size.
    """
    purchase_window = Window.partitionBy("customer_id").orderBy("first_bought")
    pairs = first_purchases.select(
        "sku", F.lag("sku").over(purchase_window).alias("before")
    ).dropna()
    pair_counts = (
        pairs.selectExpr("stack(2, sku, before, before, sku) AS (sku, suggested)")
        .groupBy("sku", "suggested")
        .count()
    )
    smoothed_total = (
        F.sum("count").over(Window.partitionBy("sku")) + CONFIDENCE_SMOOTHING
    )
    return pair_counts.select(
        "sku", "suggested", (F.col("count") / smoothed_total).alias("confidence")
    ).where(F.col("confidence") >= MIN_CONFIDENCE)
