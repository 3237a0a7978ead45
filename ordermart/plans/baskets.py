"""Market basket analysis: co-purchase PageRank and frequent itemsets."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.joins import (
    fits_broadcast,
    skew_join,
    measured_lookup,
    shuffle_partitions,
)
from ordermart.operators.ordered import OrderedGroups
from ordermart.operators.union import union_by_name
from ordermart.sources.scratch import cached, checkpointed, materialize_to_parquet

DAMPING = 0.85
RANK_ITERATIONS = 20

MIN_SUPPORT = Fraction(1, 1000)
MIN_BASKETS = 3

# Baskets up to this size generate candidate pairs from all their frequent products; larger ones are pruned first.
SMALL_BASKET = 8

_ITERATIONS_PER_PLAN = 5
_MIN_MEMBERS_PER_TASK = 20_000
_BITS_PER_WORD = 64


def distinct_baskets(order_lines: DataFrame) -> DataFrame:
    """Return each distinct, sorted set of ``skus`` and the number of ``orders`` with exactly that set.

    An order's lines come from a single event, so basket size is bounded by the size of one payload.
    """
    return (
        order_lines.where(F.isnotnull("sku"))
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("sku")).alias("skus"))
        .groupBy("skus")
        .agg(F.count("*").alias("orders"))
    )


def copurchase_rank(
    order_lines: DataFrame, iterations: int = RANK_ITERATIONS
) -> DataFrame:
    """Compute product PageRank, weighting each edge by the number of orders containing both products.

    Edges are never materialized. A product's inflow from a basket is the basket's total outflow
    minus its own, so each iteration is linear in the number of basket items.
    """
    baskets = checkpointed(
        distinct_baskets(order_lines)
        .where(F.size("skus") > 1)
        .withColumn("basket", F.monotonically_increasing_id())
    )
    basket_items = baskets.select(
        "basket", "orders", F.size("skus").alias("size"), F.explode("skus").alias("sku")
    )
    weights = basket_items.groupBy("sku").agg(
        F.sum(F.col("orders") * (F.col("size") - 1)).alias("total_weight"),
        F.count("*").alias("baskets"),
    )
    products = checkpointed(
        OrderedGroups.of(weights, [], ["sku"]).with_row_number("product").rows
    )
    product_count, item_count = (
        n or 1 for n in products.agg(F.count("*"), F.sum("baskets")).first()
    )
    # No per-product table below is larger than this one. If it can't be broadcast, hot keys are salted.
    can_broadcast = fits_broadcast(products)

    def join_on_product(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        return (
            df.join(F.broadcast(lookup_df), key)
            if can_broadcast
            else skew_join(df, lookup_df, key, "inner")
        )

    indexed_items = join_on_product(basket_items, products, "sku").drop(
        "sku", "size", "baskets"
    )
    # AQE doesn't coalesce cached partitions, and each partition adds overhead to every iteration.
    num_partitions = min(
        shuffle_partitions(order_lines.sparkSession),
        math.ceil(item_count / _MIN_MEMBERS_PER_TASK),
    )
    with cached(
        indexed_items.repartition(num_partitions, "basket").sortWithinPartitions(
            "basket"
        )
    ) as incidence:
        scores = products.select("product", F.lit(1 / product_count).alias("score"))
        outflow = F.col("score") / F.col("total_weight")
        inflow = F.col("orders") * (
            F.sum(outflow).over(Window.partitionBy("basket")) - outflow
        )
        new_score = ((1 - DAMPING) / product_count + DAMPING * F.sum("inflow")).alias(
            "score"
        )
        for iteration in range(1, iterations + 1):
            scores = (
                join_on_product(incidence, scores, "product")
                .select("product", inflow.alias("inflow"))
                .groupBy("product")
                .agg(new_score)
            )
            if iteration % _ITERATIONS_PER_PLAN == 0:
                scores = materialize_to_parquet(scores)
        ranked_products = products.join(_neighbour_counts(incidence), "product").join(
            scores, "product"
        )
        return checkpointed(
            ranked_products.select("sku", "neighbour_count", "total_weight", "score")
        )


def _neighbour_counts(incidence: DataFrame) -> DataFrame:
    """Count each product's distinct neighbours by OR-ing the bitmaps of its baskets."""
    word_index = F.expr(f"product div {_BITS_PER_WORD}").alias("word")
    bit_mask = F.expr(f"shiftleft(1L, CAST(pmod(product, {_BITS_PER_WORD}) AS int))")
    bitmaps = incidence.groupBy("basket", word_index).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    return (
        incidence.select("basket", "product")
        .join(bitmaps, "basket")
        .groupBy("product", "word")
        .agg(F.bit_count(F.bit_or("bits")).alias("members"))
        .groupBy("product")
        .agg((F.sum("members") - 1).alias("neighbour_count"))
    )


def frequent_sets(
    order_lines: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Find frequent itemsets of two and three products, with their support and lift.

    Itemsets grow one product at a time, as in Apriori. Baskets are matched only against candidate
    pairs and against triples whose pairs are all frequent, so the counts are exact without
    enumerating every combination in a large basket.
    """
    baskets = checkpointed(
        distinct_baskets(order_lines).withColumn(
            "basket", F.monotonically_increasing_id()
        )
    )
    basket_count = baskets.agg(F.sum("orders")).first()[0] or 1
    min_count = max(min_baskets, math.ceil(min_support * basket_count))

    def find_frequent(
        df: DataFrame, sku_cols: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        counts = df.groupBy(*sku_cols).agg(
            F.sum("orders").alias("basket_count"), *extra_aggs
        )
        return counts.where(F.col("basket_count") >= min_count)

    sku_cols = ("sku_1", "sku_2", "sku_3")
    basket_items = baskets.selectExpr(
        "basket",
        "orders",
        f"size(skus) > {SMALL_BASKET} AS is_large",
        "explode(skus) sku_1",
    )
    frequent_items = materialize_to_parquet(
        find_frequent(
            basket_items,
            sku_cols[:1],
            F.expr("sum(if(is_large, orders, 0)) AS in_large"),
        )
    )
    # Prune baskets to their frequent products; ``seeds`` are those used to generate candidate pairs.
    is_seed = ~F.col("is_large") | (F.col("in_large") >= min_count)
    pruned_baskets = materialize_to_parquet(
        measured_lookup(basket_items, frequent_items, "sku_1")
        .groupBy("basket", "orders", "is_large")
        .agg(
            F.collect_list("sku_1").alias("rest"),
            F.collect_list(F.when(is_seed, F.col("sku_1"))).alias("seeds"),
        )
        .where(F.size("rest") > 1)
    )
    prefixes = pruned_baskets.select("orders", "rest", F.explode("rest").alias("sku_1"))
    pairs = materialize_to_parquet(
        find_frequent(
            _extend_itemsets(
                prefixes,
                _candidate_pairs(pruned_baskets, frequent_items, min_count),
                "sku_1",
                "sku_2",
            ),
            sku_cols[:2],
        )
    )
    triples = _extend_itemsets(
        _extend_itemsets(prefixes, pairs, "sku_1", "sku_2"), pairs, "sku_2", "sku_3"
    )

    itemsets = union_by_name(pairs, find_frequent(triples, sku_cols))
    support = lift = F.col("basket_count") / basket_count
    for sku_col in sku_cols:
        item_support = frequent_items.select(
            F.col("sku_1").alias(sku_col), support.alias(f"{sku_col}_share")
        )
        itemsets = itemsets.join(item_support, sku_col, "left")
        lift = lift / F.coalesce(f"{sku_col}_share", F.lit(1.0))
    return itemsets.select(
        *sku_cols, "basket_count", support.alias("support"), lift.alias("lift")
    )


def _candidate_pairs(
    baskets: DataFrame, frequent_items: DataFrame, min_count: int
) -> DataFrame:
    """Generate pairs of frequent products (``sku_1 < sku_2``) that could occur in ``min_count`` baskets.

    A pair's count in large baskets is bounded by that of its first product. So a frequent pair either
    occurs often enough in small baskets, or both its products are frequent in large baskets alone.
    """
    seeds = baskets.selectExpr(
        "if(is_large, 0, orders) AS in_small", "sort_array(seeds) AS skus"
    )
    return (
        seeds.selectExpr("in_small", "skus", "posexplode(skus) AS (position, sku_1)")
        .selectExpr(
            "in_small",
            "sku_1",
            "explode(slice(skus, position + 2, size(skus))) AS sku_2",
        )
        .groupBy("sku_1", "sku_2")
        .agg(F.sum("in_small").alias("in_small"))
        .join(frequent_items, "sku_1")
        .where(F.col("in_small") + F.col("in_large") >= min_count)
        .select("sku_1", "sku_2")
    )


def _extend_itemsets(
    itemsets: DataFrame, pairs: DataFrame, last_col: str, new_col: str
) -> DataFrame:
    """Extend each itemset with every product in ``rest`` that follows ``last_col`` in ``pairs``.

    The added product goes in ``new_col``. The ``partners`` arrays contain only frequent products,
    whose number is bounded by the mean basket size divided by the minimum support.
    """
    partners = pairs.groupBy(F.col("sku_1").alias(last_col)).agg(
        F.collect_list("sku_2").alias("partners")
    )
    return (
        measured_lookup(itemsets, materialize_to_parquet(partners), last_col)
        .withColumn("rest", F.array_intersect("partners", "rest"))
        .drop("partners")
        .withColumn(new_col, F.explode("rest"))
    )
