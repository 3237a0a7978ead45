"""Compare market basket analyses with pure Python references on data dominated by large baskets."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from ordermart.operators.joins import measured_lookup
from ordermart.plans.baskets import SMALL_BASKET, copurchase_rank, frequent_sets
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def baskets() -> list[list[str]]:
    rng = random.Random(2)
    skus = [f"p{i}" for i in range(150)]
    small_baskets = [
        rng.sample(skus[:25], rng.randint(1, SMALL_BASKET)) for _ in range(40)
    ]
    large_baskets = [rng.sample(skus, 45) for _ in range(5)]
    return [*small_baskets, *large_baskets, large_baskets[0], ["alone"]]


@pytest.fixture
def lines(spark, baskets):
    rows = [
        (str(order_id), sku)
        for order_id, basket in enumerate(baskets)
        for sku in [*basket, basket[0], None]
    ]
    return spark.createDataFrame(rows, "order_id string, sku string")


def test_frequent_sets_match_brute_force(baskets, lines):
    counts = Counter()
    for basket in map(sorted, baskets):
        counts.update((*pair, None) for pair in combinations(basket, 2))
        counts.update(combinations(basket, 3))
    expected = [(*skus, count) for skus, count in counts.items() if count >= 3]
    assert_same_rows(frequent_sets(lines).drop("support", "lift"), expected)


def test_copurchase_rank_matches_reference_pagerank(baskets, lines):
    graph = defaultdict(Counter)
    for basket in baskets:
        for sku, neighbour in permutations(basket, 2):
            graph[sku][neighbour] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(6):
        contributions = {
            sku: score / graph[sku].total() for sku, score in scores.items()
        }
        scores = {
            sku: 0.15 / len(graph)
            + 0.85 * sum(contributions[src] * weight for src, weight in edges.items())
            for sku, edges in graph.items()
        }
    expected = [
        (sku, len(edges), edges.total(), scores[sku]) for sku, edges in graph.items()
    ]
    assert_same_rows(copurchase_rank(lines, iterations=6), expected)


def test_hot_sku_does_not_skew_partitions(spark, monkeypatch, configure):
    configure("spark.sql.shuffle.partitions", "24")
    partition_fractions = []

    def lookup_spy(*args):
        joined_df = measured_lookup(*args)
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        partition_fractions.extend(size / sum(sizes) for size in sizes)
        return joined_df

    monkeypatch.setattr("ordermart.plans.baskets.measured_lookup", lookup_spy)
    skus_expr = "array(concat('p', id % 200), concat('q', id % 199), if(id % 3 = 0, 'best-seller', NULL))"
    itemsets_df = frequent_sets(
        spark.range(3000).selectExpr("id AS order_id", f"explode({skus_expr}) AS sku")
    )
    assert itemsets_df.count() == 399
    assert max(partition_fractions) < 0.12
