"""Test the skew-safe operators against plain Python, using data where one key holds half the rows."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ordermart.operators.asof import Timeline, asof_join
from ordermart.operators.bloom import build_bloom_filter, with_membership
from ordermart.operators.components import connected_components
from ordermart.operators.flatten import flatten_json
from ordermart.operators.joins import skew_join
from ordermart.operators.ordered import OrderedGroups, exact_quantile, ranked_histogram
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_skewed_keys(count: int, seed: int) -> list[str | None]:
    keys = [*["hot"] * 12, None, *"abcdefuvwxy"]
    return random.Random(seed).choices(keys, k=count)


def largest_partition_share(df) -> float:
    sizes = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    ).values()
    return max(sizes) / sum(sizes)


def test_previous_next_and_totals_propagate_across_partitions(spark):
    # Non-null values are sparse, so they must propagate through partitions that contain only nulls.
    rows = [
        (key, position, position if position % 170 == 3 else None)
        for position, key in enumerate(generate_skewed_keys(800, seed=1))
    ]
    result = (
        OrderedGroups.of(
            spark.createDataFrame(rows, "key string, at int, value int"),
            ["key"],
            ["at"],
        )
        .with_previous("previous", F.col("value"))
        .with_next("next", F.col("value"))
        .with_totals("before", "overall", F.col("at"))
        .with_row_number("number")
        .rows
    )
    expected = []
    for key, position, value in rows:
        earlier = [row for row in rows[:position] if row[0] == key]
        later = [row for row in rows[position + 1 :] if row[0] == key]
        previous = next(
            (row[2] for row in reversed(earlier) if row[2] is not None), None
        )
        following = next((row[2] for row in later if row[2] is not None), None)
        sum_before, sum_after = (
            sum(row[1] for row in part) for part in (earlier, later)
        )
        expected.append(
            (
                key,
                position,
                value,
                previous,
                following,
                sum_before,
                sum_before + position + sum_after,
                len(earlier) + 1,
            )
        )
    assert_same_rows(result, expected)


def test_single_ordered_group_is_distributed_across_partitions(spark):
    df = spark.range(4000).withColumn("key", F.lit("only"))
    result = (
        OrderedGroups.of(df, ["key"], ["id"])
        .with_previous("previous", F.col("id"))
        .rows
    )
    assert largest_partition_share(result.where("previous = id - 1")) < 0.5


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_asof_join_matches_nearest_row(spark, forward, inclusive):
    def make_timeline(seed):
        times = random.Random(seed).choices([None, 1, 2, 2, 2, 3, 9], k=150)
        rows = [
            (*pair, f"id{n}")
            for n, pair in enumerate(zip(generate_skewed_keys(150, seed + 1), times))
        ]
        return rows, Timeline(
            spark.createDataFrame(rows, "key string, time int, id string"), "time", "id"
        )

    def find_nearest_id(key, time):
        if key is None or time is None:
            return None
        same_key = [
            (row[1], row[2])
            for row in right_rows
            if row[0] == key and row[1] is not None
        ]
        candidates = [
            p
            for p in same_key
            if (p[0] > time if forward else p[0] < time) or (inclusive and p[0] == time)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    (left_rows, left_timeline), (right_rows, right_timeline) = make_timeline(
        10
    ), make_timeline(20)
    joined_df = asof_join(
        left_timeline, right_timeline, "key", forward=forward, inclusive=inclusive
    )
    assert_same_rows(
        joined_df.selectExpr("id", "match.id AS matched"),
        [(id_, find_nearest_id(*pair)) for *pair, id_ in left_rows],
    )


def test_quantiles_are_exact(spark):
    values = random.Random(3).choices([None, *range(-20, 200)], k=900)
    rows = list(zip(generate_skewed_keys(900, seed=4), values))
    quantiles = [Fraction(1, 2), Fraction(95, 100), Fraction(1)]
    histogram_df = ranked_histogram(
        spark.createDataFrame(rows, "key string, value int"), ["key"], "value"
    )
    groups = defaultdict(list)
    for key, value in rows:
        groups[key] += [] if value is None else [value]
    assert_same_rows(
        histogram_df.groupBy("key").agg(
            *(exact_quantile("value", q) for q in quantiles)
        ),
        [
            (
                key,
                *(
                    sorted(group_values)[math.ceil(q * len(group_values)) - 1]
                    for q in quantiles
                ),
            )
            for key, group_values in groups.items()
        ],
    )


@pytest.mark.parametrize("hot_key", ["'7'", "NULL"])
def test_skew_join_distributes_hot_key_and_matches_left_join(spark, hot_key):
    df = spark.range(6000, numPartitions=16).selectExpr(
        f"if(id % 3 > 0, {hot_key}, string(id)) AS key"
    )
    lookup_df = spark.range(0, 3000, 7).selectExpr("string(id) AS key", "id AS value")
    joined_df = skew_join(df, lookup_df, "key")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert largest_partition_share(joined_df) < 0.4


@pytest.mark.parametrize("edges_per_task", [60, 100_000])
def test_connected_components_handles_long_chains_and_hubs(spark, edges_per_task):
    chain = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(120)]
    hub = [("hub", f"hub{n}") for n in range(100)]
    edges = [*chain, *hub, *hub, ("pair1", "pair2"), ("alone", "alone")]
    components = connected_components(spark.createDataFrame(edges), edges_per_task)
    members = defaultdict(list)
    for node, component in components.collect():
        members[component].append(node.rstrip("0123456789"))
    assert sorted(members.values()) == [
        ["alone"],
        ["chain"] * 121,
        ["hub"] * 101,
        ["pair"] * 2,
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr(
        "string(id) AS key", "id < 20000 AS is_stored"
    )
    bloom_filter = build_bloom_filter(keys.where("is_stored"), "key")
    members = with_membership(keys, "key", bloom_filter, "is_member").where("is_member")
    positive_counts = dict(members.groupBy("is_stored").count().collect())
    assert positive_counts[True] == 20_000
    assert positive_counts.get(False, 0) < 20
    assert 8 * len(bloom_filter.columns) * bloom_filter.count() <= 4 * 20_000


def test_flatten_json_finds_leaves_at_any_depth(spark):
    depth = 11
    text = '{"n": 1, "k":' * depth + '[{"not": "entered"}]' + "}" * depth
    result = flatten_json(
        spark.createDataFrame([(text,), ("[1]",), ('{"k": {}}',)], "text string"),
        "text",
    )
    numeric_leaves = [
        ("k." * level + "n", "number", None, 1.0, None) for level in range(depth)
    ]
    assert_same_rows(
        result, [*numeric_leaves, (".".join("k" * depth), "array", None, None, 1)]
    )
