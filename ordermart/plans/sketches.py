"""Approximate aggregations using mergeable sketches, for metrics too expensive to compute exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ordermart.entities import ENTITIES, ORDER, Entity
from ordermart.functions.times import utc_month
from ordermart.plans.events import read_per_entity
from ordermart.schemas import DATE, LONG, STRING, TableSpec, columns
from ordermart.sources.scratch import materialize_to_parquet

CUSTOMER_SKETCHES = TableSpec(
    "customer_sketches",
    columns(
        order_month=DATE, vendor_id=STRING, order_count=LONG, customers=BinaryType()
    ),
    key=("order_month", "vendor_id"),
)

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# The rank error of an approximate quantile is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1_000


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct customers per vendor and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _REGISTER_BITS)
    return (
        orders.dropna(subset=["customer_id", "created_at"])
        .groupBy(utc_month("created_at").alias("order_month"), "vendor_id")
        .agg(F.count("*").alias("order_count"), sketch.alias("customers"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by vendor and month, by vendor, by month and overall."""
    grain_labels = F.array(*map(F.lit, ("vendor_month", "vendor", "month", "total")))
    return (
        sketches.cube("vendor_id", "order_month")
        .agg(
            grain_labels[F.grouping_id()].alias("grain"),
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
        )
        .select("grain", "vendor_id", "order_month", "order_count", "customer_estimate")
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Compute the exact min/max and approximate p50, p90 and p99 order value per vendor and currency."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "gross_amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        orders.dropna(subset=["gross_amount"])
        .groupBy("vendor_id", "currency")
        .agg(
            F.count("*").alias("order_count"),
            F.min("gross_amount").alias("min_amount"),
            F.max("gross_amount").alias("max_amount"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_hot_keys(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find vendor, customer and order keys with at least ``min_share`` of their key type's occurrences.

    A Misra-Gries pass selects candidates using a fixed number of counters per key type. Only the
    candidates are then counted individually, so the long tail of rare keys is never shuffled.
    """

    def get_id_columns(entity: Entity) -> list[Column]:
        customer_id = (
            F.col("customer_id") if entity is ORDER else F.lit(None).cast("string")
        )
        return [F.col("order_id"), customer_id.alias("customer_id")]

    key_exprs = {
        "vendor": "array(vendor)",
        "customer": "readings.customer_id",
        "order": "readings.order_id",
    }
    parsed_events = read_per_entity(
        events.select("vendor", "event_type", "payload"), ENTITIES, get_id_columns
    )
    occurrences = (
        materialize_to_parquet(
            parsed_events.selectExpr(
                *(
                    f"array_compact({sql}) AS `{kind}`"
                    for kind, sql in key_exprs.items()
                )
            )
        )
        .unpivot([], list(key_exprs), "key_kind", "key_values")
        .selectExpr("key_kind", "explode(key_values) AS key_value")
    )
    # Set the support slightly below ``min_share`` so keys exactly at the threshold are always included.
    candidates = (
        occurrences.selectExpr(
            *(
                f"if(key_kind = '{kind}', key_value, NULL) AS `{kind}`"
                for kind in key_exprs
            )
        )
        .freqItems(list(key_exprs), 0.9 * min_share)
        .toDF(*key_exprs)
        .unpivot([], list(key_exprs), "key_kind", "key_values")
        .selectExpr(
            "key_kind", "explode(key_values) AS key_value", "true AS is_suspect"
        )
    )
    counts = (
        occurrences.join(F.broadcast(candidates), ["key_kind", "key_value"], "left")
        .groupBy(
            "key_kind",
            F.when(F.col("is_suspect"), F.col("key_value")).alias("key_value"),
        )
        .agg(F.count("*").alias("estimated_count"))
        .selectExpr(
            "*", "sum(estimated_count) OVER (PARTITION BY key_kind) AS total_count"
        )
    )
    is_hot = F.col("estimated_count") / F.col("total_count") >= min_share
    return counts.where(F.isnotnull("key_value") & is_hot)
