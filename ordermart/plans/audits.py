"""Data quality audits of the raw event log, and reconciliation against the warehouse."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.entities import (
    ENTITIES,
    ORDER,
    PAYMENT,
    REFUND,
    SHIPMENT,
    Entity,
    FieldType,
)
from ordermart.functions.money import nan_to_null, coalesce_zero
from ordermart.functions.times import (
    SECONDS_PER_DAY,
    parse_timestamp,
    whole_seconds_between,
)
from ordermart.operators.dedupe import get_current_rows, top_per_key
from ordermart.operators.joins import skew_join, prefilter_by_batch_keys
from ordermart.operators.ordered import exact_quantile, ranked_histogram
from ordermart.operators.union import union_by_name
from ordermart.plans.events import (
    ROW_KEY,
    deduplicate_events,
    read_events,
    read_per_entity,
)
from ordermart.plans.normalize import normalize
from ordermart.sources.scratch import checkpointed

# Amounts that differ by less than this are treated as equal.
AMOUNT_TOLERANCE = 0.005


def arrival_lateness(events: DataFrame) -> DataFrame:
    """Summarize ingestion lag of live events per vendor. A lag of more than a day counts as late."""
    envelopes = deduplicate_events(events.drop("payload"))
    live_events = envelopes.where(
        ~F.coalesce(F.col("event_type").startswith("historical_"), F.lit(False))
    )
    lags = live_events.select(
        "vendor",
        whole_seconds_between(
            F.expr(parse_timestamp("event_time")), "ingested_at"
        ).alias("lag"),
    )

    def count_events_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("row_count"))))

    return (
        ranked_histogram(lags, ["vendor"], "lag")
        .groupBy("vendor")
        .agg(
            F.sum("row_count").alias("event_count"),
            count_events_where(F.isnull("lag")).alias("untimed_count"),
            count_events_where(F.col("lag") < 0).alias("early_count"),
            count_events_where(F.col("lag") > SECONDS_PER_DAY).alias("late_count"),
            exact_quantile("lag", Fraction(50, 100)).alias("median_lag_seconds"),
            exact_quantile("lag", Fraction(95, 100)).alias("p95_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def find_invalid_order_references(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Find payment, refund and shipment events whose order ID is null, unknown or not yet ingested."""
    references = checkpointed(
        deduplicate_events(
            read_per_entity(
                events, (PAYMENT, REFUND, SHIPMENT), lambda _: [F.col("order_id")]
            )
        ).select(*ROW_KEY, "vendor", F.inline("readings"))
    )
    creation_events = read_events(events, ORDER, "order_id", "created_at").dropna(
        subset=["order_id", "created_at"]
    )
    order_records = union_by_name(
        creation_events.selectExpr("order_id", "ingested_at", "false AS is_stored"),
        orders.selectExpr("order_id", "true AS is_stored"),
    )
    known_orders = order_records.groupBy("order_id").agg(
        F.min("ingested_at").alias("order_ingested_at"),
        F.bool_or("is_stored").alias("is_stored"),
    )
    arrived_before_order = ~F.col("is_stored") & (
        F.col("ingested_at") < F.col("order_ingested_at")
    )
    finding = (
        F.when(F.isnull("order_id"), "no_reference")
        .when(F.isnull("is_stored"), "unknown_order")
        .when(arrived_before_order, "before_order")
    )
    return (
        skew_join(references, known_orders, "order_id")
        .withColumn("finding", finding)
        .where(F.isnotnull("finding"))
        .select(
            "entity",
            "event_id",
            "vendor",
            "order_id",
            "ingested_at",
            "finding",
            "order_ingested_at",
        )
    )


def reconcile_facts(events: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each record in the log to its fact table and label it missing, same or differs.

    ``facts`` is keyed by entity name.
    """
    return union_by_name(
        *(_reconcile_entity(events, facts[entity.name], entity) for entity in ENTITIES)
    )


def _reconcile_entity(
    events: DataFrame, fact_df: DataFrame, entity: Entity
) -> DataFrame:
    def is_equal(name: str) -> Column:
        log_value = F.col(name)
        fact_value = F.col(f"stored.{name}")
        if name not in entity.field_names(FieldType.NUMBER):
            return log_value.eqNullSafe(fact_value)
        is_close = F.coalesce(
            F.abs(log_value - fact_value) < AMOUNT_TOLERANCE, F.lit(False)
        )
        return is_close | log_value.eqNullSafe(nan_to_null(fact_value))

    compare_cols = sorted(set(entity.record_columns) - {entity.key})
    current_df = fact_df if entity is ORDER else get_current_rows(fact_df, entity.key)
    stored_df = current_df.select(entity.key, F.struct(*compare_cols).alias("stored"))
    mismatched_cols = F.concat_ws(
        ",", *(F.when(~is_equal(name), name) for name in compare_cols)
    )
    finding = F.when(F.isnull("stored"), "missing").when(F.col("unequal") == "", "same")
    return (
        normalize(events, entity)
        .join(stored_df, entity.key, "left")
        .withColumn("unequal", F.when(F.isnotnull("stored"), mismatched_cols))
        .select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.key).alias("record_id"),
            finding.otherwise("differs").alias("finding"),
            F.nullif("unequal", F.lit("")).alias("differing_columns"),
        )
    )


def stratified_sample(events: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Sample deterministically per vendor and event type, with weights that sum to the event count.

    Events are selected by event ID hash using only envelope columns. Payloads are then fetched for
    just the sampled events, to avoid shuffling the rest.
    """
    stratum = F.struct("vendor", "event_type").alias("stratum")
    population = deduplicate_events(events.select(*ROW_KEY, stratum))
    stratum_sizes = population.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    sampled_events = top_per_key(
        population, ["stratum"], [F.sha2("event_id", 256)], per_stratum, "draw_no"
    )
    sample_df = checkpointed(sampled_events.join(stratum_sizes, "stratum"))
    payloads = deduplicate_events(
        prefilter_by_batch_keys(
            events.select(*ROW_KEY, "payload"), sample_df, ["event_id"]
        )
    )
    return sample_df.join(payloads.drop("ingested_at"), "event_id").select(
        "event_id",
        "stratum.*",
        "payload",
        "draw_no",
        "stratum_size",
        (F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))).alias(
            "weight"
        ),
    )
