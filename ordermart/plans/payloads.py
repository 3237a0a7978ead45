"""Profile vendor payloads: key usage, schema drift and values missed by per-batch alias resolution."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.entities import Entity, Field
from ordermart.functions.fields import extract_keys_as_struct
from ordermart.functions.json_values import DOCUMENT, quoted, with_parsed_json
from ordermart.functions.routing import matches_entity
from ordermart.functions.times import micros_between, to_micros, utc_date
from ordermart.operators.flatten import flatten_json
from ordermart.plans.events import ROW_KEY, without_copies
from ordermart.sources.scratch import materialize_to_parquet

# A key is new if first seen more than this long after the vendor's first event of that type.
NEW_KEY_AFTER = timedelta(days=7)


def payload_leaves(events: DataFrame) -> DataFrame:
    """Flatten each payload into dotted key paths with typed values."""
    return flatten_json(events.select(*ROW_KEY, "payload"), "payload", without_copies)


def key_usage(events: DataFrame, new_after: timedelta = NEW_KEY_AFTER) -> DataFrame:
    """Report frequency, value types and first/last seen times per vendor, event type and key path."""
    payloads = events.select(
        *ROW_KEY, F.struct("vendor", "event_type").alias("sender"), "payload"
    )
    # Only a dotted path can occur twice in one payload, as in {"a.b": 1, "a": {"b": 2}}. These
    # paths are deduplicated per event first; all others are counted directly.
    dedupe_key = F.when(F.col("key_path").contains("."), F.struct(*ROW_KEY)).alias(
        "dotted_in"
    )
    kinds = ("array", "boolean", "null", "number", "string")
    path_stats = materialize_to_parquet(
        flatten_json(payloads, "payload", without_copies, with_roots=True)
        .groupBy("sender", "key_path", dedupe_key)
        .agg(
            F.count("*").alias("leaves"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
            *(
                F.bool_or(F.col("value_kind") == kind).alias(f"is_{kind}")
                for kind in kinds
            ),
        )
        .groupBy("sender", "key_path")
        .agg(
            F.sum(F.when(F.isnull("dotted_in"), F.col("leaves")).otherwise(1)).alias(
                "event_count"
            ),
            F.concat_ws(
                ",", *(F.when(F.bool_or(f"is_{kind}"), kind) for kind in kinds)
            ).alias("value_kinds"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    sender_stats = path_stats.where(F.isnull("key_path")).selectExpr(
        "sender", "event_count AS sender_events", "first_seen AS sender_since"
    )
    return (
        path_stats.where(F.isnotnull("key_path"))
        .join(sender_stats, "sender")
        .select(
            "sender.*",
            "key_path",
            "event_count",
            (F.col("event_count") / F.col("sender_events")).alias("event_share"),
            "value_kinds",
            "first_seen",
            "last_seen",
            (micros_between("sender_since", "first_seen") > to_micros(new_after)).alias(
                "is_new"
            ),
        )
    )


def batch_alias_choices(events: DataFrame, entity: Entity) -> DataFrame:
    """Count the values that would be resolved or missed if each daily batch used one key per field.

    The chosen key is the first alias present in any of that day's payloads. Normalisation resolves
    aliases per event instead; ``hidden_count`` is the number of additional values this recovers.
    """
    parsed, value_exprs = _with_values(events, entity)

    def count_non_null(keys: Sequence[str]) -> str:
        conditions = (
            f"{value_exprs[key]} IS NOT NULL AND NOT is_variant_null({value_exprs[key]})"
            for key in keys
        )
        return f"count_if({' OR '.join(conditions)})"

    def build_field_stats(field: Field) -> str:
        chosen_key = _chosen_key(field, value_exprs)
        count_cases = " ".join(
            f"WHEN {quoted(key)} THEN {count_non_null([key])}" for key in field.keys
        )
        resolved_count = f"CASE {chosen_key} {count_cases} ELSE 0 END"
        return f"""struct({quoted(field.name)} AS field_name, {chosen_key} AS chosen_key,
                          count(*) AS event_count, {resolved_count} AS resolved_count,
                          {count_non_null(field.keys)} - {resolved_count} AS hidden_count)"""

    return (
        parsed.groupBy(utc_date("ingested_at").alias("ingest_date"))
        .agg(
            F.expr(f"array({', '.join(map(build_field_stats, entity.fields))})").alias(
                "choices"
            )
        )
        .select("ingest_date", F.inline_outer("choices"))
    )


def with_batch_keys(events: DataFrame, entity: Entity) -> Entity:
    """Return a copy of the entity with each field restricted to its first alias present in any payload.

    Normalising with the result treats the batch as a table with one source column per field.
    """
    parsed, value_exprs = _with_values(events, entity)
    chosen_keys = parsed.selectExpr(
        *(_chosen_key(field, value_exprs) for field in entity.fields)
    ).first()
    fields = (
        (
            replace(field, core_keys=(key,), feed_keys=(), shared_key=None)
            if key
            else field
        )
        for field, key in zip(entity.fields, chosen_keys)
    )
    return replace(entity, fields=tuple(fields))


def _with_values(events: DataFrame, entity: Entity) -> tuple[DataFrame, dict[str, str]]:
    """Return the entity's parsed events and a SQL expression for each key's variant (null if absent)."""
    keys = list(dict.fromkeys(key for field in entity.fields for key in field.keys))
    value_exprs = {
        key: DOCUMENT[key].variant if "." in key else f"sent.k{position}"
        for position, key in enumerate(keys)
    }
    parsed = with_parsed_json(events.where(matches_entity(entity)), "payload")
    return (
        parsed.withColumn(
            "sent", F.expr(extract_keys_as_struct(DOCUMENT, keys, "variant"))
        ),
        value_exprs,
    )


def _chosen_key(field: Field, value_exprs: Mapping[str, str]) -> str:
    cases = (
        f"WHEN bool_or({value_exprs[key]} IS NOT NULL) THEN {quoted(key)}"
        for key in field.keys
    )
    return f"CASE {' '.join(cases)} END"
