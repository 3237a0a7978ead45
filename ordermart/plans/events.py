"""Route raw events to entities and parse their payloads into standard fields."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.entities import ENTITIES, Entity, Field
from ordermart.functions.fields import raw_column_name, with_fields
from ordermart.functions.json_values import DOCUMENT, with_parsed_json
from ordermart.functions.routing import matches_entity, ingested_between
from ordermart.functions.times import parse_timestamp, time_form
from ordermart.operators.dedupe import keep_first
from ordermart.operators.projection import select_once

# Chronological sort order. Events with a missing or unparseable timestamp sort first.
EVENT_ORDER = ("event_at", "ingested_at", "event_id")

# Raw log rows that match on these columns are exact duplicates.
ROW_KEY = ("event_id", "ingested_at")


def read_events(events: DataFrame, entity: Entity, *columns: Column | str) -> DataFrame:
    """Return the entity's events, replacing the payload with ``columns`` and adding ``event_at``.

    ``columns`` are entity field names, or aliased expressions over those fields, their raw values
    (see ``raw_column_name``) and ``DOCUMENT``. Each payload is parsed once.
    """
    envelope_cols = [name for name in events.columns if name != "payload"]
    parsed_df = with_parsed_json(events.where(matches_entity(entity)), "payload")
    extracted_df = select_once(
        with_fields(parsed_df, DOCUMENT, entity.fields), envelope_cols, columns
    )
    return extracted_df.withColumn("event_at", F.expr(parse_timestamp("event_time")))


def read_per_entity(
    events: DataFrame,
    entities: Sequence[Entity],
    get_columns: Callable[[Entity], Sequence[Column]],
) -> DataFrame:
    """Parse events for several entities in one scan, replacing the payload with a ``readings`` array.

    The array contains a struct of ``entity`` and ``get_columns(entity)`` for each of ``entities``
    that the event matches. If none match, the array is empty and the payload is not parsed.
    """
    envelope_cols = [name for name in events.columns if name != "payload"]
    entity_flags = {f"_is_{entity.name}": matches_entity(entity) for entity in entities}
    routed_df = events.withColumns(entity_flags)
    parsed_df = with_parsed_json(
        routed_df, f"if({' OR '.join(entity_flags)}, payload, NULL)"
    )

    def prefix_fields(entity: Entity) -> list[Field]:
        return [
            replace(field, name=f"_{entity.name}_{field.name}")
            for field in entity.fields
        ]

    # Extract all entities' fields in one pass, then remove the prefixes one entity at a time.
    field_conditions = {
        field: flag
        for entity, flag in zip(entities, entity_flags)
        for field in prefix_fields(entity)
    }
    df = with_fields(parsed_df, DOCUMENT, list(field_conditions), field_conditions)
    for entity, flag in zip(entities, entity_flags):
        renames = {
            prefixed.name: field.name
            for prefixed, field in zip(prefix_fields(entity), entity.fields)
        }
        renames |= {
            raw_column_name(prefixed): raw_column_name(name)
            for prefixed, name in renames.items()
        }
        entity_struct = F.struct(
            F.lit(entity.name).alias("entity"), *get_columns(entity)
        )
        df = (
            df.withColumnsRenamed(renames)
            .withColumn(f"_as_{entity.name}", F.when(F.col(flag), entity_struct))
            .drop(*renames.values())
        )
    entity_structs = F.array(*(f"_as_{entity.name}" for entity in entities)).alias(
        "readings"
    )
    return select_once(df, envelope_cols, [entity_structs]).withColumn(
        "readings", F.array_compact("readings")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by event ID, keeping the earliest ingested row."""
    return keep_first(events, ["event_id"], ["ingested_at"])


def without_copies(events: DataFrame) -> DataFrame:
    """Drop exact duplicates. An event that was re-ingested later keeps both rows."""
    return keep_first(events, ROW_KEY, ["ingested_at"])


def deduplicate_events_with_counts(events: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_events``, adding each event's row count and last ingestion time."""
    event_struct = F.struct(*(name for name in events.columns if name != "event_id"))
    return (
        events.groupBy("event_id")
        .agg(
            F.min_by(event_struct, "ingested_at").alias("first"),
            F.count("*").alias("stored_count"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .select("event_id", "first.*", "stored_count", "last_ingested_at")
    )


def new_events_by_entity(
    events: DataFrame, watermarks: Mapping[str, datetime], until: datetime | None
) -> DataFrame:
    """Return one row per event and matching entity, for events ingested after that entity's watermark.

    ``watermarks`` is keyed by entity name. Filtering uses ingestion time rather than event time, so
    late-arriving events are never missed.
    """
    entity_filters = {
        entity.name: matches_entity(entity)
        & ingested_between(watermarks.get(entity.name), until)
        for entity in ENTITIES
    }
    matched_entities = F.array(
        *(F.when(condition, name) for name, condition in entity_filters.items())
    )
    return (
        events.where(reduce(or_, entity_filters.values()))
        .select(F.explode(matched_entities).alias("entity"), "*")
        .where(F.isnotnull("entity"))
    )


def event_times(events: DataFrame) -> DataFrame:
    """Return each ingested event's raw timestamp, parsed UTC timestamp and detected format."""
    return (
        without_copies(events.select(*ROW_KEY, "event_time"))
        .withColumn("event_at", F.expr(parse_timestamp("event_time")))
        .withColumn("time_form", F.expr(time_form("event_time", "event_at")))
    )
