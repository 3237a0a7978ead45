"""Predicates that route raw events by their envelope fields, without parsing the payload."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.entities import Entity
from ordermart.functions.times import timestamp_literal


def matches_entity(entity: Entity, event_type: Column | str = "event_type") -> Column:
    """Check whether the event type contains the entity name, ignoring case; ``order_refunded`` matches two entities."""
    return F.lower(event_type).contains(entity.name)


def ingested_between(after: datetime | None, until: datetime | None) -> Column:
    """Check whether ``ingested_at`` is in ``(after, until]``; ``None`` leaves that side unbounded."""
    ingested_at = F.col("ingested_at")
    is_new = F.lit(True) if after is None else ingested_at > timestamp_literal(after)
    return (
        is_new if until is None else is_new & (ingested_at <= timestamp_literal(until))
    )
