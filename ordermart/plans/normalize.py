"""Normalise vendor payloads with schema drift into standard orders, payments, refunds and shipments.

Each event is parsed independently, so a record never depends on the other events in its batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.entities import ORDER, REFUND, SHIPMENT, SHIPMENT_HISTORY_KEY, Entity
from ordermart.functions.fields import (
    raw_column_name,
    normalize_status,
    first_valid_value,
)
from ordermart.functions.json_values import DOCUMENT, JsonValue
from ordermart.functions.times import parse_timestamp
from ordermart.operators.dedupe import keep_last
from ordermart.operators.projection import select_once
from ordermart.plans.events import EVENT_ORDER, read_events


def read_records(events: DataFrame, entity: Entity, *more: Column) -> DataFrame:
    """Return one normalised row per event of the entity, with its envelope and the columns in ``more``."""
    return _RECORD_READERS.get(entity.name, _read_default_records)(
        events, entity, *more
    )


def read_versions(events: DataFrame, entity: Entity, *more: Column) -> DataFrame:
    """Return record versions: the rows of ``read_records`` with a non-null entity key."""
    return read_records(events, entity, *more).where(F.isnotnull(entity.key))


def get_latest_versions(versions: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest version per key in event order, without filling nulls from earlier versions."""
    return keep_last(versions, [entity.key], EVENT_ORDER)


def normalize(events: DataFrame, entity: Entity) -> DataFrame:
    """Return one normalised record per key, taken from its latest event."""
    return get_latest_versions(read_versions(events, entity), entity).select(
        *entity.record_columns
    )


def shipment_observations(events: DataFrame) -> DataFrame:
    """Return every shipment ``status`` and its ``status_at`` from live updates and status histories."""
    live_entries = F.array(
        F.struct("status", F.col(raw_column_name("status_at")).alias("time"))
    )
    shipments = read_events(
        events,
        SHIPMENT,
        "shipment_id",
        F.coalesce(_shipment_history(), live_entries).alias("entries"),
    )
    entries = shipments.select("shipment_id", F.inline_outer("entries"))
    status_at = F.expr(parse_timestamp("time")).alias("status_at")
    return select_once(entries, ["shipment_id", "status"], [status_at]).dropna()


def _read_default_records(
    events: DataFrame, entity: Entity, *more: Column | str
) -> DataFrame:
    """Read the entity's fields, always taking ``vendor_id`` from the envelope rather than the payload."""
    fields = [name for name in entity.record_columns if name != "vendor_id"]
    return read_events(events, entity, *fields, *more).withColumn(
        "vendor_id", F.col("vendor")
    )


def _read_order_records(events: DataFrame, entity: Entity, *more: Column) -> DataFrame:
    """Read orders, falling back to the envelope's vendor if the payload has none."""
    orders = read_events(events, entity, *entity.record_columns, *more)
    return orders.withColumn("vendor_id", F.coalesce("vendor_id", "vendor"))


def _read_refund_records(events: DataFrame, entity: Entity, *more: Column) -> DataFrame:
    """Read refunds. A missing id falls back to a hash of the order id and raw time, then to the event id."""
    raw_time_column = raw_column_name("refunded_at")
    refund_id = F.coalesce(
        "refund_id", F.md5(F.concat("order_id", raw_time_column)), "event_id"
    )
    refunds = _read_default_records(events, entity, raw_time_column, *more)
    return refunds.withColumn("refund_id", refund_id).drop(raw_time_column)


def _read_shipment_records(
    events: DataFrame, entity: Entity, *more: Column
) -> DataFrame:
    """Read shipments, deriving status and milestones solely from the status history when present."""

    def first_status_time(status: str) -> str:
        return f"get(history.time, CAST(array_position(history.status, '{status}') AS int) - 1)"

    def prefer_history(column: str, history_expr: str) -> Column:
        return F.expr(f"if(history IS NULL, {column}, {history_expr})")

    shipments = _read_default_records(
        events, entity, _shipment_history().alias("history"), *more
    )
    return (
        shipments.selectExpr(
            "*",
            f"coalesce({first_status_time('picked_up')}, {first_status_time('created')}) AS _dispatch",
            f"{first_status_time('delivered')} AS _delivery",
        )
        .withColumns(
            {
                "status": prefer_history(
                    "status", "try_element_at(history, -1).status"
                ),
                "dispatched_at": prefer_history(
                    "dispatched_at", parse_timestamp("_dispatch")
                ),
                "delivered_at": prefer_history(
                    "delivered_at", parse_timestamp("_delivery")
                ),
            }
        )
        .drop("history", "_dispatch", "_delivery")
    )


def _shipment_history() -> Column:
    """Parse the history array into structs of normalised ``status`` and raw ``time``; null if there is none."""
    entry = JsonValue("entry")
    status = normalize_status(first_valid_value(entry, ["status"]).text)
    time = first_valid_value(entry, ["time"])
    return F.expr(
        f"""transform({DOCUMENT[SHIPMENT_HISTORY_KEY].elements},
                      entry -> named_struct('status', {status}, 'time', {time.text}))"""
    )


_RECORD_READERS = {
    ORDER.name: _read_order_records,
    REFUND.name: _read_refund_records,
    SHIPMENT.name: _read_shipment_records,
}
