"""Normalized records derived from the raw log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermart.entities import ORDER, PAYMENT, REFUND, SHIPMENT
from ordermart.plans import orders, products
from ordermart.plans.normalize import normalize
from ordermart.plans.payloads import with_batch_keys
from ordermart.schemas import STAGED_ORDERS
from ordermart.sources.snapshot import Snapshot, read_tables

AUDIT_INSTANT = datetime(2025, 1, 18, tzinfo=UTC)


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalized row per order, from its latest event."""
    return normalize(Snapshot(spark, data_dir).events(ORDER), ORDER)


def normalize_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalized row per payment, from its latest event."""
    return normalize(Snapshot(spark, data_dir).events(PAYMENT), PAYMENT)


def normalize_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalized row per refund, deriving a deterministic ID if the vendor omitted it."""
    return normalize(Snapshot(spark, data_dir).events(REFUND), REFUND)


def normalize_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalized row per shipment, with its status and milestones."""
    return normalize(Snapshot(spark, data_dir).events(SHIPMENT), SHIPMENT)


def normalize_payments_by_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize payments using a single core alias per field for the entire log."""
    events = Snapshot(spark, data_dir).events(PAYMENT)
    return normalize(events, with_batch_keys(events, PAYMENT.with_core_keys()))


def fold_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all events for each order into its complete state."""
    return orders.aggregate_order_state(Snapshot(spark, data_dir).events(ORDER))


def replay_orders_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = AUDIT_INSTANT
) -> DataFrame:
    """Return each order's state as of ``instant`` and whether it has changed since."""
    return orders.orders_as_of(Snapshot(spark, data_dir).events(ORDER), instant)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history of the staged orders as validity intervals."""
    return orders.status_periods(*read_tables(spark, data_dir, STAGED_ORDERS))


def order_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the order line items of all vendors into one table."""
    return products.order_lines(Snapshot(spark, data_dir).events(ORDER))


def refund_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the line items of all partial refunds into one table."""
    return products.refund_lines(Snapshot(spark, data_dir).events(REFUND))
