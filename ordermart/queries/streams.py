"""Trial runs of the streaming jobs: each streams a table's files to completion and returns the stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.queries.summaries import read_stored_summary
from ordermart.schemas import (
    EVENTS_RAW,
    FACT_ORDERS,
    FEED_LINES,
    STAGED_ORDERS,
    TableSpec,
)
from ordermart.sources.scratch import scratch_dir
from ordermart.sources.snapshot import Snapshot
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming import feed, orders, payments, summary
from ordermart.streaming.runner import StreamRun


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each order, maintained from the event stream."""
    warehouse = _run_to_completion(
        spark, data_dir, orders.start_order_state, EVENTS_RAW
    )
    return warehouse.read(orders.ORDER_STATE)


def stream_shipment_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and milestones of each shipment, maintained from the event stream."""
    warehouse = _run_to_completion(
        spark, data_dir, orders.start_shipment_tracking, EVENTS_RAW
    )
    return warehouse.read(orders.SHIPMENT_STATE)


def stream_merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream of staged orders into the orders fact table and return the table."""
    warehouse = _run_to_completion(
        spark, data_dir, orders.start_order_merge, STAGED_ORDERS, FACT_ORDERS
    )
    return warehouse.read(FACT_ORDERS)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary built from the event stream, starting with an empty warehouse."""
    return read_stored_summary(
        _run_to_completion(spark, data_dir, summary.start_daily_summary, EVENTS_RAW)
    )


def stream_payment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment failure rates per method over sliding one-hour windows."""
    warehouse = _run_to_completion(
        spark, data_dir, payments.start_failure_windows, EVENTS_RAW
    )
    return warehouse.read(payments.PAYMENT_WINDOWS)


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order creation event to the payment that settled it within a day, if any."""
    warehouse = _run_to_completion(
        spark, data_dir, payments.start_payment_matching, EVENTS_RAW
    )
    return warehouse.read(payments.ORDER_PAYMENTS)


def stream_orphan_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refund events that still have no matching order at the end of the stream."""
    warehouse = _run_to_completion(
        spark, data_dir, payments.start_orphan_refunds, EVENTS_RAW, FACT_ORDERS
    )
    return warehouse.read(payments.ORPHAN_REFUNDS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly rate and alert status for each feed date."""
    warehouse = _run_to_completion(
        spark, data_dir, feed.start_quality_monitor, FEED_LINES
    )
    return warehouse.read(feed.FEED_HEALTH)


def stream_dedupe_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bounded deduplication and return each event's first feed date and how often it was emitted."""
    lines = Snapshot(spark, data_dir).stream(FEED_LINES)
    target_dir = f"{scratch_dir(spark)}/passed"
    feed.start_bounded_dedupe(
        lines, target_dir, StreamRun(scratch_dir(spark))
    ).awaitTermination()
    return (
        feed.read_deduped_events(spark, target_dir)
        .groupBy("event_id")
        .agg(
            F.min("feed_date").alias("first_feed_date"),
            F.count("*").alias("passed_count"),
        )
    )


def _run_to_completion(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, Warehouse, StreamRun], StreamingQuery],
    source: TableSpec,
    *starting_tables: TableSpec,
) -> Warehouse:
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.trial_warehouse(*starting_tables)
    start(
        snapshot.stream(source), warehouse, StreamRun(scratch_dir(spark))
    ).awaitTermination()
    return warehouse
