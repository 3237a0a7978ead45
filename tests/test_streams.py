"""Streams must end the same however their input is ordered, batched, repeated or interrupted."""

import os
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ordermart.queries.sql import load_query_sql
from ordermart.schemas import (
    EVENTS_RAW,
    FACT_ORDER_DAILY,
    FACT_ORDERS,
    FEED_LINES,
    STAGED_ORDERS,
)
from ordermart.sources.parquet import stream_parquet
from ordermart.sources.snapshot import Snapshot
from ordermart.sources.vendor_files import stream_feed
from ordermart.streaming import feed, orders, payments
from ordermart.streaming.runner import StreamRun
from ordermart.streaming.summary import start_daily_summary
from tests.builders import (
    Stop,
    utc_datetime,
    event,
    events,
    feed_line,
    make_df,
    write_file,
)
from tests.compare import assert_matches_sql, assert_same_rows

# By query name: the stream, what it reads, what it keeps up, and the tables it starts with.
STREAMS = {
    "stream_order_state": (orders.start_order_state, EVENTS_RAW, orders.ORDER_STATE),
    "stream_shipment_tracking": (
        orders.start_shipment_tracking,
        EVENTS_RAW,
        orders.SHIPMENT_STATE,
    ),
    "stream_merge_orders": (
        orders.start_order_merge,
        STAGED_ORDERS,
        FACT_ORDERS,
        FACT_ORDERS,
    ),
    "stream_daily_summary": (start_daily_summary, EVENTS_RAW, FACT_ORDER_DAILY),
    "stream_payment_windows": (
        payments.start_failure_windows,
        EVENTS_RAW,
        payments.PAYMENT_WINDOWS,
    ),
    "stream_order_payment_match": (
        payments.start_payment_matching,
        EVENTS_RAW,
        payments.ORDER_PAYMENTS,
    ),
    "stream_orphan_refunds": (
        payments.start_orphan_refunds,
        EVENTS_RAW,
        payments.ORPHAN_REFUNDS,
        FACT_ORDERS,
    ),
    "stream_quality_monitor": (
        feed.start_quality_monitor,
        FEED_LINES,
        feed.FEED_HEALTH,
    ),
}


class InterruptedRun(StreamRun):
    """Dies after writing its second batch, before Spark has recorded that batch as done."""

    def each_batch(self, stream, write, mode="append"):
        written = []

        def write_and_stop(*batch):
            written.append(write(*batch))
            if len(written) == 2:
                raise Stop

        return super().each_batch(stream, write_and_stop, mode)


def run_with_restart(start, checkpoint_dir: Path) -> None:
    with pytest.raises(StreamingQueryException, match="Stop"):
        start(InterruptedRun(checkpoint_dir)).awaitTermination()
    start(StreamRun(checkpoint_dir)).awaitTermination()


def write_daily_feed_files(feed_dir: Path, lines_by_day: dict[int, list[str]]) -> None:
    """Write February's files so that they seem to have arrived in the order given."""
    for arrival, (day, lines) in enumerate(lines_by_day.items(), start=1):
        path = feed_dir / f"2025-02-{day:02}/events.jsonl"
        write_file(path, *lines)
        os.utime(path, (arrival, arrival))


@pytest.mark.parametrize("name", STREAMS)
def test_shuffled_batches_and_a_replay_give_the_stated_result(
    spark, odd_dir, tmp_path, name
):
    start, source, target, *starting_tables = STREAMS[name]
    snapshot = Snapshot(spark, odd_dir)
    rows = pq.read_table(snapshot.path_of(source))
    positions = random.Random(3).sample(range(len(rows)), len(rows))
    (tmp_path / "input").mkdir()
    for part in range(3):
        pq.write_table(
            rows.take(positions[part::3]), tmp_path / f"input/{part}.parquet"
        )

    warehouse = snapshot.trial_warehouse(*starting_tables)
    stream = stream_parquet(
        spark, source.schema, tmp_path / "input", maxFilesPerTrigger="1"
    )
    run_with_restart(lambda run: start(stream, warehouse, run), tmp_path / "progress")
    assert_matches_sql(
        warehouse.read(target).drop("_computed_at"), odd_dir, load_query_sql(name)
    )


def test_ingestion_remembers_ids_across_batches_and_restarts(spark, log, tmp_path):
    # The bad line is made up for the test.
    write_daily_feed_files(
        tmp_path / "feed",
        {
            1: [feed_line("a", payload=1), feed_line("a", payload=2)],
            2: [feed_line("b", payload=3), "bad line"],
            28: [
                feed_line("a", payload=4),
                feed_line("c", payload=5, event_time="1999-01-01"),
            ],
        },
    )
    lines = stream_feed(spark, tmp_path / "feed", maxFilesPerTrigger="1")
    run_with_restart(
        lambda run: feed.start_ingest(lines, log, run), tmp_path / "progress"
    )
    assert_same_rows(
        log.read().select("event_id", "payload"), [("a", "1"), ("b", "3"), ("c", "5")]
    )
    assert log.feed_rejects.read().count() == 1


def test_bounded_dedupe_forgets_old_ids_and_loses_no_late_file(spark, tmp_path):
    days = {10: "aab", 14: "ac", 15: "bc", 1: "d"}
    write_daily_feed_files(
        tmp_path / "feed", {day: [*map(feed_line, ids)] for day, ids in days.items()}
    )
    lines = stream_feed(spark, tmp_path / "feed", maxFilesPerTrigger="1")
    target = tmp_path / "passed"
    run_with_restart(
        lambda run: feed.start_bounded_dedupe(lines, target, run), tmp_path / "progress"
    )
    passed = [("a", 10), ("b", 10), ("c", 14), ("b", 15), ("d", 1)]
    assert_same_rows(
        feed.read_deduped_events(spark, target).select("event_id", "feed_date"),
        [(event_id, date(2025, 2, day)) for event_id, day in passed],
    )


def test_a_late_correction_withdraws_a_day_from_the_summary(
    spark, log, warehouse, tmp_path
):
    for event_id, day in [
        ("first to arrive", "2025-01-05"),
        ("first to happen", "2023-01-01"),
    ]:
        creation = event(
            "order", {"id": "o", "created": day}, event_id=event_id, event_time=day
        )
        log.append(events(spark, creation))
        start_daily_summary(
            log.stream(), warehouse, StreamRun(tmp_path / "progress")
        ).awaitTermination()
        dates = warehouse.read(FACT_ORDER_DAILY).select("report_date")
        assert_same_rows(dates, [(date.fromisoformat(day),)])


def test_a_running_stream_follows_a_log_that_starts_empty(
    spark, log, warehouse, tmp_path
):
    creation = event(
        "order", {"id": "o", "created": "2025-01-01 23:00"}, event_id="creation"
    )
    paid = {"id": "p", "order": "o", "status": "SUCCESS", "paidAt": "2025-01-02 23:00"}
    run = StreamRun(tmp_path / "progress", interval="100 milliseconds")
    query = payments.start_payment_matching(log.stream(), warehouse, run)
    try:
        for arrival, paid_at in [
            (creation, None),
            (event("payment", paid), utc_datetime("2025-01-02 23:00")),
        ]:
            log.append(events(spark, arrival))
            query.processAllAvailable()
            assert_same_rows(
                warehouse.read(payments.ORDER_PAYMENTS).select("paid_at"), [(paid_at,)]
            )
    finally:
        query.stop()


def test_times_beyond_pythons_years_pass_through_the_summary_on_rocksdb(
    spark, log, warehouse, tmp_path
):
    times = ["0001-01-01T00:00:00+01:00", "9999-12-31T23:30:00-01:00", "2025-01-01"]
    log.append(
        events(
            spark, *(event("order", {"id": time, "created": time}) for time in times)
        )
    )
    query = start_daily_summary(
        log.stream(), warehouse, StreamRun(tmp_path / "progress")
    )
    query.awaitTermination()
    assert_same_rows(
        warehouse.read(FACT_ORDER_DAILY).select(F.year("report_date")),
        [(0,), (2025,), (10_000,)],
    )
    assert "rocksdb" in query.lastProgress.json


def test_compaction_between_batches_changes_no_merged_order(spark, warehouse, tmp_path):
    for row_id, status in ((5, "shipped"), (3, "paid")):
        version = {
            "row_id": row_id,
            "order_id": "o",
            "customer_id": f"c{row_id}",
            "status": status,
        }
        make_df(spark, STAGED_ORDERS, version).write.mode("append").parquet(
            str(tmp_path / "staged")
        )
        versions = stream_parquet(spark, STAGED_ORDERS.schema, tmp_path / "staged")
        orders.start_order_merge(
            versions, warehouse, StreamRun(tmp_path / "progress")
        ).awaitTermination()
        warehouse.existing_tables()[FACT_ORDERS.name].compact()
    assert_same_rows(
        warehouse.read(FACT_ORDERS).select("customer_id", "status"), [("c3", "shipped")]
    )


def test_the_payment_streams_leave_alone_what_a_batch_does_not_touch(
    spark, log, warehouse, tmp_path
):
    def arrive(*arrivals: dict) -> None:
        log.append(events(spark, *arrivals))
        for start in (payments.start_payment_matching, payments.start_orphan_refunds):
            start(
                log.stream(), warehouse, StreamRun(tmp_path / start.__name__)
            ).awaitTermination()

    paid = {"id": "p", "order": "old", "status": "success", "paidAt": "2024-01-01"}
    arrive(event("payment", paid), event("refund", {"order": "never"}))
    orphan_files = warehouse.read(payments.ORPHAN_REFUNDS).inputFiles()
    # The rows of the old day are damaged on purpose; the footer, by which a read skips them, is not.
    for path in Path(warehouse.path, "order_payments_seen").rglob("*.parquet"):
        if pq.read_metadata(path).num_rows:
            path.write_bytes(b"PAR1" + bytes(40) + path.read_bytes()[44:])
            path.with_name(f".{path.name}.crc").write_bytes(b"")
    arrive(event("order", {"id": "new", "created": "2025-01-01"}))
    assert_same_rows(
        warehouse.read(payments.ORDER_PAYMENTS).select("order_id", "is_unpaid"),
        [("new", True)],
    )
    assert warehouse.read(payments.ORPHAN_REFUNDS).inputFiles() == orphan_files
