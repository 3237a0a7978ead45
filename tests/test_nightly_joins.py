"""Tests that nightly ingestion and quality checks do not broadcast data that grows with table size."""

from ordermart.jobs.ingest import ingest_feed
from ordermart.plans.quality import with_refund_flags, paid_without_payment
from ordermart.schemas import FACT_ORDERS, FACT_PAYMENTS, FACT_REFUNDS
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import materialize_to_parquet
from tests.builders import utc_datetime, feed_line, make_df, write_file
from tests.compare import assert_same_rows


def make_paid_orders(spark, *order_ids: str):
    rows = (
        {
            "order_id": order_id,
            "status": "paid",
            "updated_at": utc_datetime("2025-01-01"),
        }
        for order_id in order_ids
    )
    return materialize_to_parquet(make_df(spark, FACT_ORDERS, *rows))


def test_unpaid_orders_are_found_without_broadcasting_payments(spark, capsys):
    payments = materialize_to_parquet(
        make_df(
            spark,
            FACT_PAYMENTS,
            {"order_id": "a"},
            {"order_id": "a"},
            {"order_id": None},
        )
    )
    unpaid = paid_without_payment(make_paid_orders(spark, "a", "b"), payments).select(
        "order_id"
    )
    assert_same_rows(unpaid, [("b",)])
    unpaid.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_refunds_are_flagged_without_broadcasting_orders(spark, capsys):
    rows = (
        {"order_id": order_id, "refunded_at": utc_datetime("2025-01-02")}
        for order_id in ("a", "c", None)
    )
    flagged = with_refund_flags(
        materialize_to_parquet(make_df(spark, FACT_REFUNDS, *rows)),
        make_paid_orders(spark, "a", "b"),
    )
    flags = flagged.select("order_id", "is_orphan", "is_late")
    assert_same_rows(
        flags, [("a", False, True), ("c", True, False), (None, True, False)]
    )
    flags.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_redelivered_ids_above_size_threshold_are_not_broadcast(
    spark, log, tmp_path, capsys, monkeypatch
):
    original_append = RawLog.append
    feed_dir = tmp_path / "feed"

    def explain_and_append(raw_log, events):
        events.explain()
        original_append(raw_log, events)

    write_file(feed_dir / "2025-02-01/events.jsonl", *map(feed_line, "abcde"))
    ingest_feed(spark, str(feed_dir), log.path, utc_datetime("2025-02-02"))
    monkeypatch.setattr("ordermart.operators.joins.BROADCAST_BYTES", 100)
    monkeypatch.setattr(RawLog, "append", explain_and_append)
    write_file(feed_dir / "2025-02-02/events.jsonl", *map(feed_line, "abcdef"))
    ingest_feed(spark, str(feed_dir), log.path, utc_datetime("2025-02-03"))
    assert_same_rows(
        log.read().select("event_id"), [(event_id,) for event_id in "abcdef"]
    )
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "BroadcastExchange" not in plan
