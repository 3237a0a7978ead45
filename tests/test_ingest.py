"""Test ingestion from files on disk. The malformed lines and files are synthetic test data."""

import json
from datetime import date

import pytest

from ordermart.entities import ORDER, REFUND
from ordermart.jobs.incremental import run_incremental
from ordermart.jobs.ingest import ingest_feed, load_history
from ordermart.plans.normalize import normalize
from ordermart.schemas import LOAD_METRICS, LOGGED_IDS
from ordermart.sources.raw_log import RawLog
from ordermart.sources.table import Table
from tests.builders import (
    Stop,
    utc_datetime,
    event,
    events,
    feed_line,
    list_files,
    fail_once,
    write_file,
)
from tests.compare import assert_same_rows, to_sorted_rows

FIRST_RUN = utc_datetime("2025-02-08")
SECOND_RUN = utc_datetime("2025-02-09")
COUNT_COLUMNS = ("blank_count", "rejected_count", "inserted_count", "duplicate_count")


@pytest.fixture
def feed_dir(tmp_path):
    root = tmp_path / "feed"
    write_file(
        root / "2025-02-01/events.jsonl",
        feed_line("a", payload={"n": 1.0}, ingested_at="as sent"),
        "  ",
        feed_line("a", payload={"n": 2}),
        '{"event_id": "cut off',
        '{"event_id": "cut off',
        feed_line(7),
    )
    write_file(
        root / "2025-02-02/events.jsonl",
        feed_line("a"),
        "[]",
        feed_line("b", payload='{"n": 3}') + "\r",
    )
    write_file(root / "2025-02-02/notes.jsonl", feed_line("other file"))
    write_file(root / "drafts/events.jsonl", feed_line("other folder"))
    (root / "2025-02-03").mkdir()
    return root


def test_ingest_keeps_first_line_per_id_and_is_idempotent(spark, log, feed_dir):
    first_run_df = ingest_feed(spark, feed_dir, log.path, FIRST_RUN).select(
        "source_name", *COUNT_COLUMNS
    )
    second_run_df = ingest_feed(spark, feed_dir, log.path, SECOND_RUN).select(
        "source_name", *COUNT_COLUMNS
    )
    assert_same_rows(
        first_run_df, [("2025-02-01", 1, 3, 1, 1), ("2025-02-02", 0, 1, 1, 1)]
    )
    assert_same_rows(
        second_run_df, [("2025-02-01", 1, 3, 0, 2), ("2025-02-02", 0, 1, 0, 2)]
    )
    assert_same_rows(
        log.read().select(
            "event_id", "payload", "ingested_at", "source_ingested_at", "feed_date"
        ),
        [
            ("a", '{"n": 1.0}', FIRST_RUN, "as sent", date(2025, 2, 1)),
            ("b", json.dumps('{"n": 3}'), FIRST_RUN, None, date(2025, 2, 2)),
        ],
    )
    reasons = ["malformed", "malformed", "no_event_id", "not_object"]
    assert_same_rows(
        log.feed_rejects.read().select("reason"), [(reason,) for reason in reasons]
    )


def test_next_run_completes_interrupted_ingestion(spark, log, feed_dir, monkeypatch):
    fail_once(monkeypatch, RawLog, "append")
    with pytest.raises(Stop):
        ingest_feed(spark, feed_dir, log.path, FIRST_RUN)
    ingest_feed(spark, feed_dir, log.path, SECOND_RUN)
    assert_same_rows(log.read().select("event_id"), [("a",), ("b",)])
    assert log.feed_rejects.read().count() == 4
    assert_same_rows(log.load_metrics.read().groupBy().sum("inserted_count"), [(2,)])


@pytest.mark.parametrize(
    "step", [("append", LOGGED_IDS), ("upsert", LOAD_METRICS)], ids=["ids", "metrics"]
)
def test_retry_adds_no_duplicates_and_reports_same_counts(
    spark, log, feed_dir, monkeypatch, step
):
    fail_once(monkeypatch, Table, step[0], lambda table: table.spec is step[1])
    with pytest.raises(Stop):
        ingest_feed(spark, feed_dir, log.path, FIRST_RUN)
    for _ in range(2):
        metrics_df = ingest_feed(spark, feed_dir, log.path, FIRST_RUN).select(
            *COUNT_COLUMNS
        )
        assert_same_rows(metrics_df, [(1, 3, 1, 1), (0, 1, 1, 1)])
    assert_same_rows(log.read().select("event_id"), [("a",), ("b",)])


def test_ingest_does_not_read_existing_event_files(spark, log, feed_dir):
    ingest_feed(spark, feed_dir, log.path, FIRST_RUN)
    for path in list_files(f"{log.path}/events"):
        path.write_text("damaged on purpose for the test")
    write_file(feed_dir / "2025-02-03/events.jsonl", feed_line("a"), feed_line("c"))
    metrics_df = ingest_feed(
        spark, feed_dir, log.path, SECOND_RUN, since=date(2025, 2, 3)
    )
    assert_same_rows(metrics_df.select(*COUNT_COLUMNS), [(0, 0, 1, 1)])


def test_watermarks_do_not_advance_past_in_progress_ingestion(
    spark, log, warehouse, tmp_path
):
    def append_order(order_id: str, ingested_at) -> None:
        log.append(
            events(spark, event("order", {"id": order_id}, ingested_at=ingested_at))
        )

    append_order("earlier", FIRST_RUN)
    with log.ingesting(SECOND_RUN):
        append_order("first half", SECOND_RUN)
        assert (
            run_incremental(log, warehouse, tmp_path / "csv")["fact_orders"].inserted
            == 1
        )
        append_order("second half", SECOND_RUN)
    assert (
        run_incremental(log, warehouse, tmp_path / "csv")["fact_orders"].inserted == 2
    )


def test_feed_and_history_loaders_preserve_raw_payloads(spark, log, tmp_path):
    numeric_payload = '{"id":12345678.0, "created":1735689600.0,"big": 1234567890123456.789, "far":[1e400]}'
    payloads = [
        numeric_payload,
        '{"a":' * 1500 + "1" + "}" * 1500,
        '{"id": 1, "id": 2}',
    ]
    lines = (
        f'{{"event_id": "{n}", "payload": {text}, "trace": {{"hop": 1.50}}}}'
        for n, text in enumerate(payloads)
    )
    write_file(tmp_path / "feed/2025-02-01/events.jsonl", *lines)
    write_file(tmp_path / "exports/orders_2023.json", f"[{' , '.join(payloads)}]")
    ingest_feed(spark, tmp_path / "feed", log.path)
    load_history(spark, tmp_path / "exports", log.path)
    expected = [
        (text, extra_fields)
        for text in payloads
        for extra_fields in ('{"trace":{"hop": 1.50}}', None)
    ]
    assert_same_rows(log.read().select("payload", "other_members"), expected)
    assert_same_rows(
        normalize(log.read(), ORDER).select("order_id", "created_at"),
        [("12345678", utc_datetime("2025-01-01"))],
    )


def test_each_export_is_fully_loaded_or_quarantined_with_source_path(
    spark, log, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "64")
    root = tmp_path / "exports [a]"
    orders_json = json.dumps(
        [{"id": n, "note": "}é"} for n in range(30)], ensure_ascii=False
    )
    valid = {
        "_old": orders_json,
        "_old/.older/b c+%20é": '[{"id": "x"}]',
        "marked": chr(0xFEFF) + '[{"id": "y"}]',
    }
    invalid = {
        "empty": "",
        "cut": orders_json[:-1],
        "extra": orders_json + "}",
        "object": "{}",
    }
    for subdir, text in (valid | invalid).items():
        (root / subdir).mkdir(parents=True)
        (root / subdir / "orders_2023.json").write_text(text, encoding="utf-8")

    def get_export_uri(subdir: str) -> str:
        return f"file:{root}/{subdir}/orders_2023.json"

    metrics_df = load_history(spark, root, log.path).select(
        "source_name", "rejected_count", "inserted_count"
    )
    expected = [
        (get_export_uri(subdir), 0, text.count('"id"'))
        for subdir, text in valid.items()
    ]
    assert_same_rows(
        metrics_df, expected + [(get_export_uri(subdir), 1, 0) for subdir in invalid]
    )
    rejects_df = log.export_rejects.read().select("file_path", "rejected_text")
    assert_same_rows(
        rejects_df, [(get_export_uri(subdir), text) for subdir, text in invalid.items()]
    )


def test_loads_all_records_from_export_larger_than_128_mb(spark, log, tmp_path):
    records = (f'{{"id": {n}, "note": "{"x" * 7000}"}}' for n in range(20_000))
    write_file(tmp_path / "exports/orders_2023.json", f"[{','.join(records)}]")
    assert_same_rows(
        load_history(spark, tmp_path / "exports", log.path).select(*COUNT_COLUMNS),
        [(0, 0, 20_000, 0)],
    )
    assert (
        log.read().where("element_no = get_json_object(payload, '$.id')").count()
        == 20_000
    )


def test_line_order_is_preserved_across_file_splits(spark, log, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines = (feed_line(f"id{n // 60}", payload=n) for n in range(600))
    write_file(tmp_path / "feed/2025-02-01/events.jsonl", *lines)
    ingest_feed(spark, tmp_path / "feed", log.path)
    assert_same_rows(
        log.read().select("payload"), [(str(n),) for n in range(0, 600, 60)]
    )


def test_export_records_are_deduplicated_by_content(spark, log, tmp_path):
    root = tmp_path / "exports"
    record = {
        "id": "é",
        "created_at": None,
        "order_date": "2023-01-01",
        "vendor_id": 0,
        "vendor": "v",
    }
    reformatted_json = json.dumps(
        [record], sort_keys=True, indent=2, ensure_ascii=False
    )
    write_file(
        root / "a/orders_2023.json", json.dumps(["{}", record, {"vendor_id": ""}])
    )
    write_file(root / "b/orders_2023.json", reformatted_json)
    write_file(root / "b/refunds_2023.json", reformatted_json)
    write_file(root / "b/payments_2023.json", reformatted_json[:-1])
    write_file(root / "b/shipments_2023.json", "[]")
    write_file(root / "b/coupons_2023.json", reformatted_json)

    metrics_df = load_history(spark, root, log.path, FIRST_RUN)
    assert_same_rows(
        metrics_df.selectExpr("substring_index(source_name, '/', -2)", *COUNT_COLUMNS),
        [
            ("a/orders_2023.json", 0, 1, 2, 0),
            ("b/orders_2023.json", 0, 0, 0, 1),
            ("b/refunds_2023.json", 0, 0, 1, 0),
            ("b/payments_2023.json", 0, 1, 0, 0),
            ("b/shipments_2023.json", 0, 0, 0, 0),
        ],
    )
    assert_same_rows(
        log.read().select("event_type", "event_time", "vendor", "element_no"),
        [
            ("historical_order", None, "v", 1),
            ("historical_order", "2025-02-08T00:00:00+00:00", "unknown", 2),
            ("historical_refund", None, "v", 0),
        ],
    )

    first_run_rows = to_sorted_rows(log.read())
    load_history(spark, root, log.path, SECOND_RUN)
    assert_same_rows(log.read(), first_run_rows)
    assert_same_rows(
        log.export_rejects.read().select("reason"), [("not_array",), ("not_object",)]
    )


def test_log_reads_prune_partitions(spark, log):
    event_types = [
        "order_created",
        "Order_Created",
        "order_refunded",
        "a/b=" + "c" * 300 + "ORDER",
        "",
        None,
    ]
    days = [
        utc_datetime("2025-01-01 23:59"),
        utc_datetime("2025-01-02"),
        utc_datetime("2025-01-03"),
    ]
    log.append(
        events(
            spark,
            *(
                event(event_type, {}, ingested_at=day)
                for event_type in event_types
                for day in days
            ),
        )
    )

    for event_type in event_types:
        events_df = log.read_type(event_type, date(2025, 1, 2), date(2025, 1, 3))
        assert_same_rows(events_df.select("event_type"), [(event_type,)] * 2)
        assert len(events_df.inputFiles()) == 2
    assert log.read_entity(ORDER, after=days[0], until=days[1]).count() == 4
    assert len(log.read_entity(REFUND, after=days[1]).inputFiles()) == 2
