"""Tests for the nightly run, releasing halted batches, and payload key mapping changes."""

import json
from datetime import date
from pathlib import Path

import pytest

from ordermart.entities import ENTITIES, ORDER, PAYMENT, REFUND, SHIPMENT
from ordermart.jobs.full import rebuild_facts
from ordermart.jobs.key_change import apply_key_mapping_change
from ordermart.jobs.nightly import release_batches, run_nightly
from ordermart.jobs.summary import SUMMARY_ENTITIES, summarize
from ordermart.plans.summary import daily_summary
from ordermart.queries.loads import ADDED_ALIASES, reprocess_alias_change
from ordermart.queries.sql import load_query_sql
from ordermart.schemas import (
    FACT_ORDERS,
    FACT_ORDER_DAILY,
    FACT_REFUNDS,
    HALTED_BATCHES,
)
from ordermart.sources.progress import HighWaterMark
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
from tests.compare import assert_same_rows, connect, to_sorted_rows

NIGHTLY_RUN_TIMES = [
    utc_datetime("2025-02-02"),
    utc_datetime("2025-02-03"),
    utc_datetime("2025-02-04"),
]


def make_order_event(event_id: str, order_id: str, day: int, **payload: object) -> str:
    return feed_line(
        event_id,
        event_time=f"2025-01-{day:02}",
        vendor="v",
        payload={"id": order_id, **payload},
    )


@pytest.fixture
def night(log, warehouse, tmp_path):
    """Write three days of feed files and return a callable that runs the nightly job.

    Day 2's order batch is halted by the quality gate, and day 3 contains a late-arriving payment.
    """
    payment = {"id": "p", "status": "success", "paidAt": "2025-01-01"}
    daily_feeds = [
        [
            make_order_event("1", "a", 1, amount=1, created="2025-01-01"),
            make_order_event("2", "b", 1, amount=2, created="2025-01-02"),
        ],
        [
            make_order_event("3", "a", 2, amount=10),
            make_order_event("4", "b", 2, amount=20),
            make_order_event("5", "c", 2, amount="n/a"),
        ],
        [
            make_order_event("6", "a", 3, amount=100),
            feed_line("7", "payment", vendor="v", payload=payment),
        ],
    ]
    for day, lines in enumerate(daily_feeds, start=1):
        write_file(tmp_path / f"feed/2025-02-{day:02}/events.jsonl", *lines)
    return lambda run_time: run_nightly(
        tmp_path / "feed", log, warehouse, tmp_path / "reports", run_time
    )


def assert_orders(warehouse, **expected_amounts: float | None) -> None:
    assert_same_rows(
        warehouse.read(FACT_ORDERS).select("order_id", "gross_amount"),
        expected_amounts.items(),
    )
    expected_summary = daily_summary(
        *(warehouse.read(entity.fact) for entity in SUMMARY_ENTITIES)
    )
    assert_same_rows(
        warehouse.read(FACT_ORDER_DAILY).drop("_computed_at"), expected_summary
    )


def test_halted_batch_loads_only_on_release_and_preserves_newer_records(
    log, warehouse, night, monkeypatch
):
    for run_time in NIGHTLY_RUN_TIMES:
        report = night(run_time)
    assert_orders(warehouse, a=100.0, b=2.0)
    checks = json.loads(Path(report["path"]).read_text())["checks"]
    assert checks["payment_success_rate_by_vendor"] == [
        {"vendor_id": "v", "success_rate_pct": 100.0}
    ]
    halted = warehouse.read(HALTED_BATCHES).select(
        "entity", "ingest_date", "anomalous_count", "released_at"
    )
    assert_same_rows(halted, [("order", NIGHTLY_RUN_TIMES[1].date(), 1, None)])
    restated = warehouse.read(FACT_ORDER_DAILY).select("report_date", "_computed_at")
    assert_same_rows(
        restated,
        [
            (date(2025, 1, 1), NIGHTLY_RUN_TIMES[2]),
            (date(2025, 1, 2), NIGHTLY_RUN_TIMES[0]),
        ],
    )
    assert log.load_metrics.read().count() == len(
        NIGHTLY_RUN_TIMES
    ), "each folder is read once"

    assert release_batches(
        log, warehouse, [("order", NIGHTLY_RUN_TIMES[0].date())], NIGHTLY_RUN_TIMES[2]
    ).isEmpty()
    fail_once(monkeypatch, Table, "upsert", lambda table: table.spec is HALTED_BATCHES)
    with pytest.raises(Stop):
        release_batches(log, warehouse, run_time=NIGHTLY_RUN_TIMES[2])
    outcomes = release_batches(
        log, warehouse, [("order", NIGHTLY_RUN_TIMES[1].date())], NIGHTLY_RUN_TIMES[2]
    )
    assert_same_rows(
        outcomes,
        [("order", "a", "kept"), ("order", "b", "merged"), ("order", "c", "inserted")],
    )
    assert_orders(warehouse, a=100.0, b=20.0, c=None)

    files_before = list_files(warehouse.path) | list_files(log.path)
    release_batches(log, warehouse)
    night(NIGHTLY_RUN_TIMES[2])
    assert list_files(warehouse.path) | list_files(log.path) == files_before


@pytest.mark.parametrize(
    "step",
    [
        (Table, "upsert", lambda table: table.spec is FACT_ORDERS),
        (HighWaterMark, "advance"),
    ],
    ids=["fact", "mark"],
)
def test_failed_nightly_run_is_recovered_by_next_run(
    warehouse, night, monkeypatch, step
):
    fail_once(monkeypatch, *step)
    with pytest.raises(Stop):
        night(NIGHTLY_RUN_TIMES[0])
    night(NIGHTLY_RUN_TIMES[1])
    assert_orders(warehouse, a=1.0, b=2.0)
    assert {HighWaterMark(warehouse, entity).loaded_until() for entity in ENTITIES} == {
        NIGHTLY_RUN_TIMES[1]
    }


def test_key_mapping_change_corrects_only_affected_records(
    spark, log, warehouse, monkeypatch
):
    log.append(
        events(
            spark,
            event("order", {"id": "same", "amount": 1, "created": "2025-01-01"}),
            event("order", {"id": "o", "grandTotal": 7, "created": "2025-01-02"}),
            event("payment", {"txn": "p", "amount": 7}),
            event(
                "refund", {"order": "o", "amount": 3, "ts": "2025-01-02"}, event_id="r"
            ),
        )
    )
    old_entities = (
        ORDER,
        PAYMENT.with_keys({"payment_id": ["id"]}),
        REFUND.with_keys({"refunded_at": ["refunded_at"]}),
    )
    rebuild_facts(log, warehouse, NIGHTLY_RUN_TIMES[0], old_entities)
    summarize(warehouse, None, NIGHTLY_RUN_TIMES[0])
    new_entities = (
        ORDER.with_keys({"gross_amount": ["amount", "grandTotal"]}),
        PAYMENT,
        REFUND,
        SHIPMENT,
    )
    fail_once(monkeypatch, Table, "upsert", lambda table: table.spec is FACT_REFUNDS)
    with pytest.raises(Stop):
        apply_key_mapping_change(log, warehouse, new_entities, NIGHTLY_RUN_TIMES[1])
    corrections = to_sorted_rows(
        apply_key_mapping_change(log, warehouse, new_entities, NIGHTLY_RUN_TIMES[1])
    )

    ((derived_id,),) = to_sorted_rows(warehouse.read(FACT_REFUNDS).select("refund_id"))
    assert set(corrections) == {
        ("order", "o", "updated", None, 7.0),
        ("payment", "p", "inserted", None, 7.0),
        ("refund", derived_id, "inserted", None, 3.0),
        ("refund", "r", "removed", 3.0, None),
    }
    assert_orders(warehouse, same=1.0, o=7.0)
    assert_same_rows(
        warehouse.read(FACT_ORDER_DAILY).select("net_revenue", "_computed_at"),
        zip((1.0, 4.0), NIGHTLY_RUN_TIMES),
    )
    files_before = list_files(warehouse.path)
    assert_same_rows(
        apply_key_mapping_change(log, warehouse, new_entities, NIGHTLY_RUN_TIMES[2]),
        corrections,
    )
    assert list_files(warehouse.path) == files_before


def test_corrections_match_diff_of_old_and_new_sql_builds(spark, shop_dir, tmp_path):
    def build_records(mapping_clause: str) -> dict[tuple, dict]:
        (tmp_path / "field_keys.sql").write_text(
            f"FROM ({load_query_sql('field_keys')}) {mapping_clause}"
        )
        with connect(shop_dir) as connection:
            return {
                (entity.name, row[entity.key]): row
                for entity in ENTITIES
                for query_name in [
                    (
                        "fold_order_versions"
                        if entity is ORDER
                        else f"normalize_{entity.name}s"
                    )
                ]
                for row in connection.sql(load_query_sql(query_name, tmp_path))
                .to_arrow_table()
                .to_pylist()
            }

    def get_amount(record: dict) -> float | None:
        return record.get("amount", record.get("gross_amount"))

    old = build_records(f"WHERE source_key NOT IN {ADDED_ALIASES}")
    new = build_records("UNION ALL VALUES ('order', 'amount', 'grandTotal', 99)")
    outcomes = {
        (True, True): "updated",
        (True, False): "removed",
        (False, True): "inserted",
    }
    expected = [
        (
            *key,
            outcomes[key in old, key in new],
            get_amount(old.get(key, {})),
            get_amount(new.get(key, {})),
        )
        for key in old | new
        if old.get(key) != new.get(key)
    ]
    assert {row[2] for row in expected} == set(outcomes.values())
    assert_same_rows(reprocess_alias_change(spark, shop_dir), expected)
