"""Tests for batch job idempotency, failure recovery and side outputs."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermart.entities import ENTITIES, ORDER, PAYMENT
from ordermart.jobs.dimensions import merge_customers, refresh_dimensions
from ordermart.jobs.full import build_warehouse, reprocess_log
from ordermart.jobs.gated import run_gated_load
from ordermart.jobs.incremental import get_change_log, run_incremental
from ordermart.jobs.loads import LoadCounts, merge_staged_orders, upsert_rows
from ordermart.jobs.maintenance import drop_repeats
from ordermart.jobs.quality import read_quality_metrics, write_quality_report
from ordermart.jobs.summary import summarize, summarize_yesterday, upsert_and_restate
from ordermart.schemas import (
    DIM_CUSTOMER,
    DIM_VENDOR,
    FACT_ORDER_DAILY,
    FACT_ORDERS,
    FACT_PAYMENTS,
    FACT_REFUNDS,
    LOAD_ALERTS,
    STAGED_ORDERS,
)
from ordermart.sources.csv_files import CsvLog
from ordermart.sources.progress import HighWaterMark
from ordermart.sources.table import Table
from tests.builders import (
    Stop,
    utc_datetime,
    event,
    events,
    feed_line,
    make_df,
    fail_once,
    write_file,
)
from tests.compare import assert_same_rows

DAY_1 = utc_datetime("2025-01-01")
DAY_2 = utc_datetime("2025-01-02")
DAY_3 = utc_datetime("2025-01-03")


def order(order_id, created_at=DAY_1, **values):
    return {"order_id": order_id, "vendor_id": "v", "created_at": created_at, **values}


@pytest.fixture
def two_days(spark, log):
    """Return a raw log with an order and a payment created on day 1 and updated on day 2."""
    log.append(
        events(
            spark,
            event(
                "order",
                {"id": "o", "cust_id": "c", "amount": 5, "created": "2025-01-01"},
            ),
            event("payment", {"id": "p", "status": "pending"}),
            event("order", {"id": "o", "status": "paid"}, ingested_at=DAY_2),
            event("payment", {"id": "p", "status": "success"}, ingested_at=DAY_2),
        )
    )
    return log


def assert_both_days_loaded(warehouse, csv_dir):
    orders = warehouse.read(FACT_ORDERS).select("customer_id", "status", "gross_amount")
    assert_same_rows(orders, [("c", "paid", None)])
    assert_same_rows(
        warehouse.read(ORDER.normalized).select("customer_id", "status"),
        [(None, "paid")],
    )
    assert_same_rows(warehouse.read(FACT_PAYMENTS).select("status"), [("pending",)])
    assert_same_rows(
        warehouse.read(PAYMENT.normalized).select("status"), [("success",)]
    )
    logged_statuses = (
        get_change_log(warehouse, csv_dir, PAYMENT).read().select("status")
    )
    assert_same_rows(logged_statuses, [("pending",), ("success",)])


def test_incremental_runs_process_each_event_once(two_days, warehouse, tmp_path):
    first_counts = run_incremental(two_days, warehouse, tmp_path / "csv", until=DAY_1)
    second_counts = run_incremental(two_days, warehouse, tmp_path / "csv", until=DAY_3)
    assert set(first_counts.values()) == {LoadCounts(inserted=1)}
    assert (
        second_counts["fact_orders"]
        == second_counts["payments_normalized"]
        == LoadCounts(updated=1)
    )
    assert second_counts["fact_payments"] == LoadCounts()
    assert run_incremental(two_days, warehouse, tmp_path / "csv") == {}
    high_water_marks = [
        HighWaterMark(warehouse, entity).loaded_until() for entity in ENTITIES
    ]
    assert high_water_marks == [DAY_2, DAY_2, None, None]
    assert_both_days_loaded(warehouse, tmp_path / "csv")


@pytest.mark.parametrize(
    "step", [(Table, "append"), (CsvLog, "append"), (HighWaterMark, "advance")]
)
def test_failed_batch_is_retried_with_original_bounds(
    two_days, warehouse, tmp_path, monkeypatch, step
):
    fail_once(monkeypatch, *step)
    with pytest.raises(Stop):
        run_incremental(two_days, warehouse, tmp_path / "csv", until=DAY_1)
    assert HighWaterMark(warehouse, ORDER).loaded_until() is None
    run_incremental(two_days, warehouse, tmp_path / "csv")
    assert_both_days_loaded(warehouse, tmp_path / "csv")


def test_reprocessing_is_idempotent_and_summarizes_previous_day(
    spark, log, warehouse, tmp_path
):
    log.append(
        events(
            spark,
            event("order", {"id": "yesterday", "created": "2025-01-02"}),
            event("order", {"id": "older", "created": "2025-01-01"}),
            event("payment", {"id": "p", "status": "SUCCESS", "paidAt": "2025-01-02"}),
        )
    )
    for expected_inserted in (1, 0):
        counts = reprocess_log(log, warehouse, tmp_path, run_time=DAY_3)
        assert counts["fact_payments"].inserted == expected_inserted
    summary = warehouse.read(FACT_ORDER_DAILY).select(
        "report_date", "successful_payments"
    )
    assert_same_rows(summary, [(DAY_2.date(), 1)])
    assert (tmp_path / "quality_2025-01-03.json").exists()


def test_full_build_can_be_rerun_after_failure(spark, tmp_path, monkeypatch):
    exported_order = {
        "id": "o",
        "cust_id": "c",
        "amount": 5,
        "order_date": "2023-05-05",
    }
    update_event = feed_line(
        "u", event_time="2025-02-01", payload={"id": "o", "status": "paid"}
    )
    write_file(tmp_path / "exports/orders_2023.json", json.dumps([exported_order]))
    write_file(tmp_path / "feed/2025-02-01/events.jsonl", update_event)
    directories = [tmp_path / name for name in ("exports", "feed", "warehouse")]
    fail_once(
        monkeypatch, Table, "overwrite", lambda table: table.spec is FACT_ORDER_DAILY
    )
    with pytest.raises(Stop):
        build_warehouse(spark, *directories, DAY_3)
    warehouse = build_warehouse(spark, *directories, DAY_3)
    assert_same_rows(
        warehouse.read(FACT_ORDERS).select("status", "gross_amount"), [("paid", 5.0)]
    )
    summary = warehouse.read(FACT_ORDER_DAILY).select("report_date", "net_revenue")
    assert_same_rows(summary, [(date(2023, 5, 5), 5.0)])
    assert warehouse.read(DIM_CUSTOMER).count() == 1
    assert all(
        "load_kind=full" in path for path in warehouse.read(FACT_ORDERS).inputFiles()
    )


def test_merge_preserves_insert_only_columns_and_upsert_overwrites_them(
    spark, warehouse
):
    table = warehouse.table(FACT_ORDERS)
    assert merge_staged_orders(warehouse, make_df(spark, STAGED_ORDERS)) == LoadCounts()
    assert table.exists()
    table.append(
        make_df(spark, FACT_ORDERS, order("a", customer_id="old", gross_amount=1.0))
    )
    staged = make_df(
        spark,
        STAGED_ORDERS,
        order("a", row_id=1, customer_id="new"),
        order("b", row_id=2),
    )
    columns = ("order_id", "customer_id", "gross_amount")

    assert merge_staged_orders(warehouse, staged) == LoadCounts(inserted=1, updated=1)
    assert_same_rows(
        table.read().select(*columns), [("a", "old", None), ("b", None, None)]
    )
    assert upsert_rows(table, staged.drop("row_id")) == LoadCounts(updated=2)
    assert_same_rows(
        table.read().select(*columns), [("a", "new", None), ("b", None, None)]
    )


def test_gated_load_halts_only_above_five_percent_anomaly_rate(spark, log, warehouse):
    def make_batch(day, size):
        valid_events = [
            event("payment", {"id": f"{day.day}-{n}"}, ingested_at=day)
            for n in range(size - 1)
        ]
        anomalous_payload = {"id": "both", "amount": "n/a", "method": str(day.day)}
        return [*valid_events, event("payment", anomalous_payload, ingested_at=day)]

    log.append(events(spark, *make_batch(DAY_1, 20), *make_batch(DAY_2, 19)))
    for _ in range(2):
        audit = run_gated_load(log, warehouse).select(
            "ingest_date", "halted", "loaded_count"
        )
    assert_same_rows(audit, [(DAY_1.date(), False, 20), (DAY_2.date(), True, 0)])
    assert_same_rows(warehouse.read(LOAD_ALERTS), [("payment", DAY_2.date(), 19, 1)])
    method_counts = warehouse.read(FACT_PAYMENTS).groupBy("payment_method").count()
    assert_same_rows(method_counts, [(None, 19), ("1", 1)])


def test_nightly_rerun_overwrites_only_its_report_date(spark, warehouse):
    orders = warehouse.table(FACT_ORDERS)
    orders.append(make_df(spark, FACT_ORDERS, order("a"), order("b", DAY_2)))
    summarize(warehouse, None, run_time=DAY_2)
    orders.overwrite(make_df(spark, FACT_ORDERS, order("b", DAY_2, vendor_id="moved")))
    summarize_yesterday(warehouse, run_time=DAY_3)
    assert_same_rows(
        warehouse.read(FACT_ORDER_DAILY).select(
            "report_date", "vendor_id", "net_revenue", "_computed_at"
        ),
        [(DAY_1.date(), "v", None, DAY_2), (DAY_2.date(), "moved", None, DAY_3)],
    )


@pytest.mark.parametrize(
    "stopped", [FACT_ORDER_DAILY, FACT_ORDERS], ids=lambda spec: spec.name
)
def test_retry_removes_stale_summary_when_order_date_changes(
    spark, warehouse, monkeypatch, stopped
):
    warehouse.table(FACT_ORDERS).append(
        make_df(spark, FACT_ORDERS, order("moves"), order("stays", DAY_3))
    )
    summarize(warehouse, None)
    batch = {ORDER: make_df(spark, FACT_ORDERS, order("moves", DAY_2))}
    fail_once(monkeypatch, Table, "upsert", lambda table: table.spec is stopped)
    with pytest.raises(Stop):
        upsert_and_restate(warehouse, batch)
    assert upsert_and_restate(warehouse, batch) == [DAY_1.date(), DAY_2.date()]
    dates = warehouse.read(FACT_ORDER_DAILY).select("report_date")
    assert_same_rows(dates, [(DAY_2.date(),), (DAY_3.date(),)])


def test_quality_report_records_check_errors_and_continues(
    spark, two_days, warehouse, tmp_path, as_if_large
):
    statuses_by_vendor = {
        "good": ["success"],
        "poor": ["success", "failed", "pending", None],
    }
    payments = (
        {"payment_id": "p", "vendor_id": vendor, "status": status}
        for vendor in statuses_by_vendor
        for status in statuses_by_vendor[vendor]
    )
    write_quality_report(two_days, warehouse, tmp_path / "reports", DAY_3)
    warehouse.table(FACT_PAYMENTS).append(make_df(spark, FACT_PAYMENTS, *payments))
    warehouse.table(FACT_REFUNDS).create(origin=str(tmp_path / "gone"))
    write_quality_report(two_days, warehouse, tmp_path / "reports", DAY_3)

    (report_path,) = (tmp_path / "reports").glob("*.json")
    checks = json.loads(report_path.read_text())["checks"]
    assert checks["late_refunds"].startswith("Error:")
    assert checks["paid_orders_without_payment"] == 0
    assert checks["payment_success_rate_by_vendor"] == [
        {"vendor_id": "poor", "success_rate_pct": 25.0},
        {"vendor_id": "good", "success_rate_pct": 100.0},
    ]
    failed_checks = (
        read_quality_metrics(spark, str(report_path))
        .where("figure IS NULL")
        .select("check_name")
    )
    assert_same_rows(failed_checks, [("late_refunds",), ("refunds_without_orders",)])


def test_column_type_mismatch_fails_only_the_dependent_check(
    spark, log, warehouse, tmp_path
):
    spark.sql("SELECT 'o' AS order_id, 'not a time' AS updated_at").write.parquet(
        str(tmp_path / "orders")
    )
    warehouse.table(FACT_ORDERS).create(origin=str(tmp_path / "orders"))
    refunds = (
        {"refund_id": "r", "order_id": order_id} for order_id in ("o", "unknown")
    )
    warehouse.table(FACT_REFUNDS).append(make_df(spark, FACT_REFUNDS, *refunds))
    checks = write_quality_report(log, warehouse, tmp_path / "reports")["checks"]
    assert [name for name, result in checks.items() if isinstance(result, str)] == [
        "late_refunds"
    ]
    assert checks["refunds_without_orders"] == 1


def test_csv_log_appends_multiple_batches_and_skips_existing(spark, tmp_path):
    log = CsvLog(spark, tmp_path, FACT_ORDERS.schema)
    for order_ids, new_batches in (("ab", ["a", "b"]), ("bc", ["c"])):
        assert (
            log.append_batches(
                make_df(spark, FACT_ORDERS, *map(order, order_ids)), F.col("order_id")
            )
            == new_batches
        )
    assert_same_rows(log.read().select("batch", "order_id"), zip("abc", "abc"))


def test_dimensions_are_overwritten_and_exported_unless_empty(
    spark, warehouse, tmp_path
):
    def read_export_lines(name: str) -> list[str]:
        export_dir = Path(tmp_path, "csv", name)
        return [
            line
            for path in export_dir.glob("*.csv")
            for line in path.read_text().splitlines()
        ]

    for customer_id in ("gone", "c"):
        order_row = order(
            "a",
            utc_datetime("2024-03-01 08:15"),
            customer_id=customer_id,
            vendor_id=None,
        )
        warehouse.table(FACT_ORDERS).overwrite(make_df(spark, FACT_ORDERS, order_row))
        row_counts = refresh_dimensions(warehouse, tmp_path / "csv")
    assert row_counts == {
        "dim_date": 1461,
        "dim_customer": 1,
        "dim_vendor": 0,
        "dim_product": 1,
    }
    assert read_export_lines("dim_customer") == [
        "customer_id,first_order_date,customer_name,email,country",
        "c,2024-03-01 08:15:00+00:00,,,",
    ]
    assert (
        read_export_lines("dim_product")[1]
        == "UNKNOWN,Product data not available,N/A,,0.0"
    )
    assert (
        read_export_lines("dim_date")[1] == "2023-01-01,Sunday,52,1,January,1,2023,true"
    )
    assert (
        not read_export_lines("dim_vendor") and not warehouse.table(DIM_VENDOR).exists()
    )

    warehouse.table(FACT_ORDERS).overwrite(make_df(spark, FACT_ORDERS))
    refresh_dimensions(warehouse, tmp_path / "csv")
    assert (
        len(read_export_lines("dim_customer")) == 2
        and warehouse.read(DIM_CUSTOMER).count() == 1
    )


def test_merge_customers_preserves_existing_attributes(spark, warehouse):
    # The customer details are synthetic test data.
    existing_customer = ("c", DAY_2, "Ada", "ada@mail.example", "NG")
    warehouse.table(DIM_CUSTOMER).append(
        spark.createDataFrame([existing_customer], DIM_CUSTOMER.schema)
    )
    for day, outcome in [(DAY_3, "kept"), (DAY_1, "updated"), (None, "kept")]:
        changes = make_df(
            spark, DIM_CUSTOMER, {"customer_id": "c", "first_order_date": day}
        )
        assert_same_rows(merge_customers(warehouse, changes), [("c", outcome)])
    assert_same_rows(
        warehouse.read(DIM_CUSTOMER), [("c", DAY_1, *existing_customer[2:])]
    )


def test_deduplicate_fact_is_idempotent(spark, warehouse):
    duplicate_rows = (
        {"refund_id": "r", "_ingested_at": day} for day in (DAY_1, DAY_2, DAY_2)
    )
    refunds = warehouse.table(FACT_REFUNDS)
    refunds.append(make_df(spark, FACT_REFUNDS, *duplicate_rows))
    for expected_removed in (2, 0):
        assert_same_rows(
            drop_repeats(refunds).select("removed_count"), [(expected_removed,)]
        )
    assert_same_rows(refunds.read().select("_ingested_at"), [(DAY_2,)])
