import inspect
import json

import pyarrow.parquet as pq
import pytest

from ordermart import cli
from ordermart.schemas import STAGED_ORDERS
from tests.builders import utc_datetime, feed_line, make_df, write_file


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that defaults each required path option to ``tmp_path / <option name>``."""

    def run_command(name: str, *extra_args: str) -> str:
        handler = getattr(cli, name.replace("-", "_"))
        _, *parameters = inspect.signature(handler).parameters.values()
        required_options = [
            p.name.replace("_", "-") for p in parameters if p.default is p.empty
        ]
        missing_options = set(required_options) - {
            arg[2:].partition("=")[0] for arg in extra_args
        }
        cli.main(
            [
                name,
                *(f"--{option}={tmp_path / option}" for option in missing_options),
                *extra_args,
            ],
            spark,
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture(autouse=True)
def deliveries(spark, tmp_path):
    historical_order = {
        "id": "o",
        "cust_id": "c",
        "amount": 2,
        "currency": "USD",
        "order_date": "2023-05-05",
    }
    payment = {
        "id": "p",
        "order": "o",
        "status": "SUCCESS",
        "paidAt": "2023-05-05 10:00",
    }
    correction = {
        "row_id": 1,
        "order_id": "o",
        "status": "paid",
        "created_at": utc_datetime("2023-05-06"),
    }
    write_file(tmp_path / "exports/orders_2023.json", json.dumps([historical_order]))
    write_file(
        tmp_path / "feed/2025-02-01/events.jsonl",
        feed_line("e", "payment", payload=payment),
    )
    write_file(tmp_path / "rates", "date,USDNGN", "2023-05-01,900")
    make_df(spark, STAGED_ORDERS, correction).write.parquet(str(tmp_path / "staged"))


def test_daily_warehouse_workflow_end_to_end(run, tmp_path):
    assert len(json.loads(run("create-tables"))["created"]) == 8
    assert "orders_2023.json" in run("load-history")
    assert "2025-02-01" in run("ingest-feed", "--run-time=2025-02-02T00:00")
    assert json.loads(run("transform"))["fact_payments"] == {
        "inserted": 1,
        "updated": 0,
    }
    assert json.loads(run("summarize", "--run-date=2023-05-06")) == {"rows": 1}
    assert json.loads(run("check-quality"))["checks"]["late_refunds"] == 0
    assert json.loads(run("refresh-dimensions"))["dim_customer"] == 1
    assert "1800.0" in run("convert-orders")
    assert "|2.0" in run("sql", "--statement=SELECT net_revenue FROM fact_order_daily")
    assert "|paid " in run(
        "query", "--name=order_lifecycle_snapshot", f"--data={tmp_path}/warehouse"
    )
    assert json.loads(run("merge-orders"))["fact_orders"] == {
        "inserted": 0,
        "updated": 1,
    }
    assert json.loads(run("upsert-orders"))["orders_normalized"] == {
        "inserted": 0,
        "updated": 1,
    }
    assert json.loads(run("restate")) == {"restated": ["2023-05-05", "2023-05-06"]}
    assert len(json.loads(run("compact", "--table=fact_orders"))["superseded"]) == 3


def test_streaming_pipeline_loads_feed_into_warehouse(run, tmp_path):
    run("stream-ingest", "--batch-bytes=1000000")
    run("stream-log", "--stream=payment-windows", f"--checkpoint={tmp_path}/windows")
    assert "|4 " in run(
        "sql", "--statement=SELECT sum(success_count) FROM payment_windows"
    )


def test_remaining_jobs_run_after_warehouse_build(run, tmp_path):
    log_arg = f"--log={tmp_path}/warehouse/events_raw"
    run("build")
    assert (
        json.loads(run("reprocess", log_arg, "--all-dates", "--core-keys"))[
            "fact_orders"
        ]["updated"]
        == 1
    )
    assert "true" not in run("gated-load", log_arg, "--threshold=0.1")
    run("enrich-dimensions", log_arg)
    run("dedupe-log", log_arg)
    run("train", "--model=refund-risk", "--before=2024-01-01")
    assert "refund_probability" in run("score", "--model=refund-risk")
    for stream in ("stream-dedupe", "stream-monitor", "stream-merge"):
        run(stream, f"--checkpoint={tmp_path}/{stream}")
    assert "|paid " in run("sql", "--statement=SELECT status FROM fact_orders")
    assert "|false" in run("sql", "--statement=SELECT alert FROM feed_health")


def test_nightly_release_and_change_keys_commands(run, tmp_path):
    invalid_refund = feed_line(
        "x", "refund", payload={"id": "r", "order": "o", "amount": "n/a", "sum": 3}
    )
    write_file(tmp_path / "feed/2025-01-31/events.jsonl", invalid_refund)
    assert (
        json.loads(run("nightly", "--run-time=2025-02-02"))["checks"][
            "refunds_without_orders"
        ]
        == 0
    )
    assert "|inserted" in run("release", "--batches=refund:2025-02-02")
    assert "|inserted" not in run("release", "--batches=all")
    assert "|3.0 " in run("change-keys", '--keys={"refund": {"amount": ["sum"]}}')


def test_reports_and_sketches_run_after_warehouse_build(run, tmp_path):
    run("build")
    for name in (
        "quality_report",
        "approx_active_customers",
        "daily_summary_backfill",
        "stream_order_state",
    ):
        run(
            "query",
            f"--name={name}",
            f"--data={tmp_path}/warehouse",
            f"--output={tmp_path}/{name}",
        )
        assert pq.read_table(tmp_path / name).num_rows > 0
    assert "|1 " in run("count-customers")
    assert "|true" in run("screen-feed", f"--log={tmp_path}/warehouse/events_raw")
    assert list((tmp_path / "warehouse/exports/dim_customer").glob("*.csv"))


def test_missing_path_option_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["transform", "--log=somewhere"])
    assert "--warehouse" in capsys.readouterr().err
