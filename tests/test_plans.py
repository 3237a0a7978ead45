"""Test the physical plan properties that determine how the jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from ordermart.operators.joins import filter_new_rows
from ordermart.plans.summary import daily_summary
from ordermart.queries.catalogue import QUERIES
from ordermart.schemas import FACT_ORDERS, FACT_PAYMENTS, FACT_REFUNDS
from ordermart.sources.raw_log import RawLog
from ordermart.sources.snapshot import read_tables
from tests.builders import utc_datetime, event, events


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "normalize_orders",
        "normalize_payments",
        "normalize_refunds",
        "normalize_shipments",
        "fold_order_versions",
        "order_line_items",
        "preload_validation",
    ],
)
def test_payloads_are_parsed_once_on_jvm_with_single_shuffle(
    spark, shop_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, shop_dir))
    assert (
        plan.count("parseJson(")
        == plan.count("FileScan")
        == plan.count("Exchange")
        == 1
    )
    assert "Python" not in plan


def test_hot_key_is_deduplicated_before_shuffle(spark, shop_dir, plan_of):
    plan = plan_of(QUERIES["normalize_orders"](spark, shop_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_single_day_summary_pushes_down_date_filter_and_avoids_joins(
    spark, shop_dir, plan_of
):
    facts = read_tables(spark, shop_dir, FACT_ORDERS, FACT_PAYMENTS, FACT_REFUNDS)
    plan = plan_of(daily_summary(*facts, [date(2024, 10, 18)]))
    for time_col in ("created_at", "attempted_at", "refunded_at"):
        assert (
            f"GreaterThanOrEqual({time_col}," in plan
            and f"LessThan({time_col}," in plan
        )
    assert plan.count("Exchange") == 1 and "Join" not in plan and "order_id" not in plan


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_batch_is_broadcast_only_below_size_limit(
    spark, plan_of, as_if_large, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("ordermart.operators.joins.BROADCAST_BYTES", limit)
    new_rows = filter_new_rows(spark.range(100), spark.range(10, 1000), ["id"])
    assert ("BroadcastExchange" in plan_of(new_rows)) == is_broadcast
    assert new_rows.count() == 10


def test_queries_on_live_log_prune_partitions(spark, tmp_path, plan_of):
    types = ("order", "payment", "refund", "shipment", "heartbeat")
    days = ("2025-01-02", "2025-01-25", "2025-01-28")
    log = RawLog(spark, str(tmp_path / "events_raw"))
    log.append(
        events(
            spark,
            *(
                event(name, {}, ingested_at=utc_datetime(day))
                for name in types
                for day in days
            ),
        )
    )
    for name, file_count in {
        "incremental_extract": 5,
        **{f"normalize_{name}s": 3 for name in types[:4]},
    }.items():
        result = QUERIES[name](spark, str(tmp_path))
        assert len(result.inputFiles()) == file_count
        assert re.search(r"PartitionFilters: \[[^]]*type_folder", plan_of(result))


def test_deep_payload_probe_filters_before_shuffle(
    spark, shop_dir, plan_of, monkeypatch
):
    probe_dfs = []
    monkeypatch.setattr(
        "ordermart.operators.flatten.checkpointed",
        lambda df: probe_dfs.append(df) or df.limit(0),
    )
    assert plan_of(QUERIES["flatten_payloads"](spark, shop_dir)).count("Exchange") == 1
    probe_plan = plan_of(probe_dfs[0])
    assert probe_plan.index("Exchange") < probe_plan.index("regexp_extract_all")
