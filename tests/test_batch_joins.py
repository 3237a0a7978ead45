"""Test that large batches are joined on the executors without collecting their keys to the driver."""

import pytest

from ordermart.entities import ORDER
from ordermart.jobs import nightly, summary
from ordermart.operators.joins import find_existing_keys, filter_new_rows
from ordermart.operators.merge import IS_STORED, build_upsert_rows
from ordermart.operators.union import union_by_name
from ordermart.schemas import FACT_ORDER_DAILY, FACT_ORDERS, LOADED_ORDER_EVENTS
from ordermart.sources.scratch import materialize_to_parquet
from tests.builders import make_df
from tests.compare import assert_same_rows

STORED, SHARED, BATCH = 1000, 400, 100_000


def make_orders(spark, start_id: int, count: int):
    ids_df = spark.range(start_id, start_id + count)
    orders_df = ids_df.selectExpr(
        "lpad(string(id), 80, '0') AS order_id", "timestamp(0) AS created_at"
    )
    return materialize_to_parquet(union_by_name(make_df(spark, FACT_ORDERS), orders_df))


@pytest.fixture(scope="module")
def stored(spark):
    return make_orders(spark, 0, STORED)


@pytest.fixture(scope="module")
def batch(spark):
    return make_orders(spark, STORED - SHARED, BATCH)


def test_find_existing_keys_does_not_broadcast_large_batch(stored, batch, capsys):
    existing_keys_df = find_existing_keys(stored, batch, ["order_id"])
    assert sorted(int(key) for (key,) in existing_keys_df.collect()) == list(
        range(STORED - SHARED, STORED)
    )
    existing_keys_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_filter_new_rows_does_not_broadcast_large_batch(stored, batch, capsys):
    counts_df = filter_new_rows(batch, stored, ["order_id"]).groupBy().count()
    assert counts_df.collect() == [(BATCH - SHARED,)]
    counts_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_release_outcome_join_does_not_broadcast_large_batch(
    spark, warehouse, stored, batch, capsys
):
    warehouse.table(FACT_ORDERS).append(stored)
    records_df = union_by_name(batch, make_df(spark, LOADED_ORDER_EVENTS))
    counts_df = (
        nightly._with_outcomes(warehouse, ORDER, records_df).groupBy("outcome").count()
    )
    assert dict(counts_df.collect()) == {"merged": SHARED, "inserted": BATCH - SHARED}
    counts_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_upsert_does_not_broadcast_large_batch(stored, batch, capsys):
    counts_df = build_upsert_rows(stored, batch, "order_id").groupBy(IS_STORED).count()
    assert dict(counts_df.collect()) == {True: SHARED, False: BATCH - SHARED}
    counts_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_daily_restatement_does_not_broadcast_large_batch(
    warehouse, stored, batch, capsys, monkeypatch
):
    original_daily_summary = summary.daily_summary

    def daily_summary_spy(*args):
        summary_df = original_daily_summary(*args)
        summary_df.explain()
        return summary_df

    monkeypatch.setattr(summary, "daily_summary", daily_summary_spy)
    warehouse.table(FACT_ORDERS).append(stored)
    summary.upsert_and_restate(warehouse, {ORDER: batch})
    assert_same_rows(
        warehouse.read(FACT_ORDER_DAILY).select("total_orders"),
        [(STORED + BATCH - SHARED,)],
    )
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "BroadcastExchange" not in plan
