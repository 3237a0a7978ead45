"""Streaming jobs that monitor payments and refunds.

None of them uses a watermark, because events can arrive days late and history can be backfilled at any time.
"""

import math
from datetime import timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.entities import ORDER, PAYMENT, REFUND
from ordermart.functions.times import collect_distinct_dates, is_on_dates, to_micros
from ordermart.operators.dedupe import deduplicate_stream
from ordermart.operators.joins import broadcast_if_small, skew_join, find_existing_keys
from ordermart.operators.union import union_by_name
from ordermart.plans.events import read_events
from ordermart.plans.payments import (
    PAYMENT_WINDOW,
    failure_windows,
    match_first_payments,
)
from ordermart.schemas import (
    BOOLEAN,
    DOUBLE,
    FACT_ORDERS,
    LONG,
    STRING,
    TIMESTAMP,
    TableSpec,
    columns,
)
from ordermart.sources.scratch import staged
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.runner import StreamRun

PAYMENT_WINDOWS = TableSpec(
    "payment_windows",
    columns(
        window_start=TIMESTAMP,
        payment_method=STRING,
        attempt_count=LONG,
        success_count=LONG,
        failed_count=LONG,
        failure_rate=DOUBLE,
    ),
    key=("window_start", "payment_method"),
    sort_by=("window_start",),
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    columns(
        order_id=STRING,
        created_at=TIMESTAMP,
        payment_id=STRING,
        paid_at=TIMESTAMP,
        is_unpaid=BOOLEAN,
    ),
    key=("order_id", "created_at"),
    sort_by=("created_at",),
)

ORPHAN_REFUNDS = TableSpec(
    "orphan_refunds",
    columns(
        event_id=STRING,
        ingested_at=TIMESTAMP,
        vendor=STRING,
        order_id=STRING,
        amount=DOUBLE,
        refunded_at=TIMESTAMP,
    ),
    key=("event_id", "ingested_at"),
)

# State tables for payment matching and orphan refunds. A replayed micro-batch may append harmless duplicates.
_SEEN_SUCCESSES = TableSpec(
    "order_payments_seen",
    columns(order_id=STRING, payment_id=STRING, attempted_at=TIMESTAMP),
    key=("order_id",),
    sort_by=("attempted_at",),
)
_SEEN_ORDERS = TableSpec(
    "orphan_refunds_seen", columns(order_id=STRING), key=("order_id",)
)


def start_failure_windows(
    events: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain sliding-window failure rates per payment method in ``payment_windows``, to detect outages."""
    dedupe_columns = ["payment_id", "attempted_at", "status", "payment_method"]
    payments = read_events(events, PAYMENT, *dedupe_columns).select(*dedupe_columns)
    attempts = deduplicate_stream(
        payments.dropna(subset=["payment_id", "attempted_at"])
    )
    return run.upsert_changes(
        failure_windows(attempts), warehouse.table(PAYMENT_WINDOWS)
    )


def start_payment_matching(
    events: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    window: timedelta = PAYMENT_WINDOW,
) -> StreamingQuery:
    """Track in ``order_payments`` whether each order was paid within ``window`` of its creation.

    A stream-stream outer join would not emit unpaid orders until the watermark passed, and would then miss
    late payments. Instead, both sides are persisted in tables and each micro-batch rematches the affected rows.
    Time is bucketed into periods of length ``window``, so a hot order's other dates are not reprocessed. Both
    tables are clustered by time, and a micro-batch reads only the dates around its own events.
    """
    matches_table = warehouse.table(ORDER_PAYMENTS)
    state_table = warehouse.table(_SEEN_SUCCESSES)
    creation_columns = ORDER_PAYMENTS.key
    success_columns = _SEEN_SUCCESSES.column_names

    def match_batch(batch: DataFrame) -> None:
        with staged(batch.distinct(), warehouse.spark) as arrivals:
            new_creations = arrivals.select(*creation_columns).dropna()
            new_successes = arrivals.select(*success_columns).dropna()
            # A payment can match orders created in the same or the previous period. Rematching
            # those orders also requires the payments from the next period.
            prune = partial(
                _filter_near_arrivals,
                arrivals,
                window,
                collect_distinct_dates(arrivals, _arrival_time()),
            )
            creations = prune(
                matches_table.read().select(*creation_columns), "created_at", [-1, 0]
            )
            successes = prune(state_table.read(), "attempted_at", [-1, 0, 1])
            matches_table.upsert(
                match_first_payments(
                    union_by_name(creations, new_creations).distinct(),
                    union_by_name(successes, new_successes).distinct(),
                    window,
                )
            )
            state_table.append(new_successes)

    payments = read_events(events, PAYMENT, *success_columns, "status").where(
        "status = 'success'"
    )
    return run.each_batch(
        union_by_name(
            _order_creations(events), payments.select(*success_columns).dropna()
        ),
        match_batch,
    )


def start_orphan_refunds(
    events: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Track refund events with no matching order in ``orphan_refunds``, removing them when the order arrives.

    Each refund is checked against all known orders once, on arrival. After that it is only
    compared with each micro-batch's new orders, and is not rewritten.
    """
    orphans_table = warehouse.table(ORPHAN_REFUNDS)
    state_table = warehouse.table(_SEEN_ORDERS)

    def update_orphans(batch: DataFrame) -> None:
        with staged(batch.distinct(), warehouse.spark) as deduped_batch:
            new_orders = deduped_batch.where("role = 'creation'").select("order_id")
            unmatched = deduped_batch.where("role = 'refund'").drop("role")
            state_table.append(new_orders)
            if not unmatched.isEmpty():
                order_ids = union_by_name(
                    warehouse.read(FACT_ORDERS), state_table.read()
                )
                known_ids = find_existing_keys(
                    order_ids, unmatched, ["order_id"]
                ).withColumn("is_known", F.lit(True))
                unmatched = (
                    skew_join(unmatched, known_ids, "order_id")
                    .where("is_known IS NULL")
                    .drop("is_known")
                )
            resolved = orphans_table.read().join(
                broadcast_if_small(new_orders), "order_id", "left_semi"
            )
            orphans_table.upsert(unmatched, clear=resolved)

    refunds = read_events(events, REFUND, "order_id", "amount", "refunded_at")
    refunds_and_orders = union_by_name(
        refunds.selectExpr(*ORPHAN_REFUNDS.column_names, "'refund' AS role"),
        _order_creations(events).selectExpr("order_id", "'creation' AS role"),
    )
    return run.each_batch(refunds_and_orders, update_orphans)


def _order_creations(events: DataFrame) -> DataFrame:
    order_events = read_events(events, ORDER, "order_id", "created_at")
    return order_events.select("order_id", "created_at").dropna()


def _arrival_time() -> Column:
    return F.coalesce("created_at", "attempted_at")


def _filter_near_arrivals(
    arrivals: DataFrame,
    period: timedelta,
    days: list[np.datetime64],
    rows: DataFrame,
    time: str,
    offsets: list[int],
) -> DataFrame:
    """Return the ``rows`` whose ``time`` bucket is at one of ``offsets`` from an arrival for the same order.

    ``days`` holds the event dates of ``arrivals``. Dates more than two periods away from them are not read.
    """

    def to_bucket(timestamp: Column | str) -> Column:
        return F.floor(F.unix_micros(timestamp) / to_micros(period))

    margin = math.ceil(2 * period / timedelta(days=1))
    candidates = rows.where(
        is_on_dates(
            time,
            [day + offset for day in days for offset in range(-margin, margin + 1)],
        )
    )
    buckets = F.explode(
        F.array(*(to_bucket(_arrival_time()) + offset for offset in offsets))
    ).alias("period_no")
    affected_keys = broadcast_if_small(arrivals.select("order_id", buckets).distinct())
    bucketed_rows = candidates.withColumn("period_no", to_bucket(time))
    return bucketed_rows.join(
        affected_keys, ["order_id", "period_no"], "left_semi"
    ).drop("period_no")
