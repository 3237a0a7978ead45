"""Streaming jobs that keep orders and shipments up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from ordermart.entities import ORDER
from ordermart.operators.merge import IS_STORED, build_upsert_rows, stored
from ordermart.plans.fulfilment import track_shipments
from ordermart.plans.orders import (
    IMMUTABLE_COLUMNS,
    MUTABLE_COLUMNS,
    aggregate_order_state,
    clean_staged_orders,
)
from ordermart.schemas import FACT_ORDERS, LONG, STRING, TIMESTAMP, TableSpec, columns
from ordermart.sources.scratch import staged
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.runner import StreamRun

ORDER_STATE = TableSpec(
    "order_state",
    StructType([FACT_ORDERS.schema[name] for name in ORDER.record_columns]),
    key=("order_id",),
)

SHIPMENT_STATE = TableSpec(
    "shipment_state",
    columns(
        shipment_id=STRING,
        status=STRING,
        status_at=TIMESTAMP,
        dispatched_at=TIMESTAMP,
        delivered_at=TIMESTAMP,
    ),
    key=("shipment_id",),
)

# The orders fact table plus two lineage columns for the merge stream. They record which staged rows
# supplied an order's immutable and mutable columns, and are both null in rows written by other jobs.
_TRACKED_ORDERS = FACT_ORDERS.plus(_first_row_id=LONG, _newest_row_id=LONG)


def start_order_state(
    events: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain each order's aggregated state in ``order_state``. No watermark is used, so late events are kept."""
    return run.upsert_changes(
        aggregate_order_state(events), warehouse.table(ORDER_STATE)
    )


def start_shipment_tracking(
    events: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain each shipment's latest status and milestones in ``shipment_state``."""
    return run.upsert_changes(track_shipments(events), warehouse.table(SHIPMENT_STATE))


def start_order_merge(
    staged_orders: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Upsert staged orders into the orders fact table, never overwriting a newer version with an older one.

    Mutable columns come from the latest version by ``updated_at``, with ties broken by staging order.
    Immutable columns keep their stored values. For orders inserted by this stream, they come from
    the earliest staged row, even if it arrives out of order.
    """
    warehouse.table(FACT_ORDERS).create()
    table = warehouse.table(_TRACKED_ORDERS)
    immutable_columns = (*IMMUTABLE_COLUMNS, "_first_row_id")
    mutable_columns = (*MUTABLE_COLUMNS, "_newest_row_id")
    version_columns = ("updated_at", "_newest_row_id")

    def merge_batch(batch: DataFrame) -> None:
        deduped_orders = (
            clean_staged_orders(batch)
            .withColumns(
                {"_first_row_id": F.col("row_id"), "_newest_row_id": F.col("row_id")}
            )
            .groupBy("order_id")
            .agg(
                F.min_by(F.struct(*immutable_columns), "row_id").alias("first"),
                F.max_by(F.struct(*mutable_columns), F.struct(*version_columns)).alias(
                    "newest"
                ),
            )
            .select("order_id", "first.*", "newest.*")
        )
        is_earlier = F.col("_first_row_id") < stored("_first_row_id")
        is_newer = F.struct(*version_columns) > F.struct(
            *(stored(name).alias(name) for name in version_columns)
        )
        updates = {
            name: F.when(should_update, F.col(name)).otherwise(stored(name))
            for names, should_update in (
                (immutable_columns, is_earlier),
                (mutable_columns, is_newer),
            )
            for name in names
        }
        with staged(deduped_orders) as changes:
            table.upsert(
                build_upsert_rows(table.read(), changes, "order_id", updates).drop(
                    IS_STORED
                )
            )

    return run.each_batch(staged_orders, merge_batch)
