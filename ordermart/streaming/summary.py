"""Streaming job that maintains the order, payment and refund fact tables and the daily summary."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.entities import ORDER, PAYMENT, REFUND, Entity
from ordermart.jobs.loads import to_fact_rows
from ordermart.jobs.summary import SUMMARY_ENTITIES, upsert_and_restate
from ordermart.operators.union import union_by_name
from ordermart.plans.events import EVENT_ORDER
from ordermart.plans.normalize import read_versions
from ordermart.plans.orders import order_state_agg
from ordermart.sources.scratch import staged
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.runner import StreamRun


def start_daily_summary(
    events: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Keep orders, payments, refunds and ``fact_order_daily`` up to date from raw events.

    Spark holds the current version of every record in its state store and emits those each micro-batch
    updates. The summary is then recomputed for their previous and new dates, however old those are.
    """

    def write_batch(batch: DataFrame) -> None:
        now = datetime.now(UTC)
        with staged(batch, warehouse.spark) as records:
            fact_batches = {
                entity: to_fact_rows(
                    _select_entity_records(records, entity), entity, now
                )
                for entity in SUMMARY_ENTITIES
            }
            upsert_and_restate(warehouse, fact_batches, now)

    return run.each_batch(_current_records(events), write_batch, mode="update")


def _current_records(events: DataFrame) -> DataFrame:
    """Return one row per entity and ID, with the current record in a struct column named after the entity.

    A streaming query supports only one aggregation in update mode, so the three entities share it.
    """

    def read_tagged_versions(entity: Entity) -> DataFrame:
        return read_versions(events, entity).select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.key).alias("record_id"),
            *EVENT_ORDER,
            *_value_columns(entity),
        )

    def latest_version_agg(entity: Entity) -> Column:
        sort_key = F.when(F.col("entity") == entity.name, F.struct(*EVENT_ORDER))
        return F.max_by(F.struct(*_value_columns(entity)), sort_key).alias(entity.name)

    all_versions = union_by_name(*map(read_tagged_versions, SUMMARY_ENTITIES))
    return all_versions.groupBy("entity", "record_id").agg(
        order_state_agg(f"entity = '{ORDER.name}'").alias(ORDER.name),
        latest_version_agg(PAYMENT),
        latest_version_agg(REFUND),
    )


def _select_entity_records(records: DataFrame, entity: Entity) -> DataFrame:
    entity_records = records.where(F.col("entity") == entity.name)
    return entity_records.select(
        F.col("record_id").alias(entity.key), f"{entity.name}.*"
    )


def _value_columns(entity: Entity) -> list[str]:
    return [name for name in entity.record_columns if name != entity.key]
