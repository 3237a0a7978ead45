"""Load with a data quality gate that keeps batches with too many anomalies out of the warehouse."""

import logging
from contextlib import ExitStack
from datetime import datetime
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.entities import ENTITIES, Entity
from ordermart.functions.money import coalesce_zero
from ordermart.functions.times import utc_or_now, utc_date
from ordermart.jobs.loads import to_fact_rows, load_fact
from ordermart.operators.union import union_by_name
from ordermart.plans.events import EVENT_ORDER
from ordermart.plans.normalize import get_latest_versions, read_records
from ordermart.plans.validation import (
    ANOMALY_THRESHOLD,
    exceeds_threshold,
    is_anomalous,
)
from ordermart.schemas import LOAD_ALERTS, LOAD_AUDIT
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import checkpointed, staged
from ordermart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_gated_load(
    log: RawLog,
    warehouse: Warehouse,
    threshold: Fraction | float = ANOMALY_THRESHOLD,
    run_time: datetime | None = None,
) -> DataFrame:
    """Validate the full log, load the batches that pass and return the stored audit table.

    A batch is one entity's events for one ingestion date. If its anomaly rate exceeds ``threshold``,
    it is halted and recorded in ``load_alerts``. Other batches are unaffected.
    """
    spark, run_time = log.spark, utc_or_now(run_time)
    with ExitStack() as stack:

        def validate_entity(entity: Entity) -> tuple[DataFrame, DataFrame]:
            records_df = stack.enter_context(
                staged(validate_events(log.read_entity(entity), entity))
            )
            return records_df, checkpointed(
                evaluate_batches(records_df, entity, threshold)
            )

        def load_entity(
            entity: Entity, records_df: DataFrame, batch_status_df: DataFrame
        ) -> DataFrame:
            latest_df = stack.enter_context(
                staged(get_latest_passing_records(records_df, batch_status_df, entity))
            )
            load_fact(warehouse, entity, to_fact_rows(latest_df, entity, run_time))
            return batch_status_df.join(
                latest_df.groupBy("ingest_date").count(), "ingest_date", "left"
            ).select(
                *batch_status_df.columns, coalesce_zero("count").alias("loaded_count")
            )

        validation_results = run_concurrently(
            spark, [partial(validate_entity, entity) for entity in ENTITIES]
        )
        audit_dfs = run_concurrently(
            spark,
            [
                partial(load_entity, entity, *result)
                for entity, result in zip(ENTITIES, validation_results)
            ],
        )
        warehouse.table(LOAD_AUDIT).upsert(union_by_name(*audit_dfs))

    audit_df = warehouse.read(LOAD_AUDIT)
    alerts_df = audit_df.where("halted").select(*LOAD_ALERTS.column_names)
    if halted_count := warehouse.table(LOAD_ALERTS).upsert(alerts_df):
        logger.warning(
            "%d batches were halted; see the table %s", halted_count, LOAD_ALERTS.name
        )
    return audit_df


def validate_events(events_df: DataFrame, entity: Entity) -> DataFrame:
    """Return each event as a record together with its ``anomalous`` flag, so payloads are parsed only once."""
    return read_records(events_df, entity, is_anomalous(entity)).select(
        *entity.record_columns,
        *EVENT_ORDER,
        "anomalous",
        utc_date("ingested_at").alias("ingest_date"),
    )


def get_latest_passing_records(
    df: DataFrame, batch_status_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the latest record per key from the batches that passed validation."""
    # Small enough to broadcast: one row per calendar day.
    passed_df = F.broadcast(batch_status_df.where("NOT halted").select("ingest_date"))
    return get_latest_versions(
        df.join(passed_df, "ingest_date", "left_semi").dropna(subset=[entity.key]),
        entity,
    )


def evaluate_batches(
    df: DataFrame, entity: Entity, threshold: Fraction | float
) -> DataFrame:
    """Return the event count, anomaly count and ``halted`` flag for each ingestion date."""
    return df.groupBy(F.lit(entity.name).alias("entity"), "ingest_date").agg(
        F.count("*").alias("event_count"),
        F.count_if("anomalous").alias("anomalous_count"),
        exceeds_threshold(F.count_if("anomalous"), F.count("*"), threshold).alias(
            "halted"
        ),
    )
