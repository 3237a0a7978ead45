"""The nightly pipeline, from feed ingestion to the quality report, and the release of halted batches."""

import logging
from collections.abc import Collection, Mapping
from contextlib import ExitStack
from datetime import date, datetime, timedelta
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.entities import ENTITIES, ORDER, Entity
from ordermart.functions.times import (
    day_number,
    from_epoch_micros,
    utc_or_now,
    timestamp_literal,
    to_epoch_micros,
    to_micros,
)
from ordermart.jobs.gated import (
    evaluate_batches,
    validate_events,
    get_latest_passing_records,
)
from ordermart.jobs.ingest import ingest_new_folders
from ordermart.jobs.loads import to_fact_rows
from ordermart.jobs.quality import write_quality_report
from ordermart.jobs.summary import FactChange, apply_changes_and_restate
from ordermart.operators.joins import (
    prefilter_by_batch_keys,
    find_existing_keys,
    filter_new_rows,
)
from ordermart.operators.merge import IS_STORED
from ordermart.operators.union import union_by_name
from ordermart.plans.events import EVENT_ORDER
from ordermart.plans.normalize import get_latest_versions, read_versions
from ordermart.plans.orders import merge_orders
from ordermart.plans.validation import ANOMALY_THRESHOLD
from ordermart.schemas import HALTED_BATCHES, LOADED_ORDER_EVENTS, RELEASED_RECORDS
from ordermart.sources.progress import HighWaterMark
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import staged
from ordermart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_nightly(
    feed_dir: str,
    log: RawLog,
    warehouse: Warehouse,
    report_dir: str,
    run_time: datetime | None = None,
    threshold: Fraction | float = ANOMALY_THRESHOLD,
) -> dict:
    """Ingest new files from previous days, load batches that pass validation and restate affected dates.

    A batch is one entity's events for one ingestion date, from its high-water mark up to ``run_time``.
    If its anomaly rate exceeds ``threshold``, it is recorded in ``halted_batches`` and withheld until
    ``release_batches`` loads it. High-water marks advance last. An interrupted load is retried first,
    with its original bounds, and rerunning a completed run only rewrites the quality report.

    Writes the quality report and returns its metrics.
    """
    run_time = utc_or_now(run_time)
    watermarks = {entity: HighWaterMark(warehouse, entity) for entity in ENTITIES}

    def load_batches(upper_bounds: Mapping[Entity, datetime]) -> None:
        for entity, until in upper_bounds.items():
            watermarks[entity].begin(until)
        ranges = {
            entity: (watermarks[entity].loaded_until(), until)
            for entity, until in upper_bounds.items()
        }
        _validate_and_load(log, warehouse, ranges, threshold, run_time)
        for entity, until in upper_bounds.items():
            watermarks[entity].advance(until)

    def get_lagging_entities(cutoff: datetime) -> list[Entity]:
        return [
            entity
            for entity, watermark in watermarks.items()
            if (loaded := watermark.loaded_until()) is None or loaded < cutoff
        ]

    if unfinished := {
        entity: until
        for entity, watermark in watermarks.items()
        if (until := watermark.unfinished_until())
    }:
        load_batches(unfinished)
    # Events ingested with a timestamp at or before a high-water mark would never be loaded.
    if get_lagging_entities(run_time) == list(watermarks):
        ingest_new_folders(log, feed_dir, run_time)
    complete_until = log.complete_until(run_time)
    if pending_entities := get_lagging_entities(complete_until):
        load_batches(dict.fromkeys(pending_entities, complete_until))
    return write_quality_report(log, warehouse, report_dir, run_time)


def release_batches(
    log: RawLog,
    warehouse: Warehouse,
    batches: Collection[tuple[str, date]] | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load halted batches after review, selected by entity and ingestion date (all by default).

    Returns each record's outcome: ``inserted`` for a new key, ``merged`` for an existing order unless
    a later event for it has since been loaded, and ``kept`` for every other existing record.
    Previously released batches are skipped, and the high-water marks are not changed.
    """
    spark, run_time = log.spark, utc_or_now(run_time)
    run_ts = timestamp_literal(run_time)
    halted_table = warehouse.table(HALTED_BATCHES)
    pending_df = halted_table.read().where(F.isnull("released_at"))
    if batches is not None:
        pending_df = pending_df.where(
            F.concat_ws(" ", "entity", "ingest_date").isin(
                [f"{name} {day}" for name, day in batches]
            )
        )
    # Safe to collect: at most one row per entity, run and calendar day.
    pending_batches = pending_df.select(
        "entity",
        "ingest_date",
        *map(F.unix_micros, ("ingested_after", "ingested_until")),
    ).collect()

    with ExitStack() as stack:

        def classify_records(entity: Entity) -> DataFrame:
            event_dfs = (
                _read_batch_events(log, entity, *batch[1:])
                for batch in pending_batches
                if batch.entity == entity.name
            )
            staging_context = staged(
                get_latest_versions(
                    read_versions(union_by_name(*event_dfs), entity), entity
                ),
                measure=[entity.key],
            )
            return stack.enter_context(
                staged(
                    _with_outcomes(
                        warehouse, entity, stack.enter_context(staging_context)
                    )
                )
            )

        if entities := [
            entity
            for entity in ENTITIES
            if any(batch.entity == entity.name for batch in pending_batches)
        ]:
            classified_dfs = dict(
                zip(
                    entities,
                    run_concurrently(
                        spark,
                        [partial(classify_records, entity) for entity in entities],
                    ),
                )
            )
            outcome_dfs = (
                df.select(run_ts, F.lit(entity.name), entity.key, "outcome").toDF(
                    *RELEASED_RECORDS.column_names
                )
                for entity, df in classified_dfs.items()
            )
            # An interrupted run may have loaded some records already, so keep the outcomes recorded first.
            released_table = warehouse.table(RELEASED_RECORDS)
            released_table.append(
                filter_new_rows(
                    union_by_name(*outcome_dfs),
                    released_table.read(),
                    RELEASED_RECORDS.key,
                )
            )
            records_to_load = {
                entity: df.where("outcome <> 'kept'")
                for entity, df in classified_dfs.items()
            }
            _load_records(warehouse, records_to_load, run_time)
            halted_table.upsert(pending_df.withColumn("released_at", run_ts))
    return (
        warehouse.read(RELEASED_RECORDS)
        .where(F.col("released_at") == run_ts)
        .drop("released_at")
    )


def _validate_and_load(
    log: RawLog,
    warehouse: Warehouse,
    ranges: Mapping[Entity, tuple[datetime | None, datetime]],
    threshold: Fraction | float,
    run_time: datetime,
) -> None:
    with ExitStack() as stack:

        def validate_entity(entity: Entity) -> tuple[DataFrame, DataFrame]:
            after, until = ranges[entity]
            records_df = stack.enter_context(
                staged(validate_events(log.read_entity(entity, after, until), entity))
            )
            batch_status_df = evaluate_batches(
                records_df, entity, threshold
            ).withColumns(
                {
                    name: F.timestamp_micros(
                        F.lit(timestamp and to_epoch_micros(timestamp)).cast("long")
                    )
                    for name, timestamp in (
                        ("ingested_after", after),
                        ("ingested_until", until),
                        ("released_at", None),
                    )
                }
            )
            staging_context = staged(
                get_latest_passing_records(records_df, batch_status_df, entity),
                measure=[entity.key],
            )
            return stack.enter_context(staging_context), batch_status_df

        latest_dfs, batch_status_dfs = zip(
            *run_concurrently(
                log.spark, [partial(validate_entity, entity) for entity in ranges]
            )
        )
        if halted_count := warehouse.table(HALTED_BATCHES).upsert(
            union_by_name(*batch_status_dfs).where("halted").drop("halted")
        ):
            logger.warning(
                "%d batches were halted; see the table %s",
                halted_count,
                HALTED_BATCHES.name,
            )
        _load_records(warehouse, dict(zip(ranges, latest_dfs)), run_time)


def _load_records(
    warehouse: Warehouse,
    records_by_entity: Mapping[Entity, DataFrame],
    run_time: datetime,
) -> None:
    """Merge orders, append rows with new keys for other entities, and restate the affected dates."""
    with ExitStack() as stack:

        def build_fact_change(entity: Entity) -> FactChange:
            batch_df = to_fact_rows(records_by_entity[entity], entity, run_time)
            existing_df = warehouse.read(entity.fact)
            if entity is not ORDER:
                return FactChange(
                    stack.enter_context(
                        staged(filter_new_rows(batch_df, existing_df, [entity.key]))
                    ),
                    are_new=True,
                )
            warehouse.table(LOADED_ORDER_EVENTS).append(
                records_by_entity[entity].select(*LOADED_ORDER_EVENTS.column_names)
            )
            return FactChange(
                stack.enter_context(
                    staged(merge_orders(existing_df, batch_df).drop(IS_STORED))
                )
            )

        changes = run_concurrently(
            warehouse.spark,
            [partial(build_fact_change, entity) for entity in records_by_entity],
        )
        apply_changes_and_restate(
            warehouse, dict(zip(records_by_entity, changes)), run_time
        )


def _read_batch_events(
    log: RawLog,
    entity: Entity,
    ingest_date: date,
    after_micros: int | None,
    until_micros: int,
) -> DataFrame:
    """Read the entity's events for one ingestion date, limited to a run's ingestion time range."""
    day_start_micros = day_number(ingest_date) * to_micros(timedelta(days=1))
    lower_bound = (
        day_start_micros - 1
        if after_micros is None
        else max(day_start_micros - 1, after_micros)
    )
    upper_bound = min(day_start_micros + to_micros(timedelta(days=1)) - 1, until_micros)
    return log.read_entity(
        entity, from_epoch_micros(lower_bound), from_epoch_micros(upper_bound)
    )


def _with_outcomes(
    warehouse: Warehouse, entity: Entity, records_df: DataFrame
) -> DataFrame:
    existing_df = find_existing_keys(
        warehouse.read(entity.fact), records_df, [entity.key]
    ).withColumn(IS_STORED, F.lit(True))
    joined_df = records_df.join(existing_df.hint("merge"), entity.key, "left")
    outcome = F.when(F.isnull(IS_STORED), "inserted")
    if entity is ORDER:
        sort_key = F.struct(*EVENT_ORDER)
        loaded_df = prefilter_by_batch_keys(
            warehouse.read(LOADED_ORDER_EVENTS), records_df, ["order_id"]
        )
        joined_df = joined_df.join(
            loaded_df.groupBy("order_id").agg(F.max(sort_key).alias("latest")),
            "order_id",
            "left",
        )
        outcome = outcome.when(
            F.isnull("latest") | (F.col("latest") <= sort_key), "merged"
        )
    return joined_df.select(
        *entity.record_columns, *EVENT_ORDER, outcome.otherwise("kept").alias("outcome")
    )
