"""Correct the warehouse after a change to the payload key mappings."""

import hashlib
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.entities import Entity, FieldType
from ordermart.functions.times import utc_or_now
from ordermart.jobs.full import get_current_records
from ordermart.jobs.loads import to_fact_rows
from ordermart.jobs.summary import FactChange, apply_changes_and_restate
from ordermart.operators.dedupe import get_current_rows
from ordermart.operators.union import union_by_name
from ordermart.schemas import CORRECTIONS
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import staged
from ordermart.sources.warehouse import Warehouse


def apply_key_mapping_change(
    log: RawLog,
    warehouse: Warehouse,
    entities: Sequence[Entity],
    run_time: datetime | None = None,
) -> DataFrame:
    """Reconcile the fact tables with a rebuild from the log that uses the key mappings of ``entities``.

    Only records that differ are written: ``inserted``, ``updated``, or ``removed`` if the log no longer
    yields their id. The fact tables must therefore have been built from this log alone.

    Returns the corrections. They are persisted first, keyed by a hash of the key mappings, so a
    restart or rerun returns the same ones.
    """
    run_time = utc_or_now(run_time)
    key_mappings = [
        (entity.name, field.name, field.all_keys)
        for entity in entities
        for field in entity.fields
    ]
    mapping_hash = hashlib.sha256(repr(key_mappings).encode()).hexdigest()[:16]

    def build_corrections(entity: Entity, diff_df: DataFrame) -> DataFrame:
        amount_col = next(iter(entity.field_names(FieldType.NUMBER)), None)
        outcome = (
            F.when(F.isnull("old"), "inserted")
            .when(F.isnull("new"), "removed")
            .otherwise("updated")
        )
        amounts = (
            F.col(side)[amount_col] if amount_col else F.lit(None).cast("double")
            for side in ("old", "new")
        )
        return diff_df.select(
            F.lit(mapping_hash), F.lit(entity.name), entity.key, outcome, *amounts
        )

    def build_fact_change(entity: Entity, diff_df: DataFrame) -> FactChange:
        upserts_df = to_fact_rows(
            diff_df.where(F.isnotnull("new")).select("new.*"), entity, run_time
        )
        return FactChange(
            upserts_df, removed=diff_df.where(F.isnull("new")).select(entity.key)
        )

    with ExitStack() as stack:

        def diff_records(entity: Entity) -> tuple[Entity, DataFrame]:
            record = F.struct(*entity.record_columns)
            old_df = get_current_rows(warehouse.read(entity.fact), entity.key).select(
                entity.key, record.alias("old")
            )
            new_df = get_current_records(log, entity).select(
                entity.key, record.alias("new")
            )
            return entity, stack.enter_context(
                staged(old_df.join(new_df, entity.key, "full").where("NOT old <=> new"))
            )

        diffs = run_concurrently(
            log.spark, [partial(diff_records, entity) for entity in entities]
        )
        correction_dfs = (
            build_corrections(*pair).toDF(*CORRECTIONS.column_names) for pair in diffs
        )
        warehouse.table(CORRECTIONS).upsert(union_by_name(*correction_dfs))
        apply_changes_and_restate(
            warehouse,
            {entity: build_fact_change(entity, df) for entity, df in diffs},
            run_time,
        )
    return (
        warehouse.read(CORRECTIONS)
        .where(F.col("key_lists") == mapping_hash)
        .drop("key_lists")
    )
