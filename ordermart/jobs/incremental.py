"""The incremental transform: normalise and load only what was ingested since the last run."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.entities import ENTITIES, Entity
from ordermart.functions.routing import matches_entity, ingested_between
from ordermart.functions.times import from_epoch_micros, utc_or_now
from ordermart.jobs.loads import LoadCounts, to_fact_rows, load_fact, upsert_rows
from ordermart.plans.normalize import normalize
from ordermart.sources.csv_files import CsvLog
from ordermart.sources.progress import HighWaterMark
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import staged
from ordermart.sources.warehouse import Warehouse


def get_change_log(warehouse: Warehouse, csv_dir: str, entity: Entity) -> CsvLog:
    """Return the CSV change log that the entity's batches are appended to."""
    return CsvLog(warehouse.spark, f"{csv_dir}/{entity.name}s", entity.fact.schema)


def run_incremental(
    log: RawLog,
    warehouse: Warehouse,
    csv_dir: str,
    until: datetime | None = None,
    run_time: datetime | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> dict[str, LoadCounts]:
    """Load each entity's events from its high-water mark up to ``until`` and return counts per table.

    Each batch is written to the entity's normalised table, CSV change log and fact table. High-water
    marks advance only after all writes succeed, and only over events from completed ingestions. A
    batch left unfinished by an earlier run is retried first, with the same bounds.
    """
    run_time = utc_or_now(run_time)
    watermarks = {entity: HighWaterMark(warehouse, entity) for entity in entities}
    totals: dict[str, LoadCounts] = defaultdict(LoadCounts)

    def get_latest_ingestion_times(
        upper_bound: datetime | None,
    ) -> dict[Entity, datetime]:
        """Return each entity's latest ``ingested_at`` after its high-water mark, using one shared scan."""
        lower_bounds = {
            entity: watermark.loaded_until() for entity, watermark in watermarks.items()
        }
        conditions = (
            matches_entity(entity) & ingested_between(after, None)
            for entity, after in lower_bounds.items()
        )
        max_exprs = (
            F.max(F.when(condition, F.unix_micros("ingested_at")))
            for condition in conditions
        )
        row = log.read_entities(lower_bounds, upper_bound).agg(*max_exprs).first()
        latest = {
            entity: from_epoch_micros(micros)
            for entity, micros in zip(lower_bounds, row)
            if micros is not None
        }
        # Check completeness after the scan, so that an ingestion that started during it is not missed.
        if latest and (
            complete_until := log.complete_until(max(latest.values()))
        ) < max(latest.values()):
            return get_latest_ingestion_times(complete_until)
        return latest

    def load_batch(entity: Entity, upper_bound: datetime) -> dict[str, LoadCounts]:
        watermarks[entity].begin(upper_bound)
        events_df = log.read_entity(
            entity, watermarks[entity].loaded_until(), upper_bound
        )
        with staged(
            to_fact_rows(normalize(events_df, entity), entity, run_time),
            measure=[entity.key],
        ) as batch_df:
            normalized_counts, fact_counts, _ = run_concurrently(
                log.spark,
                [
                    lambda: upsert_rows(warehouse.table(entity.normalized), batch_df),
                    lambda: load_fact(warehouse, entity, batch_df),
                    lambda: get_change_log(warehouse, csv_dir, entity).append(
                        _batch_name(upper_bound), batch_df
                    ),
                ],
            )
        return {
            entity.normalized.name: normalized_counts,
            entity.fact.name: fact_counts,
        }

    def load_batches(upper_bounds: Mapping[Entity, datetime | None]) -> None:
        pending = {
            entity: upper_bound
            for entity, upper_bound in upper_bounds.items()
            if upper_bound is not None
        }
        for batch_counts in run_concurrently(
            log.spark, [partial(load_batch, *batch) for batch in pending.items()]
        ):
            totals.update(
                {
                    table: totals[table].plus(counts)
                    for table, counts in batch_counts.items()
                }
            )
        for entity, upper_bound in pending.items():
            watermarks[entity].advance(upper_bound)

    load_batches(
        {
            entity: watermark.unfinished_until()
            for entity, watermark in watermarks.items()
        }
    )
    load_batches(get_latest_ingestion_times(until))
    return dict(totals)


def _batch_name(upper_bound: datetime) -> str:
    return f"{upper_bound:%Y%m%dT%H%M%S.%f}Z"
