"""Full loads that build the fact tables, summary and quality report from the raw log or vendor files."""

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ordermart.concurrency import run_concurrently
from ordermart.entities import ENTITIES, ORDER, Entity
from ordermart.functions.times import utc_or_now
from ordermart.jobs.dimensions import refresh_dimensions
from ordermart.jobs.ingest import ingest_feed, load_history
from ordermart.jobs.loads import LoadCounts, to_fact_rows, load_fact
from ordermart.jobs.quality import write_quality_report
from ordermart.jobs.summary import summarize
from ordermart.plans.normalize import normalize
from ordermart.plans.orders import aggregate_order_state
from ordermart.schemas import EVENTS_RAW
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import staged
from ordermart.sources.warehouse import Warehouse


def reprocess_log(
    log: RawLog,
    warehouse: Warehouse,
    report_dir: str,
    report_dates: Collection[date] | Literal["yesterday", "all"] = "yesterday",
    run_time: datetime | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> dict[str, LoadCounts]:
    """Load the full log into the fact tables as one batch, then write the summary and the quality report.

    Returns the load counts per fact table.
    """
    run_time = utc_or_now(run_time)
    if report_dates == "yesterday":
        report_dates = [run_time.date() - timedelta(days=1)]

    def load_entity(entity: Entity) -> LoadCounts:
        records_df = normalize(log.read_entity(entity), entity)
        with staged(
            to_fact_rows(records_df, entity, run_time), measure=[entity.key]
        ) as batch_df:
            return load_fact(warehouse, entity, batch_df)

    warehouse.create_tables()
    counts = run_concurrently(
        log.spark, [partial(load_entity, entity) for entity in entities]
    )
    run_concurrently(
        log.spark,
        [
            lambda: summarize(
                warehouse, None if report_dates == "all" else report_dates, run_time
            ),
            lambda: write_quality_report(log, warehouse, report_dir, run_time),
        ],
    )
    return {entity.fact.name: count for entity, count in zip(entities, counts)}


def get_current_records(log: RawLog, entity: Entity) -> DataFrame:
    """Return the current state of each record, computed from the full log.

    Orders are aggregated from all their events; other entities use their latest event.
    """
    events_df = log.read_entity(entity)
    return (
        aggregate_order_state(events_df, entity)
        if entity.name == ORDER.name
        else normalize(events_df, entity)
    )


def rebuild_facts(
    log: RawLog,
    warehouse: Warehouse,
    run_time: datetime,
    entities: Sequence[Entity] = ENTITIES,
) -> None:
    """Overwrite the fact tables with the output of ``get_current_records``."""

    def rebuild_fact(entity: Entity) -> int:
        return warehouse.table(entity.fact).overwrite(
            to_fact_rows(get_current_records(log, entity), entity, run_time)
        )

    run_concurrently(log.spark, [partial(rebuild_fact, entity) for entity in entities])


def build_warehouse(
    spark: SparkSession,
    export_dir: str,
    feed_dir: str,
    warehouse_dir: str,
    run_time: datetime | None = None,
) -> Warehouse:
    """Build a warehouse end to end from historical exports and daily feeds.

    The raw log is written to ``events_raw``, the CSV dimensions to ``exports`` and the quality report
    to ``reports``, all under ``warehouse_dir``. Every downstream stage depends only on the log, so
    an interrupted run can safely be restarted.
    """
    run_time = utc_or_now(run_time)
    warehouse = Warehouse(spark, warehouse_dir)
    log = RawLog(spark, f"{warehouse_dir}/{EVENTS_RAW.name}")
    warehouse.create_tables()
    load_history(spark, export_dir, log.path, run_time)
    ingest_feed(spark, feed_dir, log.path, run_time)
    rebuild_facts(log, warehouse, run_time)
    run_concurrently(
        spark,
        [
            lambda: summarize(warehouse, None, run_time),
            lambda: refresh_dimensions(warehouse, f"{warehouse_dir}/exports"),
            lambda: write_quality_report(
                log, warehouse, f"{warehouse_dir}/reports", run_time
            ),
        ],
    )
    return warehouse
