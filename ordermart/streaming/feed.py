"""Streaming jobs for the vendor feed: ingestion, bounded deduplication and data quality monitoring."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermart.jobs.ingest import ingest_lines
from ordermart.operators.joins import filter_new_rows
from ordermart.plans.ingest import first_lines, validate_feed_lines
from ordermart.plans.validation import ANOMALY_THRESHOLD, feed_health
from ordermart.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, TableSpec, columns
from ordermart.sources.files import Location
from ordermart.sources.parquet import empty_frame, read_parquet
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import staged
from ordermart.sources.vendor_files import number_lines
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.runner import StreamRun

REDELIVERY_HORIZON = timedelta(days=4)

DEDUPED_EVENTS_SCHEMA = columns(
    event_id=STRING,
    event_type=STRING,
    event_time=STRING,
    vendor=STRING,
    payload=STRING,
    source_ingested_at=STRING,
    feed_date=DATE,
)

FEED_HEALTH = TableSpec(
    "feed_health",
    columns(
        feed_date=DATE,
        line_count=LONG,
        rejected_count=LONG,
        anomalous_count=LONG,
        anomaly_rate=DOUBLE,
        alert=BOOLEAN,
    ),
    key=("feed_date",),
)


def start_ingest(
    lines: DataFrame,
    log: RawLog,
    run: StreamRun,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
) -> StreamingQuery:
    """Ingest lines from ``stream_feed`` as their files arrive.

    Events are deduplicated against the log itself, so each ID is stored once however late it is redelivered.
    """
    return run.each_batch(
        lines, lambda batch: ingest_lines(log, number_lines(batch), clock())
    )


def start_bounded_dedupe(
    lines: DataFrame,
    target_dir: str,
    run: StreamRun,
    horizon: timedelta = REDELIVERY_HORIZON,
) -> StreamingQuery:
    """Append feed events to ``target_dir``, dropping duplicates within ``horizon`` of their feed date.

    The output is partitioned by feed date, and each micro-batch reads only the partitions within the
    horizon of its own dates. Older IDs are not checked, so the cost stays bounded as the stream
    ages. Unlike a watermark, this drops no data when a file for an old date arrives late.
    """
    target = Location(lines.sparkSession, target_dir)

    def append_new_events(batch: DataFrame) -> None:
        events = first_lines(validate_feed_lines(number_lines(batch))).select(
            *DEDUPED_EVENTS_SCHEMA.fieldNames()
        )
        with staged(events) as candidates:
            horizon_dates = {
                row.feed_date + timedelta(days=offset)
                for row in candidates.select("feed_date").distinct().collect()
                for offset in range(-horizon.days, horizon.days + 1)
            }
            partitions = (
                target / f"feed_date={day.isoformat()}" for day in sorted(horizon_dates)
            )
            existing_events = _read_folders(
                target, [partition for partition in partitions if partition.exists()]
            )
            new_events = filter_new_rows(
                candidates, existing_events, ["event_id"]
            ).hint("rebalance", "feed_date")
            new_events.write.partitionBy("feed_date").mode("append").parquet(
                target.path
            )

    return run.each_batch(lines, append_new_events)


def read_deduped_events(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read all events written by ``start_bounded_dedupe``."""
    target = Location(spark, target_dir)
    return _read_folders(target, [target] if target.exists() else [])


def start_quality_monitor(
    lines: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    threshold: Fraction | float = ANOMALY_THRESHOLD,
) -> StreamingQuery:
    """Maintain each feed date's rate of rejected and anomalous lines, and its alert flag, in ``feed_health``."""
    return run.upsert_changes(
        feed_health(lines, threshold), warehouse.table(FEED_HEALTH)
    )


def _read_folders(target: Location, dirs: list[Location]) -> DataFrame:
    if not dirs:
        return empty_frame(target.spark, DEDUPED_EVENTS_SCHEMA)
    paths = (directory.path for directory in dirs)
    return read_parquet(
        target.spark, DEDUPED_EVENTS_SCHEMA, *paths, basePath=target.path
    )
