"""Ingest vendor files into the raw log, deduplicating by event id (first write wins)."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.functions.times import utc_or_now, timestamp_literal
from ordermart.operators.joins import get_hinted_join_keys, find_existing_keys
from ordermart.plans import exports, ingest
from ordermart.sources.files import Location
from ordermart.sources.journal import Journal
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import staged
from ordermart.sources.vendor_files import (
    feed_folder_sizes,
    read_exports,
    read_feed,
    read_feed_folders,
)


def load_history(
    spark: SparkSession, export_dir: str, log_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Load the historical exports under ``export_dir`` and return the record counts per file."""
    log, run_time = RawLog(spark, log_dir), utc_or_now(run_time)
    records_df = exports.validate_exports(read_exports(spark, export_dir), run_time)
    validated_df = records_df.withColumn("source_file", F.col("file_path"))
    run_concurrently(
        spark,
        [
            lambda: _append_new_events(
                log,
                validated_df,
                exports.first_records,
                exports.export_metrics,
                run_time,
            ),
            lambda: log.export_rejects.upsert(exports.rejected_records(validated_df)),
        ],
    )
    return _read_run_metrics(log, run_time, "export")


def ingest_feed(
    spark: SparkSession,
    feed_dir: str,
    log_dir: str,
    run_time: datetime | None = None,
    since: date | None = None,
) -> DataFrame:
    """Ingest the daily files under ``feed_dir`` and return the line counts per date folder.

    Ingestion is idempotent, so ``since`` is only an optimisation that skips older files.
    """
    log = RawLog(spark, log_dir)
    run_time = utc_or_now(run_time)
    ingest_lines(log, read_feed(spark, feed_dir, since), run_time)
    return _read_run_metrics(log, run_time, "feed")


def ingest_new_folders(log: RawLog, feed_dir: str, run_time: datetime) -> None:
    """Ingest folders dated before the run date that are new or have changed in size since the last run."""
    journal = Journal(Location(log.spark, log.path) / "_feed_folders")
    feed_uri = Location(log.spark, feed_dir).uri()
    previous_sizes = journal.state().get(feed_uri, {})
    run_date = run_time.date().isoformat()
    current_sizes = {
        name: size
        for name, size in feed_folder_sizes(log.spark, feed_dir).items()
        if name < run_date
    }
    if changed_folders := [
        name for name, size in current_sizes.items() if size != previous_sizes.get(name)
    ]:
        ingest_lines(
            log, read_feed_folders(log.spark, feed_dir, changed_folders), run_time
        )
        journal.record(**{feed_uri: previous_sizes | current_sizes})


def ingest_lines(log: RawLog, lines_df: DataFrame, run_time: datetime) -> None:
    """Append the events from complete feed files to the log and quarantine invalid lines."""
    with staged(
        ingest.validate_feed_lines(lines_df), measure=["event_id"]
    ) as validated_df:
        run_concurrently(
            log.spark,
            [
                lambda: _append_new_events(
                    log, validated_df, ingest.first_lines, ingest.feed_metrics, run_time
                ),
                lambda: quarantine_lines(log, validated_df),
            ],
        )


def quarantine_lines(log: RawLog, validated_df: DataFrame) -> int:
    """Store rejected lines for repair. Re-ingesting a file replaces its earlier rejects."""
    return log.feed_rejects.upsert(ingest.rejected_lines(validated_df))


def _append_new_events(
    log: RawLog,
    validated_df: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    compute_metrics: Callable[[DataFrame, DataFrame], DataFrame],
    run_time: datetime,
) -> None:
    """Append events whose id is not yet in the log. If interrupted, the next run appends the rest.

    Only the log's id table is read, and a small batch filters it without a shuffle. Records count
    as inserted if they were logged from these files with this run's timestamp, so a rerun with the
    same ``run_time`` reports the same metrics.
    """
    run_ts = timestamp_literal(run_time)
    keys = ["event_id"]
    with log.ingesting(run_time), staged(
        find_existing_keys(log.ids.read(), validated_df, keys), measure=keys
    ) as existing_df:
        new_events_df = deduplicate(validated_df).join(
            get_hinted_join_keys(existing_df, keys), keys, "left_anti"
        )
        log.append(new_events_df.withColumn("ingested_at", run_ts))
    inserted_df = (
        log.ids.read()
        .where(F.col("ingested_at") == run_ts)
        .withColumn("file_path", F.col("source_file"))
    )
    log.load_metrics.upsert(
        compute_metrics(validated_df, inserted_df).withColumn("run_time", run_ts)
    )


def _read_run_metrics(log: RawLog, run_time: datetime, source_kind: str) -> DataFrame:
    matches_run = (F.col("run_time") == timestamp_literal(run_time)) & (
        F.col("source_kind") == source_kind
    )
    return log.load_metrics.read().where(matches_run).drop("run_time")
