"""Queries on source files and the raw log."""

from collections.abc import Mapping
from datetime import UTC, datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.entities import ENTITIES, PAYMENT
from ordermart.functions.money import coalesce_zero
from ordermart.functions.times import utc_date
from ordermart.jobs import maintenance, sketches
from ordermart.jobs.ingest import quarantine_lines
from ordermart.plans import audits, events, exports, ingest, payloads, validation
from ordermart.plans.sketches import find_hot_keys
from ordermart.queries import RUN_TIME
from ordermart.schemas import EVENTS_RAW, EXPORT_FILES, FEED_LINES
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import checkpointed, scratch_dir
from ordermart.sources.snapshot import Snapshot, read_tables
from ordermart.sources.vendor_files import LINE_ORDER, number_lines

EXTRACT_WATERMARKS = MappingProxyType(
    {
        "order": datetime(2025, 1, 3, 3, tzinfo=UTC),
        "payment": datetime(2025, 1, 20, tzinfo=UTC),
        "shipment": datetime(2025, 1, 24, 12, tzinfo=UTC),
    }
)
EXTRACT_UNTIL = datetime(2025, 1, 27, tzinfo=UTC)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed lines and return them with their rejection reasons."""
    (lines,) = read_tables(spark, data_dir, FEED_LINES)
    log = RawLog(spark, scratch_dir(spark))
    quarantine_lines(log, ingest.validate_feed_lines(number_lines(lines)))
    return log.feed_rejects.read().select("line_id", "feed_date", "reason", "line_text")


def ingest_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load metrics for ingesting the feed into the existing log and the exports into an empty log."""
    lines, files, raw_events = read_tables(
        spark, data_dir, FEED_LINES, EXPORT_FILES, EVENTS_RAW
    )
    lines = checkpointed(
        ingest.validate_feed_lines(number_lines(lines)).select(
            *LINE_ORDER, "verdict", "event_id"
        )
    )
    records = exports.validate_exports(files, RUN_TIME)
    existing_ids = raw_events.select("event_id").distinct()
    new_lines = ingest.first_lines(lines).join(existing_ids, "event_id", "left_anti")
    return ingest.feed_metrics(lines, new_lines).unionByName(
        exports.export_metrics(records, exports.first_records(records))
    )


def raw_log_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw log partitioned by event type and ingestion date, and return per-partition statistics."""
    log = RawLog(spark, scratch_dir(spark))
    log.append(*read_tables(spark, data_dir, EVENTS_RAW))
    return (
        log.read()
        .groupBy("event_type", utc_date("ingested_at").alias("ingest_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("event_id").alias("distinct_events"),
            coalesce_zero(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def dedupe_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the raw log and read it back."""
    log = Snapshot(spark, data_dir).log()
    return maintenance.write_deduplicated_log(log, scratch_dir(spark)).read()


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    marks: Mapping[str, datetime] = EXTRACT_WATERMARKS,
    until: datetime | None = EXTRACT_UNTIL,
) -> DataFrame:
    """Extract each entity's unprocessed events, based on its watermark in ``marks``."""
    new_events = (
        Snapshot(spark, data_dir)
        .log()
        .read_entities({entity: marks.get(entity.name) for entity in ENTITIES}, until)
    )
    return events.new_events_by_entity(
        new_events.select(*EVENTS_RAW.column_names), marks, until
    )


def coerce_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's time as a UTC timestamp and report its source format."""
    return events.event_times(*read_tables(spark, data_dir, EVENTS_RAW))


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each payload into dotted key paths with typed values."""
    return payloads.payload_leaves(*read_tables(spark, data_dir, EVENTS_RAW))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payload keys per vendor and event type, flagging new ones."""
    return payloads.key_usage(*read_tables(spark, data_dir, EVENTS_RAW))


def resolve_aliases_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is resolved and what is missed when each daily batch uses one core alias per payment field."""
    (raw_events,) = read_tables(spark, data_dir, EVENTS_RAW)
    return payloads.batch_alias_choices(raw_events, PAYMENT.with_core_keys())


def preload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed payloads, missing keys, and invalid timestamps and amounts per entity and vendor."""
    return validation.count_validation_failures(
        *read_tables(spark, data_dir, EVENTS_RAW)
    )


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of each vendor's live events."""
    return audits.arrival_lateness(*read_tables(spark, data_dir, EVENTS_RAW))


def audit_sample_events(
    spark: SparkSession, data_dir: str, per_stratum: int = 20
) -> DataFrame:
    """Return a deterministic sample of events, stratified by vendor and event type."""
    return audits.stratified_sample(
        *read_tables(spark, data_dir, EVENTS_RAW), per_stratum
    )


def approx_hot_references(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot vendor, customer and order keys in the raw log."""
    return find_hot_keys(*read_tables(spark, data_dir, EVENTS_RAW), share)


def approx_seen_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the raw log's event IDs and probe it with the feed's IDs."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.trial_warehouse()
    sketches.rebuild_event_id_filter(warehouse, snapshot.log())
    return sketches.probe_event_id_filter(warehouse, snapshot.read(FEED_LINES))
