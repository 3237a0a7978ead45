"""The raw log, which stores every event as received and is the system of record for all other tables."""

import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.entities import ENTITIES, Entity
from ordermart.functions.routing import matches_entity, ingested_between
from ordermart.functions.times import (
    from_epoch_micros,
    to_utc,
    timestamp_literal,
    to_epoch_micros,
    utc_date,
)
from ordermart.operators.joins import filter_new_rows
from ordermart.operators.union import union_by_name
from ordermart.schemas import (
    DATE,
    EVENTS_RAW,
    EXPORT_REJECTS,
    FEED_REJECTS,
    INT,
    LOAD_METRICS,
    LOGGED_IDS,
    STRING,
)
from ordermart.session import storage_settings
from ordermart.sources.files import Location
from ordermart.sources.journal import Journal
from ordermart.sources.parquet import empty_frame, read_parquet, stream_parquet
from ordermart.sources.table import Table

# ``ingested_at`` is set by this pipeline. The extra columns hold the sender's original timestamp, the line's
# remaining JSON fields, and lineage: the source file and either the feed date or the position in an export.
LOGGED_EVENTS = EVENTS_RAW.plus(
    source_ingested_at=STRING,
    other_members=STRING,
    source_file=STRING,
    feed_date=DATE,
    element_no=INT,
)
_PARTITIONED_EVENTS = LOGGED_EVENTS.plus(type_folder=STRING, ingest_date=DATE)

# A glob pattern for ``type_folder``, and the start and end ingestion dates (inclusive).
_PartitionRange = tuple[str, date, date]


def event_type_partition(event_type: Column) -> Column:
    """Return the ``type_folder`` partition value for an event type.

    Ordinary types are used as is. Null, empty, uppercase or very long types would collide or be
    invalid as directory names, so they map to their entity names plus a hash. In both cases, the
    value contains an entity's name if and only if the partition's events belong to that entity.
    """
    entity_names = [
        F.when(matches_entity(entity, event_type), entity.name) for entity in ENTITIES
    ]
    digest = F.coalesce(F.substring(F.md5(event_type), 1, 16), F.lit("null"))
    return F.when(event_type.rlike(r"^[a-z][a-z0-9_]{0,63}\z"), event_type).otherwise(
        F.concat_ws("-", F.lit("other"), *entity_names, digest)
    )


class RawLog:
    """An append-only Parquet log partitioned by event type and ingestion date, plus its quarantine tables.

    The narrow ``ids`` table indexes the logged events, so ingestion does not need to scan event files.
    If ``origin`` is set, reads also include the events in that unpartitioned Parquet dataset.
    """

    def __init__(self, spark: SparkSession, path: str, origin: str | None = None):
        self.spark = spark
        self.path = str(path)
        self._events = Location(spark, path) / "events"
        self._origin = Location(spark, path) / "_origin"
        self._given_origin = origin
        self._ingestions = Journal(Location(spark, path) / "_ingestions")
        self.ids, self.feed_rejects, self.export_rejects, self.load_metrics = (
            Table(spark, f"{path}/{spec.name}", spec)
            for spec in (LOGGED_IDS, FEED_REJECTS, EXPORT_REJECTS, LOAD_METRICS)
        )

    def start_from(self, origin: str) -> "RawLog":
        """Bootstrap the log from an existing unpartitioned Parquet dataset without copying its events."""
        if not self.ids.create(origin):
            raise FileExistsError(f"the log {self.path} is not new")
        with self._origin.drafted() as staging_file:
            staging_file.write_text(origin)
        return self

    @contextmanager
    def ingesting(self, ingested_at: datetime) -> Iterator[None]:
        """Mark the ingestion at ``ingested_at`` as in progress until the block succeeds.

        Events written by an interrupted ingestion stay in the log and are backfilled into ``ids`` first.
        """
        if unfinished_ts := self._unfinished_ingestion():
            events = self._read_folders(
                [("*", unfinished_ts.date(), unfinished_ts.date())]
            )
            ids = events.where(
                F.col("ingested_at") == timestamp_literal(unfinished_ts)
            ).select(*LOGGED_IDS.column_names)
            self.ids.append(filter_new_rows(ids, self.ids.read(), ["event_id"]))
        self._ingestions.record(unfinished=to_epoch_micros(ingested_at))
        yield
        self._ingestions.record(unfinished=None)

    def complete_until(self, until: datetime) -> datetime:
        """Return ``until``, capped just before the timestamp of any running or interrupted ingestion.

        High-water marks must not advance past this point, as that ingestion may be only partially visible.
        """
        unfinished_ts = self._unfinished_ingestion()
        return (
            min(until, unfinished_ts - timedelta(microseconds=1))
            if unfinished_ts
            else until
        )

    def append(self, events: DataFrame) -> None:
        """Append events unchanged. Large partitions are split across tasks and small ones are coalesced."""
        events = union_by_name(empty_frame(self.spark, LOGGED_EVENTS.schema), events)
        writer = (
            events.select(
                *LOGGED_EVENTS.column_names,
                event_type_partition(F.col("event_type")).alias("type_folder"),
                utc_date("ingested_at").alias("ingest_date"),
            )
            .hint("rebalance", "type_folder", "ingest_date")
            .sortWithinPartitions("type_folder", "ingest_date", "ingested_at")
            .write.partitionBy("type_folder", "ingest_date")
            # Use a unique attempt directory so this write cannot commit files left by a killed job.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        )
        with storage_settings(self.spark):
            writer.mode("append").parquet(self._events.path)
        self.ids.append(events.select(*LOGGED_IDS.column_names))

    def read(self) -> DataFrame:
        return self._with_origin(
            self._scan([self._events.path] if self._events.exists() else [])
        )

    def read_entity(
        self,
        entity: Entity,
        after: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read the entity's events ingested in ``(after, until]``, listing only the matching partitions."""
        return self.read_entities({entity: after}, until)

    def read_entities(
        self,
        lower_bounds: Mapping[Entity, datetime | None],
        until: datetime | None = None,
    ) -> DataFrame:
        """Read each entity's events ingested after its lower bound and up to ``until``, in a single scan."""
        end = to_utc(until).date() if until else date.max
        events = self._read_folders(
            [
                (f"*{entity.name}*", to_utc(after).date() if after else date.min, end)
                for entity, after in lower_bounds.items()
            ]
        )
        predicates = (
            matches_entity(entity) & ingested_between(after, until)
            for entity, after in lower_bounds.items()
        )
        return events.where(reduce(or_, predicates))

    def read_type(self, event_type: str | None, start: date, end: date) -> DataFrame:
        """Read events of exactly this type ingested in ``[start, end]``, listing only the matching partitions."""
        type_literal = F.lit(event_type).cast("string")
        (partition_value,) = (
            self.spark.range(1).select(event_type_partition(type_literal)).first()
        )
        return self._read_folders([(partition_value, start, end)]).where(
            F.col("event_type").eqNullSafe(type_literal)
            & utc_date("ingested_at").between(start, end)
        )

    def stream(
        self, entities: Sequence[Entity] = ENTITIES, **options: str
    ) -> DataFrame:
        """Stream existing and new events from the entities' partitions, passing ``options`` to the file source."""
        if not self._events.exists():
            self._events.new_folder()
        events = (
            self.spark.readStream.schema(_PARTITIONED_EVENTS.schema)
            .options(**options)
            .parquet(self._events.path)
            .where(
                F.col("type_folder").rlike("|".join(entity.name for entity in entities))
            )
            .select(*LOGGED_EVENTS.column_names)
        )
        if origin := self._origin_path():
            return stream_parquet(
                self.spark, LOGGED_EVENTS.schema, origin, **options
            ).union(events)
        return events

    def _unfinished_ingestion(self) -> datetime | None:
        micros = self._ingestions.state().get("unfinished")
        return None if micros is None else from_epoch_micros(micros)

    def _origin_path(self) -> str | None:
        return self._given_origin or (
            self._origin.read_text() if self._origin.exists() else None
        )

    def _read_folders(self, partition_ranges: Sequence[_PartitionRange]) -> DataFrame:
        partitions = {
            name
            for pattern, start, end in partition_ranges
            for name in self._events.glob(f"type_folder={pattern}/ingest_date=*")
            if start <= date.fromisoformat(name.rpartition("=")[2]) <= end
        }
        predicate = " OR ".join(
            f"type_folder LIKE '{pattern.replace('*', '%')}' AND ingest_date BETWEEN DATE '{start}' AND DATE '{end}'"
            for pattern, start, end in partition_ranges
        )
        return self._with_origin(
            self._scan(
                [(self._events / name).path for name in sorted(partitions)]
            ).where(predicate)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, _PARTITIONED_EVENTS.schema)
        return read_parquet(
            self.spark, _PARTITIONED_EVENTS.schema, *paths, basePath=self._events.path
        )

    def _with_origin(self, partitioned_events: DataFrame) -> DataFrame:
        events = partitioned_events.drop("type_folder", "ingest_date")
        origin = self._origin_path()
        return (
            read_parquet(self.spark, LOGGED_EVENTS.schema, origin).union(events)
            if origin
            else events
        )
