"""Read-only table snapshots, and temporary warehouses seeded from them."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.entities import Entity
from ordermart.schemas import EVENTS_RAW, TableSpec
from ordermart.sources.files import Location
from ordermart.sources.parquet import read_parquet, stream_parquet
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import scratch_dir
from ordermart.sources.warehouse import Warehouse


class Snapshot:
    """Tables stored as ``<path>/<name>.parquet``, each a file or a directory.

    ``path`` can also point to a live warehouse with its raw log in ``<path>/events_raw``. Reports then
    read its tables in place, and dry runs work on copies of the tables they need.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def path_of(self, spec: TableSpec) -> str:
        return f"{self.path}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        if not self._is_live(spec):
            return read_parquet(self.spark, spec.schema, self.path_of(spec))
        if spec == EVENTS_RAW:
            return self.log().read().select(*spec.column_names)
        return Warehouse(self.spark, self.path).read(spec)

    def log(self) -> RawLog:
        """Return the raw log. Callers must treat it as read-only."""
        origin = None if self._is_live(EVENTS_RAW) else self.path_of(EVENTS_RAW)
        return RawLog(self.spark, f"{self.path}/{EVENTS_RAW.name}", origin)

    def events(self, *entities: Entity) -> DataFrame:
        """Return the raw events for the given entities. For a live log, only their partitions are read."""
        return (
            self.log()
            .read_entities(dict.fromkeys(entities))
            .select(*EVENTS_RAW.column_names)
        )

    def stream(self, spec: TableSpec, **options: str) -> DataFrame:
        return stream_parquet(self.spark, spec.schema, self._flat_path(spec), **options)

    def trial_warehouse(self, *specs: TableSpec) -> Warehouse:
        """Create a temporary warehouse with the given tables seeded from this snapshot."""
        warehouse = Warehouse(self.spark, scratch_dir(self.spark))
        for spec in specs:
            warehouse.table(spec).create(origin=self._flat_path(spec))
        return warehouse

    def trial_log(self) -> RawLog:
        """Create a temporary raw log seeded with this snapshot's events."""
        return RawLog(self.spark, scratch_dir(self.spark)).start_from(
            self._flat_path(EVENTS_RAW)
        )

    def _is_live(self, spec: TableSpec) -> bool:
        if Location(self.spark, self.path_of(spec)).exists():
            return False
        if not (Location(self.spark, self.path) / spec.name).exists():
            raise FileNotFoundError(
                f"{self.path} has neither a table {spec.name} nor {spec.name}.parquet"
            )
        return True

    def _flat_path(self, spec: TableSpec) -> str:
        if not self._is_live(spec):
            return self.path_of(spec)
        copy_path = scratch_dir(self.spark)
        self.read(spec).write.mode("append").parquet(copy_path)
        return copy_path


def read_tables(spark: SparkSession, path: str, *specs: TableSpec) -> list[DataFrame]:
    snapshot = Snapshot(spark, path)
    return [snapshot.read(spec) for spec in specs]
