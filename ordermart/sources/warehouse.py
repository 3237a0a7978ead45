"""A warehouse of tables stored under one root directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.schemas import STAR_SCHEMA, TableSpec
from ordermart.sources.files import Location
from ordermart.sources.table import DESCRIPTOR, Table


class Warehouse:
    """The star schema and the jobs' working tables, each in a subdirectory of ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._view_prefix: str | None = None

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.path}/{spec.name}", spec, self._refresh_view)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def create_tables(self) -> list[str]:
        """Create any missing star schema tables and return their names."""
        return [spec.name for spec in STAR_SCHEMA if self.table(spec).create()]

    def existing_tables(self) -> dict[str, Table]:
        descriptors = Location(self.spark, self.path).glob(f"*/{DESCRIPTOR}")
        return {
            name: self._open(name)
            for name in (path.split("/")[0] for path in descriptors)
        }

    def register_views(self, prefix: str = "") -> None:
        """Register the tables as temp views for ``spark.sql``. Writes through this instance refresh the views."""
        self._view_prefix = prefix
        for table in self.existing_tables().values():
            table.read().createOrReplaceTempView(prefix + table.spec.name)

    def _open(self, name: str) -> Table:
        return Table.open(self.spark, f"{self.path}/{name}", self._refresh_view)

    def _refresh_view(self, table: Table) -> None:
        if self._view_prefix is not None:
            name = table.spec.name
            self._open(name).read().createOrReplaceTempView(self._view_prefix + name)
