"""Parquet tables with atomic commits, so a failed write never loses data.

Plain Parquet has no ``MERGE``, and an in-place overwrite loses data if the job fails. Each write
therefore goes to a new numbered directory, which is visible only once committed to the journal::

    fact_orders/_table.json
    fact_orders/_loads/3.json                  the loads in the current table version
    fact_orders/load_kind=full/load_no=1/      a full load
    fact_orders/load_kind=append/load_no=2/    appended rows
    fact_orders/load_kind=upsert/load_no=3/    rows that replace earlier ones with the same key

Write cost scales with the batch rather than the table, and a DataFrame read before a write still
sees the same snapshot. Small loads are compacted as they accumulate, so a read opens a bounded
number of directories regardless of the table's age. Each table expects one writer at a time.
"""

import json
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.functions.times import utc_date
from ordermart.operators.union import union_by_name
from ordermart.schemas import BOOLEAN, INT, STRING, TIMESTAMP, TableSpec, columns
from ordermart.session import storage_settings
from ordermart.sources.files import Location
from ordermart.sources.journal import Journal
from ordermart.sources.parquet import empty_frame, read_parquet

# A "fold" load compacts several loads: it holds their current rows plus tombstones for the keys they replaced.
# The "origin" is an existing Parquet dataset that seeds a table without being copied.
_ORIGIN = "origin"
_FULL = "full"
_APPEND = "append"
_UPSERT = "upsert"
_FOLD = "fold"
DESCRIPTOR = "_table.json"

MAX_LIVE_LOADS = 24
# Once upserts reach this size and a quarter of the table, merge-on-read costs more than a rewrite.
LARGE_UPSERT_BYTES = 64 * 1024 * 1024
# Broadcast keys go through the driver on every read, so only broadcast upserts within this size or table fraction.
SMALL_UPSERT_BYTES = 1024 * 1024
SMALL_UPSERT_SHARE = 0.01


class BatchRejectedError(ValueError):
    """Raised when a batch fails schema or not-null validation. The table is left unchanged."""


class _Load(NamedTuple):
    number: int
    kind: str
    size: int | None = None

    @property
    def folder(self) -> str:
        return f"load_kind={self.kind}/load_no={self.number}"

    @property
    def replaces_keys(self) -> bool:
        return self.kind in (_UPSERT, _FOLD)


class Table:
    """A typed table stored in a directory. ``on_change`` is called after each committed write.

    A job may open a table with extra columns. Other readers don't see them, but compaction preserves them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        on_change: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self._root = Location(spark, path)
        self._journal = Journal(self._root / "_loads")
        self._on_change = on_change

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        on_change: Callable[["Table"], None] | None = None,
    ) -> "Table":
        """Open an existing table with the schema and key it was created with."""
        descriptor = json.loads((Location(spark, path) / DESCRIPTOR).read_text())
        schema = StructType.fromJson(descriptor["schema"])
        spec = TableSpec(
            descriptor["name"],
            schema,
            tuple(descriptor["key"]),
            tuple(descriptor["sort_by"]),
        )
        return cls(spark, path, spec, on_change)

    def exists(self) -> bool:
        return (self._root / DESCRIPTOR).exists()

    def create(self, origin: str | None = None) -> bool:
        """Create the table if it doesn't exist, and return whether it was created.

        If ``origin`` is given, the table is seeded from the Parquet data at that path, which is never modified.
        """
        if self.exists():
            return False
        with (self._root / DESCRIPTOR).drafted() as temp_file:
            descriptor = {**vars(self.spec), "schema": self.spec.schema.jsonValue()}
            temp_file.write_text(json.dumps({**descriptor, "origin": origin}))
        return True

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table doesn't exist."""
        return self._current_rows(self._live_loads(), self.spec.schema)

    def append(self, df: DataFrame) -> int:
        """Append rows without modifying existing ones, and return the number appended."""
        return self._add_load(_APPEND, df)

    def overwrite(self, df: DataFrame) -> int:
        """Replace all rows. ``df`` may be derived from this table."""
        return self._write(_FULL, self._clustered(self._checked(df)), after=[])

    def upsert(self, df: DataFrame, clear: DataFrame | None = None) -> int:
        """Replace all existing rows for each key in ``df``, and delete the rows for the keys in ``clear``.

        Both changes are committed atomically. Returns the number of rows in ``df``.
        """
        return self._add_load(_UPSERT, df, clear)

    def compact(self) -> int:
        """Rewrite the table as a single load in which each file covers a narrow range of ``sort_by``."""
        df = self._current_rows(self._live_loads(), self._all_columns())
        return self._write(
            _FULL, df.repartitionByRange(*self.spec.sort_by, *self.spec.key), after=[]
        )

    def superseded_folders(self) -> list[str]:
        """List load directories that are no longer read. Deletion is left to the operator's retention policy."""
        active = {load.folder for load in self._live_loads()}
        return [
            (self._root / name).path
            for name in self._root.glob("load_kind=*/load_no=*")
            if name not in active
        ]

    def _origin(self) -> str | None:
        return (
            json.loads((self._root / DESCRIPTOR).read_text())["origin"]
            if self.exists()
            else None
        )

    def _live_loads(self) -> list[_Load]:
        if committed_loads := self._journal.state().get("loads"):
            return [_Load(*load) for load in committed_loads]
        return [_Load(0, _ORIGIN)] if self._origin() else []

    def _all_columns(self) -> StructType:
        stored_schema = StructType.fromJson(
            self._journal.state().get("columns", {"fields": []})
        )
        return StructType(
            list(
                {
                    field.name: field for field in (*self.spec.schema, *stored_schema)
                }.values()
            )
        )

    def _scan(self, loads: Sequence[_Load], schema: StructType) -> DataFrame:
        """Read all rows in the loads, with ``load_kind``, ``load_no`` and the ``_cleared`` tombstone flag."""
        scan_schema = StructType(
            [*schema, *columns(_cleared=BOOLEAN, load_kind=STRING, load_no=INT)]
        )
        dfs = [
            read_parquet(self.spark, scan_schema, self._origin()).withColumn(
                "load_no", F.lit(0)
            )
            for load in loads
            if load.kind == _ORIGIN
        ]
        if paths := [
            (self._root / load.folder).path for load in loads if load.kind != _ORIGIN
        ]:
            dfs.append(
                read_parquet(self.spark, scan_schema, *paths, basePath=self._root.path)
            )
        return union_by_name(*dfs) if dfs else empty_frame(self.spark, scan_schema)

    def _replaced_keys(self, loads: Sequence[_Load]) -> DataFrame | None:
        """Return the keys upserted or deleted by the loads, each with the latest ``load_no`` that did so."""
        if not (upserts := [load for load in loads if load.replaces_keys]):
            return None
        changes = self._scan(upserts, self.spec.schema).where(
            f"load_kind = '{_UPSERT}' OR _cleared"
        )
        return changes.groupBy(*self.spec.key).agg(F.max("load_no").alias("load_no"))

    def _current_rows(self, loads: Sequence[_Load], schema: StructType) -> DataFrame:
        df = self._scan(loads, schema)
        if (keys := self._replaced_keys(loads[1:])) is not None:
            keys = keys.toDF(*(f"_new_{name}" for name in keys.columns))
            key_conditions = (
                F.col(name).eqNullSafe(F.col(f"_new_{name}")) for name in self.spec.key
            )
            is_replaced = reduce(
                and_, key_conditions, F.col("load_no") < F.col("_new_load_no")
            )
            # Spark estimates size as a fraction of the compressed files, and would broadcast millions of keys.
            df = df.join(
                keys if self._has_few_upserts(loads) else keys.hint("merge"),
                is_replaced,
                "left_anti",
            )
        if any(load.replaces_keys for load in loads):
            df = df.where("_cleared IS NULL")
        return df.select(*schema.fieldNames())

    def _has_few_upserts(self, loads: Sequence[_Load]) -> bool:
        upsert_bytes = _upserted_bytes(loads)
        return (
            upsert_bytes <= SMALL_UPSERT_BYTES
            or upsert_bytes <= SMALL_UPSERT_SHARE * sum(self._sizes(loads))
        )

    def _sizes(self, loads: Sequence[_Load]) -> list[int]:
        return [
            load.size or Location(self.spark, self._origin()).size() for load in loads
        ]

    def _add_load(
        self, kind: str, df: DataFrame, clear: DataFrame | None = None
    ) -> int:
        row_count = self._write(
            kind, self._clustered(self._checked(df)), self._live_loads(), clear
        )
        loads = self._live_loads()
        upsert_bytes = _upserted_bytes(loads)
        if len(loads) > MAX_LIVE_LOADS or upsert_bytes >= LARGE_UPSERT_BYTES:
            self._fold(loads, upsert_bytes)
        return row_count

    def _fold(self, loads: Sequence[_Load], upsert_bytes: int) -> None:
        """Compact the most recent loads, stopping at a much larger one to limit write amplification."""
        sizes = self._sizes(loads)
        start = len(loads) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        has_too_many_loads = len(loads) > MAX_LIVE_LOADS
        if 4 * upsert_bytes >= sum(sizes) or (has_too_many_loads and start == 0):
            self.compact()
        elif has_too_many_loads:
            df = self._current_rows(loads[start:], self._all_columns()).hint(
                "rebalance"
            )
            replaced_keys = self._replaced_keys(loads[start:])
            self._write(
                _APPEND if replaced_keys is None else _FOLD,
                self._clustered(df),
                loads[:start],
                replaced_keys,
            )

    def _checked(self, df: DataFrame) -> DataFrame:
        expected = _types_of(self.spec.schema)
        actual = _types_of(df.schema)
        if actual != expected or len(df.columns) != len(expected):
            raise BatchRejectedError(
                f"{self.spec.name} has the columns {expected}, not {actual}"
            )
        return df.select(*self.spec.column_names)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by day so that time filters can skip most files. Skewed days are split across partitions."""
        time_columns = [
            name
            for name in self.spec.sort_by
            if self.spec.schema[name].dataType == TIMESTAMP
        ]
        return (
            df.withColumn("_day", utc_date(time_columns[0]))
            .hint("rebalance", "_day")
            .drop("_day")
            if time_columns
            else df
        )

    def _write(
        self,
        kind: str,
        df: DataFrame,
        after: Sequence[_Load],
        clear: DataFrame | None = None,
    ) -> int:
        """Write and validate a load in one pass, then commit it on top of ``after`` unless it is invalid or a no-op."""
        if clear is not None:
            df = union_by_name(
                df, clear.select(*self.spec.key, F.lit(True).alias("_cleared"))
            )
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*self.spec.sort_by)
        observation = Observation()
        df = df.observe(
            observation,
            F.count("*").alias("total"),
            F.count(self.spec.required_column).alias("keyed"),
            F.count(F.lit(None) if clear is None else "_cleared").alias("cleared"),
        )

        self.create()
        load = _Load(
            1 + max((load.number for load in self._live_loads()), default=0), kind
        )
        # Skip directories left behind by failed writes.
        while (self._root / load.folder).exists():
            load = _Load(load.number + 1, kind)
        load_dir = (self._root / load.folder).new_folder()
        with storage_settings(df.sparkSession):
            df.write.mode("append").parquet(load_dir.path)
        counts = observation.get
        if counts["keyed"] < counts["total"]:
            load_dir.discard()
            raise BatchRejectedError(
                f"{self.spec.name}.{self.spec.required_column} must not be null"
            )
        if counts["total"] == 0 and list(after) == self._live_loads():
            load_dir.discard()
            return 0
        loads = [*after, load._replace(size=load_dir.size())]
        self._journal.record(loads=loads, columns=self._all_columns().jsonValue())
        if self._on_change:
            self._on_change(self)
        return counts["total"] - counts["cleared"]


def _upserted_bytes(loads: Sequence[_Load]) -> int:
    return sum(load.size for load in loads[1:] if load.replaces_keys)


def _types_of(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
