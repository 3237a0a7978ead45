"""CSV readers and writers for change logs, dimension exports and the exchange-rate sheet."""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ordermart.concurrency import run_concurrently
from ordermart.functions.money import nan_to_null
from ordermart.schemas import DOUBLE, FX_RATES, STRING
from ordermart.sources.files import Location
from ordermart.sources.parquet import empty_frame

# RFC 4180 quoting, with leading and trailing whitespace preserved and timestamps in UTC.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"
_EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"


def missing_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null, which is written to CSV as an empty field."""
    converters = {DOUBLE: nan_to_null, STRING: lambda name: F.nullif(name, F.lit(""))}
    return df.withColumns(
        {
            field.name: converters[field.dataType](field.name)
            for field in df.schema
            if field.dataType in converters
        }
    )


class CsvLog:
    """An append-only log that round-trips losslessly, with one directory of CSV files per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._root = Location(spark, path)

    def append(self, batch_name: str, df: DataFrame) -> bool:
        """Append a batch atomically. Skip it and return False if it already exists."""
        batch_dir = self._root / f"batch={batch_name}"
        if batch_dir.exists():
            return False
        with batch_dir.drafted() as staging_dir:
            writer = missing_to_null(df.select(*self.schema.fieldNames())).write
            writer.options(**_DIALECT, timestampFormat=_LOG_TIME_FORMAT).csv(
                staging_dir.path
            )
        return True

    def append_batches(self, df: DataFrame, batch_col: Column) -> list[str]:
        """Append multiple batches in one pass, each atomically, and return the names of the new ones."""
        staging_dir = (self._root / f".batches.{uuid.uuid4().hex}").new_folder()
        batched_df = missing_to_null(
            df.select(
                *self.schema.fieldNames(), batch_col.cast("string").alias("batch")
            )
        )
        writer = batched_df.hint("rebalance", "batch").write.options(
            **_DIALECT, timestampFormat=_LOG_TIME_FORMAT
        )
        writer.partitionBy("batch").mode("append").csv(staging_dir.path)
        new_partitions = [
            name
            for name in staging_dir.glob("batch=*")
            if not (self._root / name).exists()
        ]
        for name in new_partitions:
            (staging_dir / name).move_to(self._root / name)
        staging_dir.discard()
        return [name.removeprefix("batch=") for name in new_partitions]

    def read(self) -> DataFrame:
        """Read all logged rows, including the ``batch`` partition column."""
        schema = StructType([*self.schema, StructField("batch", STRING)])
        if not self._root.glob("batch=*"):
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            **_DIALECT, timestampFormat=_LOG_TIME_FORMAT
        )
        return reader.csv(self._root.path, multiLine=True, mode="FAILFAST")


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str
) -> None:
    """Export each table as CSV to the stable path ``<export_dir>/<name>`` for spreadsheets and BI tools.

    An export is moved into place only once it is complete, so readers never see partial output. The
    previous export is archived under ``_replaced``.
    """
    root = Location(spark, export_dir)

    def export_table(name: str) -> None:
        with (root / name).drafted() as staging_dir:
            tables[name].write.options(
                **_DIALECT, timestampFormat=_EXPORT_TIME_FORMAT
            ).csv(staging_dir.path)
            if (root / name).exists():
                (root / name).move_to(
                    root / "_replaced" / f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}Z"
                )

    run_concurrently(spark, [partial(export_table, name) for name in tables])


def read_rate_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained NGN-per-USD rates: a header, then one date and rate per line.

    Unparseable values become null, so a malformed line is unusable but does not fail the read.
    """
    return spark.read.schema(FX_RATES.schema).csv(str(path), header=True)
