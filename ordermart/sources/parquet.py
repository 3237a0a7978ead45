"""Parquet readers that take an explicit schema to avoid a schema inference job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_columns).where("false")


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet files or directories. Corrupt or missing files fail the read regardless of session config."""
    reader = spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False, **options
    )
    return reader.schema(schema).parquet(*paths)


def stream_parquet(
    spark: SparkSession, schema: StructType, path: str, **options: str
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream."""
    # Spark's file source only accepts directories and globs, so convert the path to a glob pattern.
    path = str(path).rstrip("/")
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**options).parquet(pattern)
