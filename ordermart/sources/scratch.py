"""Helpers for materializing intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession

from ordermart.operators.sizes import column_sizes, cache_column_sizes
from ordermart.sources.files import Location, OwnFolder
from ordermart.sources.parquet import read_parquet


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or _local_temp_dir(spark))
    return configured_dir or context.getCheckpointDir()


def scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the shared directory. It is deleted when the application exits."""
    directory = _create_scratch_dir(spark)
    directory.discard_on_exit()
    return directory.path


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, for plans that read them more than once."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, giving Spark exact size statistics.

    In contrast, ``checkpointed`` inherits the plan's size estimate, which grows without bound in iterative joins.
    """
    return _write_and_read(rows, scratch_dir(rows.sparkSession), rows.sparkSession)


@contextmanager
def staged(
    rows: DataFrame, spark: SparkSession | None = None, measure: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like ``materialize_to_parquet``, but delete the files when the block exits, for long-running jobs.

    ``spark`` is the session used to read the rows back, since a stateful stream's own session has AQE
    disabled. Sizes of the ``measure`` columns are observed during the write, saving a job per join on them.
    """
    staging_dir = _create_scratch_dir(rows.sparkSession)
    observation = Observation()
    try:
        observed_df = (
            rows.observe(observation, *column_sizes(rows.select(*measure)))
            if measure
            else rows
        )
        staged_df = _write_and_read(
            observed_df, staging_dir.path, spark or rows.sparkSession
        )
        if measure:
            cache_column_sizes(staged_df, observation.get)
        yield staged_df
    finally:
        staging_dir.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple actions, and unpersist them when the block exits."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _local_temp_dir(spark: SparkSession) -> str:
    directory = OwnFolder(spark, tempfile.mkdtemp(prefix="ordermart-"))
    directory.discard_on_exit()
    return directory.path


def _create_scratch_dir(spark: SparkSession) -> OwnFolder:
    return (
        Location(spark, shared_dir(spark)) / f"ordermart-{uuid.uuid4().hex}"
    ).new_folder()


def _write_and_read(rows: DataFrame, empty_dir: str, spark: SparkSession) -> DataFrame:
    rows.write.mode("append").parquet(empty_dir)
    return read_parquet(spark, rows.schema, empty_dir)
