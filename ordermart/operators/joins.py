"""Join helpers for skewed keys, and for joining small batches to large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.sizes import measure_size

BROADCAST_BYTES = 64 * 1024 * 1024
# Batch keys have a lower limit because every join in a load rebroadcasts them through the driver.
BATCH_KEY_BYTES = 8 * 1024 * 1024

# Keys with at least this fraction of the rows are salted. AQE handles the remaining skew.
HOT_KEY_THRESHOLD = 0.02


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame, columns: Sequence[str] = ()) -> bool:
    """Check whether the given columns (all by default) fit within ``BROADCAST_BYTES``.

    This may trigger a Spark job, so ``rows`` should be cached or materialized.
    """
    return measure_size(rows, columns or rows.columns) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the size limit; otherwise return it unchanged."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def is_small_batch(batch_df: DataFrame, key: Sequence[str]) -> bool:
    """Check whether the batch's join keys are small enough to broadcast several times per load."""
    return measure_size(batch_df, key) <= min(BATCH_KEY_BYTES, BROADCAST_BYTES)


def get_hinted_join_keys(batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batch's join keys with a broadcast hint if small, or a sort-merge hint otherwise.

    Without a hint, Spark estimates size from a fraction of the compressed file size and could
    broadcast millions of keys.
    """
    return batch_df.select(*key).hint(
        "broadcast" if is_small_batch(batch_df, key) else "merge"
    )


def prefilter_by_batch_keys(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large table to the batch's keys before joining the two.

    An outer or anti join would shuffle the whole table even for a tiny batch. If the batch's keys
    are small enough, a broadcast semi join filters the table during the scan. Otherwise the table
    is returned unfiltered, and the downstream join shuffles it once.
    """
    if is_small_batch(batch_df, key):
        return target_df.join(
            F.broadcast(batch_df.select(*key)), list(key), "left_semi"
        )
    return target_df.hint("merge")


def find_existing_keys(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct batch keys that exist in a large table. Either side may have duplicates."""
    target_keys = target_df.select(*key)
    batch_keys = batch_df.select(*key)
    if is_small_batch(batch_df, key):
        return target_keys.join(
            F.broadcast(batch_keys), list(key), "left_semi"
        ).distinct()
    return target_keys.distinct().join(
        batch_keys.distinct().hint("merge"), list(key), "left_semi"
    )


def filter_new_rows(
    batch_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of a deduplicated batch whose key is not in the target table.

    Uses a sort-merge join, as the matching keys are already partitioned and may cover the whole batch.
    """
    return batch_df.join(
        find_existing_keys(target_df, batch_df, key).hint("merge"),
        list(key),
        "left_anti",
    )


def find_heavy_hitters(rows: DataFrame, column: str, min_support: float) -> list:
    """Return up to ``1 / min_support`` non-null values, including all above that fraction of the rows.

    Uses the single-pass Misra-Gries algorithm, so the result may include false positives.
    """
    (values,) = rows.freqItems([column], min_support).first()
    return [value for value in values if value is not None]


def skew_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join large, possibly skewed ``rows`` to a lookup ``table`` with few rows per key.

    Rows with a hot or null key are salted across all partitions, and only the lookup rows for hot
    keys are replicated. Detecting hot keys requires an extra scan of ``rows``.
    """
    num_salts = shuffle_partitions(rows.sparkSession)
    is_hot_key = F.col(key).isin(find_heavy_hitters(rows, key, HOT_KEY_THRESHOLD))
    # Hashing the partition ID distributes identical rows and is deterministic across task retries.
    salt = F.pmod(F.hash(*rows.columns, F.spark_partition_id()), F.lit(num_salts))
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot_key | F.isnull(key), salt).otherwise(0)
    )
    max_salt = F.when(is_hot_key, num_salts - 1).otherwise(0)
    replicated_df = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def measured_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table, broadcasting it if small and using ``skew_join`` otherwise."""
    return (
        rows.join(F.broadcast(table), key, how)
        if fits_broadcast(table)
        else skew_join(rows, table, key, how)
    )
