"""Deduplicate by keeping the first, last or top N rows per key.

Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle. Each map task
therefore emits at most ``limit`` rows per key, however many rows the key has.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= limit)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, treating nulls as smallest."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order_by``, treating nulls as smallest."""
    return keep_first(df, keys, [F.desc(name) for name in order_by])


def get_current_rows(fact_df: DataFrame, key: str) -> DataFrame:
    """Return the most recently ingested row for each key of an append-only fact table."""
    return keep_last(fact_df, [key], ["_ingested_at"])


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows over the entire lifetime of a stream.

    Unlike batch deduplication, Spark's streaming version has no map-side combine, so all duplicates
    of a row would go to one task. Each Arrow batch is deduplicated before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
