"""Compute upsert rows with a join, following SQL ``MERGE`` semantics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import prefilter_by_batch_keys

IS_STORED = "_is_stored"


def stored(name: str) -> Column:
    """Reference a column of the existing target row in a ``when_matched`` expression."""
    return F.col(f"_stored.{name}")


def build_upsert_rows(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: str,
    when_matched: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the rows to upsert, with ``IS_STORED`` true for updates and false for inserts.

    The key must be unique on both sides. All rows take the batch's values, except that matched rows
    apply the ``when_matched`` expressions, which may reference both batch and ``stored`` columns.
    """
    existing_df = prefilter_by_batch_keys(target_df, batch_df, [key]).select(
        key, F.lit(True).alias(IS_STORED), F.struct(*target_df.columns).alias("_stored")
    )
    is_matched = F.col(IS_STORED).isNotNull()
    updates = {
        name: F.when(is_matched, value).otherwise(F.col(name))
        for name, value in (when_matched or {}).items()
    }
    joined_df = batch_df.join(existing_df, key, "left")
    return joined_df.withColumns({**updates, IS_STORED: is_matched}).drop("_stored")
