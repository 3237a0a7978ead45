"""Column expressions for document tables with an integer ``doc_id`` and a ``text`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows with null or duplicate ids."""
    return F.xxhash64(text_or_empty())


def row_key() -> Column:
    """Return a non-null join key that is identical for duplicate rows."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash")
    )


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, the full ``text`` and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def deterministic_uniform(*columns: str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so sampling is reproducible across runs."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def is_held_out() -> Column:
    """Flag the fixed 25% of ids held out from all model training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
