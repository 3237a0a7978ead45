"""Helpers for expensive projections, such as JSON parsing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    computed_cols: Sequence[Column | str],
) -> DataFrame:
    """Select ``passthrough_cols`` and ``computed_cols``, evaluating the latter exactly once per row.

    Catalyst's predicate pushdown inlines projected expressions into the filter, which reparses a
    JSON payload for every field the filter references. Filters on a generator's output cannot be
    pushed below it, so the computed columns are wrapped in a single-row generator.
    """
    return df.select(
        *passthrough_cols, F.struct(*computed_cols).alias("_computed")
    ).select(*passthrough_cols, F.inline_outer(F.array("_computed")))
