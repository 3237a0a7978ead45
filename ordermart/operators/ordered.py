"""Skew-tolerant lag/lead, running totals and exact quantiles over ordered groups.

A window partitioned by key sends all rows of a key to one task. This module range-partitions by key
and sort order instead, which splits a hot key into consecutive slices of normal size. Windows run
within each slice. Only the first and last group of a slice can span other slices, so the boundary
state is at most two rows per shuffle partition, regardless of data volume.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermart.functions.money import coalesce_zero
from ordermart.sources.scratch import checkpointed

_SLICE, _GROUP = "_slice", "_group"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and sorted within each group. The sort columns should have no ties."""

    _sliced: DataFrame
    _order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition ``df``. Null is a valid key value; an empty ``key`` gives a single group."""
        partitioned_df = df.repartitionByRange(*key, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
        if not key:
            partitioned_df = partitioned_df.withColumn(_GROUP, F.lit(0))
        # Range bounds are sampled, so checkpoint to keep the slices stable across reads.
        sliced_df = checkpointed(partitioned_df)
        return cls(
            sliced_df.withColumn(_GROUP, F.struct(*key)) if key else sliced_df,
            tuple(order_by),
        )

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_SLICE, _GROUP)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows. Subsequent window operations see only the remaining rows."""
        return replace(self, _sliced=checkpointed(self._sliced.where(condition)))

    def with_previous(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the previous non-null ``value`` within the group."""
        return self._with_nearest(output_col, value, backwards=True)

    def with_next(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the next non-null ``value`` within the group."""
        return self._with_nearest(output_col, value, backwards=False)

    def with_totals(
        self, running_total_col: str, group_total_col: str, value: Column
    ) -> "OrderedGroups":
        """Add the running total of ``value`` (excluding the current row) and the group total."""
        subtotals = self._sliced.groupBy(_SLICE, _GROUP).agg(F.sum(value).alias("_sum"))
        subtotal = F.struct(_GROUP, "_sum")
        boundaries = subtotals.groupBy(_SLICE).agg(
            F.array(F.min(subtotal), F.max(subtotal)).alias("_ends")
        )
        group_window = Window.partitionBy(_GROUP)
        carryover_df = boundaries.select(
            _SLICE, F.inline(F.array_distinct("_ends"))
        ).select(
            _SLICE,
            _GROUP,
            F.sum("_sum")
            .over(_preceding(group_window.orderBy(_SLICE)))
            .alias("_earlier"),
            (F.sum("_sum").over(group_window) - F.col("_sum")).alias("_elsewhere"),
        )
        slice_window = Window.partitionBy(_GROUP, _SLICE)
        slice_running_total = F.sum(value).over(
            _preceding(slice_window.orderBy(*self._order))
        )
        return self._with_carried(
            carryover_df,
            {
                running_total_col: coalesce_zero(slice_running_total)
                + coalesce_zero("_earlier"),
                group_total_col: F.sum(value).over(slice_window)
                + coalesce_zero("_elsewhere"),
            },
        )

    def with_row_number(self, output_col: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        indexed_df = self.with_totals(output_col, "_size", F.lit(1))._sliced
        return replace(
            self,
            _sliced=indexed_df.withColumn(output_col, F.col(output_col) + 1).drop(
                "_size"
            ),
        )

    def _with_nearest(
        self, output_col: str, value: Column, backwards: bool
    ) -> "OrderedGroups":
        direction, first_agg, last_agg = (
            (F.asc, F.min, F.max_by) if backwards else (F.desc, F.max, F.min_by)
        )
        sort_key = F.when(value.isNotNull(), F.struct(_GROUP, *self._order))
        # In scan order, each slice emits a placeholder for its first group, and its last non-null
        # value. The placeholders are then filled from the preceding slices.
        placeholder = F.struct(
            first_agg(_GROUP).alias(_GROUP), F.lit(None).alias("_offer")
        )
        last_non_null = last_agg(F.struct(_GROUP, value.alias("_offer")), sort_key)
        boundaries = self._sliced.groupBy(_SLICE).agg(
            F.array_compact(F.array(placeholder, last_non_null)).alias("_ends")
        )
        group_window = Window.partitionBy(_GROUP).orderBy(
            direction(_SLICE), F.isnotnull("_offer")
        )
        carryover_df = (
            boundaries.select(_SLICE, F.inline("_ends"))
            .withColumn(
                "_carried",
                F.last("_offer", ignorenulls=True).over(_preceding(group_window)),
            )
            .where(F.isnull("_offer"))
            .drop("_offer")
        )
        slice_window = Window.partitionBy(_GROUP, _SLICE).orderBy(
            *map(direction, self._order)
        )
        nearest_in_slice = F.last(value, ignorenulls=True).over(
            _preceding(slice_window)
        )
        return self._with_carried(
            carryover_df, {output_col: F.coalesce(nearest_in_slice, "_carried")}
        )

    def _with_carried(
        self, carryover_df: DataFrame, columns: Mapping[str, Column]
    ) -> "OrderedGroups":
        joined_df = self._sliced.join(
            F.broadcast(carryover_df), [_SLICE, _GROUP], "left"
        )
        temp_cols = set(carryover_df.columns) - {_SLICE, _GROUP}
        return replace(
            self, _sliced=joined_df.withColumns(dict(columns)).drop(*temp_cols)
        )


def _preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def ranked_histogram(
    df: DataFrame, key: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build a histogram for ``exact_quantile``, with one row per key and value, including null.

    ``row_count`` holds each value's frequency, and ``extra_aggs`` are computed at the same grain.
    """
    histogram = df.groupBy(*key, value_col).agg(
        F.count("*").alias("row_count"), *extra_aggs
    )
    non_null_count = F.when(F.isnotnull(value_col), F.col("row_count")).otherwise(0)
    return (
        OrderedGroups.of(histogram, key, [value_col])
        .with_totals("_below", "_n", non_null_count)
        .rows
    )


def exact_quantile(value_col: str, quantile: Fraction) -> Column:
    """Return an aggregate over a ``ranked_histogram`` for the value at rank ``ceil(quantile * n)``."""
    scaled_rank = (F.col("_below") + F.col("row_count")) * quantile.denominator
    return F.min(
        F.when(scaled_rank >= F.col("_n") * quantile.numerator, F.col(value_col))
    )
