"""As-of join: match each row to the nearest row in time with the same join key."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.ordered import OrderedGroups
from ordermart.operators.union import union_by_name


class Timeline(NamedTuple):
    """One side of an as-of join: rows with a ``time`` column and a string ``id`` column to break ties."""

    rows: DataFrame
    time: str
    id: str


def asof_join(
    left: Timeline, right: Timeline, join_key: str, *, forward: bool, inclusive: bool
) -> DataFrame:
    """Add a ``match`` struct to each left row, holding the nearest right row or null.

    The match is the latest earlier row (greatest id in a tie) or, with ``forward``, the earliest
    later one (smallest id). With ``inclusive``, equal timestamps also match. Null keys and timestamps
    never match. Both sides are unioned and sorted, which avoids generating candidate pairs.
    """
    right_sorts_first = inclusive != forward

    def prepare_side(
        timeline: Timeline, sorts_last: bool, struct_name: str
    ) -> DataFrame:
        return timeline.rows.select(
            join_key,
            F.col(timeline.time).alias("_time"),
            F.lit(sorts_last).alias("_side"),
            F.col(timeline.id).alias("_id"),
            F.struct(*timeline.rows.columns).alias(struct_name),
        )

    has_key_and_time = F.isnotnull(join_key) & F.isnotnull("_time")
    combined = union_by_name(
        prepare_side(left, right_sorts_first, "_probe"),
        prepare_side(right, not right_sorts_first, "_point").where(has_key_and_time),
    )
    groups = OrderedGroups.of(combined, [join_key], ["_time", "_side", "_id"])
    with_nearest = groups.with_next if forward else groups.with_previous
    return (
        with_nearest("match", F.col("_point"))
        .rows.where(F.isnotnull("_probe"))
        .select("_probe.*", F.when(has_key_and_time, F.col("match")).alias("match"))
    )
