"""Fill date gaps in sparse daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_column: str, end_date: Column
) -> DataFrame:
    """Add a zero-filled row for each missing day from a key's first date through ``end_date``.

    ``daily_df`` has one row per key and day, so each window partition is bounded by the date range.
    """
    next_date = F.lead(date_column).over(Window.partitionBy(*keys).orderBy(date_column))
    metric_columns = [
        name for name in daily_df.columns if name not in (*keys, date_column)
    ]
    is_observed = F.col("_day") == F.col(date_column)
    return (
        daily_df.where(F.col(date_column) <= end_date)
        .withColumn("_until", F.coalesce(F.date_sub(next_date, 1), end_date))
        .withColumn(
            "_offset",
            F.explode(F.sequence(F.lit(0), F.datediff("_until", date_column))),
        )
        .withColumn("_day", F.date_add(date_column, "_offset"))
        .select(
            *keys,
            F.col("_day").alias(date_column),
            *(
                F.when(is_observed, F.col(name)).otherwise(0).alias(name)
                for name in metric_columns
            ),
        )
    )
