"""Deduplication jobs for tables that were loaded without checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.events import deduplicate_events_with_counts
from ordermart.schemas import EVENTS_RAW, LONG, TIMESTAMP
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import checkpointed
from ordermart.sources.table import Table

DEDUPLICATED_LOG = EVENTS_RAW.named("events_deduplicated").plus(
    stored_count=LONG, last_ingested_at=TIMESTAMP
)


def write_deduplicated_log(log: RawLog, target_dir: str) -> Table:
    """Write a deduplicated copy of the log. The source log is never modified."""
    target_table = Table(log.spark, target_dir, DEDUPLICATED_LOG)
    target_table.overwrite(
        deduplicate_events_with_counts(log.read().select(*EVENTS_RAW.column_names))
    )
    return target_table


def drop_repeats(fact_table: Table) -> DataFrame:
    """Rewrite an append-only fact table, keeping only the latest row per key.

    Returns the retained rows with the number of duplicates removed for each and, if the table has a
    status column, whether any of those duplicates had a different status.
    """
    key = fact_table.spec.required_column
    fact_df = fact_table.read()
    value_cols = [name for name in fact_df.columns if name != key]
    metrics = {"removed_count": F.count("*") - 1}
    if "status" in value_cols:
        # Wrap in a struct so that null compares like any other value.
        metrics["status_changed"] = F.min(F.struct("status")) != F.max(
            F.struct("status")
        )
    deduplicated_df = checkpointed(
        fact_df.groupBy(key)
        .agg(
            F.max_by(F.struct(*value_cols), "_ingested_at").alias("current"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select(key, "current.*", *metrics)
    )
    fact_table.overwrite(deduplicated_df.drop(*metrics))
    return deduplicated_df
