"""Idempotent loads of a single batch into a single table."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermart.entities import ORDER, Entity
from ordermart.functions.times import timestamp_literal
from ordermart.operators.joins import filter_new_rows
from ordermart.operators.merge import IS_STORED, build_upsert_rows
from ordermart.plans.orders import get_latest_staged_orders, merge_orders
from ordermart.schemas import FACT_ORDERS, ORDERS_STAGING
from ordermart.sources.table import Table
from ordermart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    inserted: int = 0
    updated: int = 0

    def plus(self, other: "LoadCounts") -> "LoadCounts":
        return LoadCounts(self.inserted + other.inserted, self.updated + other.updated)


def to_fact_rows(
    records_df: DataFrame, entity: Entity, run_time: datetime
) -> DataFrame:
    """Select the normalised record columns and add the load timestamp as ``_ingested_at``."""
    return records_df.select(
        *entity.record_columns, timestamp_literal(run_time).alias("_ingested_at")
    )


def load_fact(warehouse: Warehouse, entity: Entity, batch_df: DataFrame) -> LoadCounts:
    """Merge a batch of orders, or append the rows with new keys for any other entity.

    The batch must be unique by key. It is read more than once, so it should be materialised or cached.
    """
    fact_table = warehouse.table(entity.fact)
    if entity.name == ORDER.name:
        return _upsert_with_counts(
            fact_table, merge_orders(fact_table.read(), batch_df)
        )
    return insert_new_rows(fact_table, batch_df)


def insert_new_rows(table: Table, batch_df: DataFrame) -> LoadCounts:
    """Append rows whose key is not in the table. Existing rows are unchanged, even if the batch differs."""
    inserted_count = table.append(
        filter_new_rows(batch_df, table.read(), table.spec.key)
    )
    return _log_load_counts(table, LoadCounts(inserted_count))


def upsert_rows(table: Table, batch_df: DataFrame) -> LoadCounts:
    """Upsert by key, overwriting every column of a matched row, even with nulls."""
    key = table.spec.required_column
    return _upsert_with_counts(
        table, build_upsert_rows(table.read().select(key), batch_df, key)
    )


def merge_staged_orders(
    warehouse: Warehouse, staged_orders_df: DataFrame
) -> LoadCounts:
    """Write each order's latest staged version to the staging table, then merge it into the fact table."""
    staging_table = warehouse.table(ORDERS_STAGING)
    warehouse.table(FACT_ORDERS).create()
    if not staging_table.overwrite(get_latest_staged_orders(staged_orders_df)):
        return LoadCounts()
    return load_fact(warehouse, ORDER, staging_table.read())


def _upsert_with_counts(table: Table, merged_df: DataFrame) -> LoadCounts:
    observation = Observation()
    written_count = table.upsert(
        merged_df.observe(observation, F.count_if(IS_STORED).alias("updated")).drop(
            IS_STORED
        )
    )
    updated_count = observation.get["updated"] if written_count else 0
    return _log_load_counts(
        table, LoadCounts(written_count - updated_count, updated_count)
    )


def _log_load_counts(table: Table, counts: LoadCounts) -> LoadCounts:
    logger.info("%s: %d inserted, %d updated", table.spec.name, *counts)
    return counts
