"""Build sketches of large tables and answer approximate queries from the stored sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.bloom import BLOOM_SCHEMA, build_bloom_filter, with_membership
from ordermart.plans.ingest import is_accepted, validate_feed_lines
from ordermart.plans.sketches import (
    CUSTOMER_SKETCHES,
    active_customers,
    customer_sketches,
)
from ordermart.schemas import FACT_ORDERS, TableSpec
from ordermart.sources.raw_log import RawLog
from ordermart.sources.warehouse import Warehouse

EVENT_ID_FILTER = TableSpec("event_id_filter", BLOOM_SCHEMA, key=("block_no",))


def rebuild_customer_sketches(warehouse: Warehouse) -> int:
    """Rebuild the sketches of distinct customers, one per vendor and month."""
    sketches_df = customer_sketches(warehouse.read(FACT_ORDERS))
    return warehouse.table(CUSTOMER_SKETCHES).overwrite(sketches_df)


def estimate_active_customers(warehouse: Warehouse) -> DataFrame:
    return active_customers(warehouse.read(CUSTOMER_SKETCHES))


def rebuild_event_id_filter(warehouse: Warehouse, raw_log: RawLog) -> int:
    """Rebuild the Bloom filter of all logged event ids."""
    return warehouse.table(EVENT_ID_FILTER).overwrite(
        build_bloom_filter(raw_log.read(), "event_id")
    )


def probe_event_id_filter(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Flag each accepted event id that may already be in the raw log, according to the stored Bloom filter."""
    event_ids_df = (
        validate_feed_lines(lines_df.select("line_text"))
        .where(is_accepted())
        .groupBy("event_id")
        .agg(F.count("*").alias("line_count"))
    )
    return with_membership(
        event_ids_df, "event_id", warehouse.read(EVENT_ID_FILTER), "maybe_stored"
    )
