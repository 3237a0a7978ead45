"""Trial runs of the fact table load jobs."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.entities import (
    ENTITIES,
    ORDER,
    PAYMENT,
    REFUND,
    SHIPMENT,
    Entity,
    FieldType,
)
from ordermart.functions.times import utc_date
from ordermart.jobs import loads
from ordermart.jobs.full import rebuild_facts
from ordermart.jobs.gated import run_gated_load
from ordermart.jobs.incremental import run_incremental
from ordermart.jobs.key_change import apply_key_mapping_change
from ordermart.jobs.maintenance import drop_repeats
from ordermart.jobs.summary import summarize
from ordermart.operators.merge import IS_STORED, build_upsert_rows
from ordermart.operators.union import union_by_name
from ordermart.plans.normalize import normalize
from ordermart.plans.orders import get_latest_staged_orders
from ordermart.queries import RUN_TIME
from ordermart.schemas import (
    EVENTS_RAW,
    FACT_ORDERS,
    FACT_SHIPMENTS,
    FACTS,
    STAGED_ORDERS,
    STAR_SCHEMA,
    TableSpec,
)
from ordermart.sources.csv_files import CsvLog
from ordermart.sources.scratch import checkpointed, scratch_dir
from ordermart.sources.snapshot import Snapshot, read_tables

FIRST_RUN_UNTIL = datetime(2025, 1, 15, tzinfo=UTC)
ADDED_ALIASES = ("txn", "amt", "ts", "tracking_code")


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse tables, load the facts, rerun table creation, and count rows per table in SQL."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.trial_warehouse()

    def load_fact(fact: TableSpec) -> None:
        rows = snapshot.read(fact)
        warehouse.table(fact).append(rows)
        warehouse.table(fact).append(rows.where("false"))

    warehouse.create_tables()
    run_concurrently(spark, [partial(load_fact, fact) for fact in FACTS])
    warehouse.create_tables()
    warehouse.register_views(prefix="trial_")
    return spark.sql(
        " UNION ALL ".join(
            f"""SELECT '{spec.name}' AS table_name, '{spec.required_column}' AS required_column,
                       count(*) AS row_count, count(DISTINCT {spec.required_column}) AS distinct_keys
                FROM trial_{spec.name}"""
            for spec in STAR_SCHEMA
        )
    )


def incremental_transform_run(
    spark: SparkSession, data_dir: str, first_run_until: datetime = FIRST_RUN_UNTIL
) -> DataFrame:
    """Load the raw log in two incremental runs and return the union of all four fact tables."""
    snapshot = Snapshot(spark, data_dir)
    log = snapshot.log()
    warehouse = snapshot.trial_warehouse(*FACTS)
    for until in (first_run_until, None):
        run_incremental(
            log, warehouse, f"{warehouse.path}/change_logs", until, RUN_TIME
        )
    return union_by_name(
        *(to_common_schema(warehouse.read(entity.fact), entity) for entity in ENTITIES)
    )


def to_common_schema(fact: DataFrame, entity: Entity) -> DataFrame:
    """Project a fact table onto a schema common to all four fact tables."""
    amount_expr = next(iter(entity.field_names(FieldType.NUMBER)), "double(NULL)")
    return fact.selectExpr(
        f"'{entity.name}' AS entity",
        f"{entity.key} AS record_id",
        "order_id",
        "vendor_id",
        "status" if "status" in entity.record_columns else "string(NULL) AS status",
        f"{amount_expr} AS amount",
        f"{entity.business_time} AS business_time",
    )


def reprocess_alias_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse without ``ADDED_ALIASES``, add them and ``grandTotal``, and return the corrections."""
    snapshot = Snapshot(spark, data_dir)
    log = snapshot.log()
    warehouse = snapshot.trial_warehouse()
    previous_entities = [
        entity.with_keys(
            {
                field.name: [key for key in field.keys if key not in ADDED_ALIASES]
                for field in entity.fields
            }
        )
        for entity in ENTITIES
    ]
    rebuild_facts(log, warehouse, RUN_TIME - timedelta(days=1), previous_entities)
    summarize(warehouse, None, RUN_TIME - timedelta(days=1))
    (amount_field,) = (field for field in ORDER.fields if field.name == "gross_amount")
    order_entity = ORDER.with_keys(
        {amount_field.name: [*amount_field.keys, "grandTotal"]}
    )
    return apply_key_mapping_change(
        log, warehouse, (order_entity, PAYMENT, REFUND, SHIPMENT), RUN_TIME
    )


def gated_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log into empty fact tables with the anomaly threshold enforced, and report on each batch."""
    snapshot = Snapshot(spark, data_dir)
    return run_gated_load(snapshot.log(), snapshot.trial_warehouse(), run_time=RUN_TIME)


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged orders into the orders fact table and return the table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.trial_warehouse(FACT_ORDERS)
    loads.merge_staged_orders(warehouse, snapshot.read(STAGED_ORDERS))
    return warehouse.read(FACT_ORDERS)


def upsert_orders_full_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged orders, replacing entire rows, and return every order with its upsert outcome."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.trial_warehouse(FACT_ORDERS).table(FACT_ORDERS)
    batch = checkpointed(get_latest_staged_orders(snapshot.read(STAGED_ORDERS)))
    upserted_keys = build_upsert_rows(
        table.read().select("order_id"), batch.select("order_id"), "order_id"
    )
    loads.upsert_rows(table, batch)
    outcome = F.when(F.col(IS_STORED), "replaced").when(~F.col(IS_STORED), "inserted")
    return (
        table.read()
        .join(upserted_keys, "order_id", "left")
        .select(*FACT_ORDERS.column_names, outcome.otherwise("kept").alias("outcome"))
    )


def append_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append payments with new IDs from the raw log and return the payments fact table."""
    return _append_new(Snapshot(spark, data_dir), PAYMENT)


def append_new_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append refunds with new IDs from the raw log and return the refunds fact table."""
    return _append_new(Snapshot(spark, data_dir), REFUND)


def append_new_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append shipments with new IDs from the raw log and return the shipments fact table."""
    return _append_new(Snapshot(spark, data_dir), SHIPMENT)


def compact_fact_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the shipments fact table to one current row per shipment and report what was dropped."""
    warehouse = Snapshot(spark, data_dir).trial_warehouse(FACT_SHIPMENTS)
    return drop_repeats(warehouse.table(FACT_SHIPMENTS))


def orders_csv_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged orders to a CSV log in daily batches, replay the last batch, and read the log back."""
    (staged,) = read_tables(spark, data_dir, STAGED_ORDERS)
    log = CsvLog(spark, scratch_dir(spark), STAGED_ORDERS.schema)
    orders_with_id = staged.where(F.isnotnull("order_id"))
    ingest_date = utc_date("_ingested_at")
    for last_batch in log.append_batches(orders_with_id, ingest_date)[-1:]:
        log.append(
            last_batch,
            orders_with_id.where(ingest_date == F.lit(last_batch).cast("date")),
        )
    batch_date = F.col("batch").cast("date").alias("batch_date")
    return log.read().select("row_id", batch_date, *FACT_ORDERS.column_names)


def _append_new(snapshot: Snapshot, entity: Entity) -> DataFrame:
    table = snapshot.trial_warehouse(entity.fact).table(entity.fact)
    records = normalize(snapshot.read(EVENTS_RAW), entity)
    loads.insert_new_rows(
        table, checkpointed(loads.to_fact_rows(records, entity, RUN_TIME))
    )
    return table.read()
