"""Queries for the daily summary and the dimension tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.entities import ORDER, PAYMENT, REFUND
from ordermart.functions.times import timestamp_literal
from ordermart.jobs import dimensions as dimension_jobs
from ordermart.jobs.full import get_current_records, reprocess_log
from ordermart.jobs.summary import summarize, summarize_yesterday, upsert_and_restate
from ordermart.operators.union import union_by_name
from ordermart.plans import dimensions
from ordermart.plans.orders import get_latest_staged_orders
from ordermart.plans.summary import activity_outside_summary, daily_summary
from ordermart.queries import RUN_TIME
from ordermart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_VENDOR,
    FACT_ORDER_DAILY,
    FACT_ORDERS,
    FACT_PAYMENTS,
    FACT_REFUNDS,
    FACTS,
    STAGED_ORDERS,
)
from ordermart.sources.scratch import checkpointed
from ordermart.sources.snapshot import Snapshot, read_tables
from ordermart.sources.warehouse import Warehouse

NIGHTLY_RUN_DATE = date(2024, 10, 19)

_SUMMARISED_FACTS = (FACT_ORDERS, FACT_PAYMENTS, FACT_REFUNDS)


def read_stored_summary(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(FACT_ORDER_DAILY).drop("_computed_at")


def daily_summary_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary directly from the raw log, without writing intermediate tables."""
    log = Snapshot(spark, data_dir).log()
    return daily_summary(
        *(get_current_records(log, entity) for entity in (ORDER, PAYMENT, REFUND))
    )


def daily_summary_load(
    spark: SparkSession, data_dir: str, run_date: date = NIGHTLY_RUN_DATE
) -> DataFrame:
    """Run the nightly load for the day before ``run_date`` and return the stored summary."""
    warehouse = Snapshot(spark, data_dir).trial_warehouse(*_SUMMARISED_FACTS)
    summarize_yesterday(warehouse, run_date, RUN_TIME)
    return read_stored_summary(warehouse)


def daily_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history and return the stored summary."""
    warehouse = Snapshot(spark, data_dir).trial_warehouse(*_SUMMARISED_FACTS)
    summarize(warehouse, None, RUN_TIME)
    return read_stored_summary(warehouse)


def daily_summary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refunds and payment outcomes that are not counted in the daily summary."""
    return activity_outside_summary(*read_tables(spark, data_dir, *_SUMMARISED_FACTS))


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged orders and return the stored summary with the restated dates flagged."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.trial_warehouse(*_SUMMARISED_FACTS)
    summarize(warehouse, None, RUN_TIME - timedelta(days=1))
    batch = checkpointed(get_latest_staged_orders(snapshot.read(STAGED_ORDERS)))
    upsert_and_restate(warehouse, {ORDER: batch}, RUN_TIME)
    is_restated = F.col("_computed_at") == timestamp_literal(RUN_TIME)
    return (
        warehouse.read(FACT_ORDER_DAILY)
        .withColumn("restated", is_restated)
        .drop("_computed_at")
    )


def full_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the full log into the fact tables and return the stored summary for all dates."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.trial_warehouse(*FACTS)
    reprocess_log(
        snapshot.log(), warehouse, f"{warehouse.path}/reports", "all", RUN_TIME
    )
    return read_stored_summary(warehouse)


def refresh_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and export the four dimensions, then return their stored members."""
    warehouse = Snapshot(spark, data_dir).trial_warehouse(FACT_ORDERS)
    dimension_jobs.refresh_dimensions(warehouse, f"{warehouse.path}/exports")
    attributes = {
        DIM_DATE: ["day_of_week AS member_name"],
        DIM_CUSTOMER: ["first_order_date"],
        DIM_VENDOR: ["vendor_name AS member_name"],
        DIM_PRODUCT: ["product_name AS member_name", "category", "unit_price"],
    }
    members = (
        warehouse.read(spec).selectExpr(
            f"'{spec.name.removeprefix('dim_')}' AS dimension",
            f"string({spec.required_column}) AS member_key",
            *columns,
        )
        for spec, columns in attributes.items()
    )
    return union_by_name(*members)


def dim_date_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the order count for each day."""
    (orders,) = read_tables(spark, data_dir, FACT_ORDERS)
    return dimensions.with_order_counts(dimensions.build_date_dimension(spark), orders)


def customer_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from the staged orders and return the dimension with each row's merge outcome."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.trial_warehouse()
    warehouse.table(DIM_CUSTOMER).overwrite(
        dimensions.customers(snapshot.read(FACT_ORDERS))
    )
    outcomes = dimension_jobs.merge_customers(
        warehouse, dimensions.customers(snapshot.read(STAGED_ORDERS))
    )
    return (
        warehouse.read(DIM_CUSTOMER)
        .join(outcomes, "customer_id", "left")
        .selectExpr(
            "customer_id", "first_order_date", "coalesce(outcome, 'kept') AS outcome"
        )
    )


def customer_profile_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension enriched with emails from order payloads and return the profiles."""
    snapshot = Snapshot(spark, data_dir)
    return dimension_jobs.enrich_customers(
        snapshot.trial_warehouse(FACT_ORDERS), snapshot.log()
    )


def product_dimension_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product dimension from order lines and return the products with their sales."""
    snapshot = Snapshot(spark, data_dir)
    products = dimension_jobs.rebuild_products(
        snapshot.trial_warehouse(), snapshot.log()
    )
    return products.drop("product_name", "category")
