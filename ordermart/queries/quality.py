"""Data quality checks and audits for the warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ordermart.entities import ENTITIES
from ordermart.jobs.quality import read_quality_metrics, write_quality_report
from ordermart.plans import audits, quality
from ordermart.queries import RUN_TIME
from ordermart.schemas import EVENTS_RAW, FACT_ORDERS, FACT_PAYMENTS, FACT_REFUNDS
from ordermart.sources.snapshot import Snapshot, read_tables


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily data quality report and read its metrics back."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.trial_warehouse(FACT_ORDERS, FACT_PAYMENTS, FACT_REFUNDS)
    report_dir = f"{warehouse.path}/reports"
    write_quality_report(snapshot.log(), warehouse, report_dir, RUN_TIME)
    return read_quality_metrics(spark, report_dir).drop("generated_at")


def paid_orders_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders marked as paid that have no payment record."""
    unpaid = quality.paid_without_payment(
        *read_tables(spark, data_dir, FACT_ORDERS, FACT_PAYMENTS)
    )
    return unpaid.drop("status", "updated_at", "_ingested_at")


def flag_refunds(
    spark: SparkSession, data_dir: str, grace: timedelta = timedelta(0)
) -> DataFrame:
    """Return all stored refunds with flags marking the orphaned and late ones."""
    return quality.with_refund_flags(
        *read_tables(spark, data_dir, FACT_REFUNDS, FACT_ORDERS), grace
    )


def payment_success_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by payment success rate, lowest first."""
    return quality.rank_by_success_rate(*read_tables(spark, data_dir, FACT_PAYMENTS))


def orphan_order_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that have no order ID or reference an unknown or late-arriving order."""
    return audits.find_invalid_order_references(
        *read_tables(spark, data_dir, EVENTS_RAW, FACT_ORDERS)
    )


def raw_to_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw log against the fact tables to find missing or mismatched records."""
    snapshot = Snapshot(spark, data_dir)
    facts = {entity.name: snapshot.read(entity.fact) for entity in ENTITIES}
    return audits.reconcile_facts(snapshot.read(EVENTS_RAW), facts)
