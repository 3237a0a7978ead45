"""Business reports on revenue, payments, fulfilment, customers and products."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.entities import ORDER, SHIPMENT
from ordermart.jobs.sketches import estimate_active_customers, rebuild_customer_sketches
from ordermart.plans import (
    baskets,
    customers,
    fulfilment,
    payments,
    products,
    revenue,
    sketches,
)
from ordermart.queries.records import order_line_items, refund_line_items
from ordermart.schemas import (
    FACT_ORDERS,
    FACT_PAYMENTS,
    FACT_REFUNDS,
    FACT_SHIPMENTS,
    FACTS,
    FX_RATES,
)
from ordermart.sources.snapshot import Snapshot, read_tables


def revenue_rollup_ngn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross and net revenue in NGN by vendor, month and quarter, with subtotals."""
    return revenue.revenue_rollup(
        *read_tables(spark, data_dir, FACT_ORDERS, FACT_REFUNDS, FX_RATES)
    )


def vendor_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's daily order count to its trailing baseline."""
    return revenue.vendor_trend(*read_tables(spark, data_dir, FACT_ORDERS))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per vendor and currency."""
    return sketches.order_value_quantiles(*read_tables(spark, data_dir, FACT_ORDERS))


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as settled, unpaid, underpaid, overpaid or over-refunded."""
    tables = read_tables(spark, data_dir, FACT_ORDERS, FACT_PAYMENTS, FACT_REFUNDS)
    return payments.compute_settlements(*tables)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat charges for the same order and amount within minutes of each other."""
    return payments.find_duplicate_charges(*read_tables(spark, data_dir, FACT_PAYMENTS))


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed payments recovered by a retry, per vendor and payment method."""
    return payments.retry_recovery(*read_tables(spark, data_dir, FACT_PAYMENTS))


def refund_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the payment it reverses."""
    return payments.match_refunds(
        *read_tables(spark, data_dir, FACT_REFUNDS, FACT_PAYMENTS)
    )


def order_lifecycle_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its milestones and the furthest stage reached."""
    return fulfilment.order_lifecycles(*read_tables(spark, data_dir, *FACTS))


def shipment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipment status transitions and their durations."""
    return fulfilment.status_transitions(Snapshot(spark, data_dir).events(SHIPMENT))


def carrier_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and tail transit times per carrier and month."""
    return fulfilment.carrier_transit_times(
        *read_tables(spark, data_dir, FACT_SHIPMENTS)
    )


def shipments_in_transit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's open and overdue shipments at the end of each day."""
    return fulfilment.carrier_backlog(*read_tables(spark, data_dir, FACT_SHIPMENTS))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly cohort who order again in later months."""
    return customers.cohort_retention(*read_tables(spark, data_dir, FACT_ORDERS))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to 5."""
    rfm_metrics = customers.customer_value(
        *read_tables(spark, data_dir, FACT_ORDERS, FX_RATES)
    )
    return customers.rfm_scores(rfm_metrics)


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer IDs and emails to one identity per person or household."""
    return customers.resolve_identities(Snapshot(spark, data_dir).events(ORDER))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customer sketches and use them to estimate distinct customers at every grain."""
    warehouse = Snapshot(spark, data_dir).trial_warehouse(FACT_ORDERS)
    rebuild_customer_sketches(warehouse)
    return estimate_active_customers(warehouse)


def top_products_per_vendor(
    spark: SparkSession, data_dir: str, per_vendor: int = 10
) -> DataFrame:
    """Return each vendor's top products by sales value."""
    return products.top_products(order_line_items(spark, data_dir), per_vendor)


def product_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units sold and refunded per product."""
    return products.refund_rates(
        order_line_items(spark, data_dir), refund_line_items(spark, data_dir)
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph."""
    return baskets.copurchase_rank(order_line_items(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three products ordered together."""
    return baskets.frequent_sets(order_line_items(spark, data_dir))
