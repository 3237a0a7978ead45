"""Queries that train models on a dataset's earlier records and apply them to its later records."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermart.models import outcomes
from ordermart.models.aliases import suggest_aliases
from ordermart.models.forecast import forecast_orders
from ordermart.models.recommendations import backtest_recommendations
from ordermart.models.segments import with_segments
from ordermart.models.unusual_payments import score_payments
from ordermart.plans.customers import customer_value
from ordermart.queries.records import order_line_items
from ordermart.schemas import (
    EVENTS_RAW,
    FACT_ORDERS,
    FACT_PAYMENTS,
    FACT_REFUNDS,
    FX_RATES,
)
from ordermart.sources.scratch import scratch_dir
from ordermart.sources.snapshot import read_tables

TRAINING_CUTOFF = datetime(2024, 9, 1, tzinfo=UTC)
PURCHASE_CUTOFF = datetime(2025, 1, 20, tzinfo=UTC)
FORECAST_START = date(2024, 12, 4)


def refund_risk_model(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the refund probability of each order created at or after ``cut``."""
    return _backtest(outcomes.REFUND_RISK, spark, data_dir, cut)


def payment_failure_model(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the failure probability of each payment attempted at or after ``cut``."""
    return _backtest(outcomes.PAYMENT_FAILURE, spark, data_dir, cut)


def delivery_time_model(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the transit time of each shipment dispatched at or after ``cut``."""
    return _backtest(outcomes.TRANSIT_TIME, spark, data_dir, cut)


def vendor_order_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each vendor's daily order count for the four weeks from ``start``."""
    return forecast_orders(*read_tables(spark, data_dir, FACT_ORDERS), start)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and spend."""
    return with_segments(
        customer_value(*read_tables(spark, data_dir, FACT_ORDERS, FX_RATES))
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cut: datetime = PURCHASE_CUTOFF
) -> DataFrame:
    """Recommend five new products per customer and flag those purchased at or after ``cut``."""
    return backtest_recommendations(order_line_items(spark, data_dir), cut)


def suggest_payload_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely canonical field for each unmapped payload key."""
    return suggest_aliases(*read_tables(spark, data_dir, EVENTS_RAW))


def unusual_payment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each payment relative to its vendor's payments."""
    return score_payments(
        *read_tables(spark, data_dir, FACT_PAYMENTS, FACT_ORDERS, FACT_REFUNDS)
    )


def _backtest(
    model: outcomes.OutcomeModel, spark: SparkSession, data_dir: str, cut: datetime
) -> DataFrame:
    examples = model.examples(*read_tables(spark, data_dir, *model.facts))
    return model.backtest(examples, cut, f"{scratch_dir(spark)}/model")
