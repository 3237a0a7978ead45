"""Predict the outcomes of orders, payments and shipments.

Each model is a saved Spark ML pipeline that derives its own features, so it scores plain fact rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import hours_between, timestamp_literal
from ordermart.models.linear import (
    fit_classifier,
    fit_regressor,
    positive_probability,
    relative_amount_bucket,
)
from ordermart.operators.dedupe import get_current_rows
from ordermart.schemas import (
    FACT_ORDERS,
    FACT_PAYMENTS,
    FACT_REFUNDS,
    FACT_SHIPMENTS,
    TableSpec,
)
from ordermart.sources.scratch import checkpointed


@dataclass(frozen=True)
class OutcomeModel:
    """Definition of a model that predicts an outcome for the first table in ``facts``.

    ``examples`` takes the fact tables and returns that table's rows with the outcome in the column
    named by ``label``.
    """

    facts: tuple[TableSpec, ...]
    examples: Callable[..., DataFrame]
    time: str
    label: str
    fit: Callable[[DataFrame], PipelineModel]
    prediction: Callable[[], Column]

    def train(
        self, examples: DataFrame, cutoff: datetime, model_dir: str
    ) -> PipelineModel:
        """Train on the labelled examples before ``cutoff`` and save the model to a new directory."""
        is_training = (F.col(self.time) < timestamp_literal(cutoff)) & F.isnotnull(
            self.label
        )
        self.fit(examples.where(is_training)).save(str(model_dir))
        # Reload: a freshly fitted model references its session, which cannot be sent to executors.
        return PipelineModel.load(str(model_dir))

    def score(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        """Add the prediction column to ``df``. No label column is required."""
        return model.transform(df).select(*df.columns, self.prediction())

    def backtest(
        self, examples: DataFrame, cutoff: datetime, model_dir: str
    ) -> DataFrame:
        """Train on the examples before ``cutoff`` and return labels and predictions from then on."""
        examples = checkpointed(examples)
        test_df = examples.where(F.col(self.time) >= timestamp_literal(cutoff))
        model = self.train(examples, cutoff, model_dir)
        return model.transform(test_df).select(
            *self.facts[0].key, self.label, self.prediction()
        )


def refund_examples(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Label each order by whether it has a refund."""
    refunded = refunds.select("order_id", F.lit(True).alias("was_refunded")).distinct()
    return orders.join(refunded, "order_id", "left").fillna({"was_refunded": False})


def failure_examples(payments: DataFrame) -> DataFrame:
    """Return completed payment attempts, labelled by whether they failed."""
    completed = get_current_rows(payments, "payment_id").where(
        "status IN ('success', 'failed')"
    )
    return completed.withColumn("has_failed", F.col("status") == "failed")


def transit_examples(shipments: DataFrame) -> DataFrame:
    """Label each shipment with its transit time in hours, which is null until delivery."""
    hours = hours_between("dispatched_at", "delivered_at")
    return get_current_rows(shipments, "shipment_id").withColumn(
        "actual_hours", F.when(hours >= 0, hours)
    )


def _fit_refund_risk(orders: DataFrame) -> PipelineModel:
    features = {
        "by_vendor": "vendor_id",
        "by_currency": "upper(currency)",
        "by_size": relative_amount_bucket(orders, "gross_amount"),
    }
    return fit_classifier(orders, features, F.col("was_refunded"), shrinkage=4)


def _fit_payment_failure(attempts: DataFrame) -> PipelineModel:
    features = {
        "by_method": "payment_method",
        "by_vendor": "vendor_id",
        "by_currency": "upper(currency)",
        "by_size": relative_amount_bucket(attempts, "amount"),
        "by_quarter_of_day": "string(pmod(unix_seconds(attempted_at), 86400) div 21600)",
    }
    return fit_classifier(attempts, features, F.col("has_failed"), shrinkage=4)


def _fit_transit_time(shipments: DataFrame) -> PipelineModel:
    """Fit log transit time, since effects are multiplicative.

    The log transform also targets the typical time rather than the arithmetic mean.
    """
    features = {
        "by_carrier": "carrier",
        "by_vendor": "vendor_id",
        "by_weekday": "string(pmod(floor(unix_seconds(dispatched_at) / 86400), 7))",
    }
    return fit_regressor(shipments, features, F.log1p("actual_hours"), shrinkage=3)


REFUND_RISK = OutcomeModel(
    facts=(FACT_ORDERS, FACT_REFUNDS),
    examples=refund_examples,
    time="created_at",
    label="was_refunded",
    fit=_fit_refund_risk,
    prediction=lambda: positive_probability().alias("refund_probability"),
)

PAYMENT_FAILURE = OutcomeModel(
    facts=(FACT_PAYMENTS,),
    examples=failure_examples,
    time="attempted_at",
    label="has_failed",
    fit=_fit_payment_failure,
    prediction=lambda: positive_probability().alias("failure_probability"),
)

TRANSIT_TIME = OutcomeModel(
    facts=(FACT_SHIPMENTS,),
    examples=transit_examples,
    time="dispatched_at",
    label="actual_hours",
    fit=_fit_transit_time,
    prediction=lambda: F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(
        "predicted_hours"
    ),
)

OUTCOME_MODELS = {
    "refund-risk": REFUND_RISK,
    "payment-failure": PAYMENT_FAILURE,
    "transit-time": TRANSIT_TIME,
}
