"""Payment analytics: settlement, duplicate charges, retry recovery and refund matching."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import (
    to_exact_amount,
    exact_sum,
    nan_to_null,
    coalesce_zero,
    sum_exact_amounts,
    round_to_cents,
)
from ordermart.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    to_micros,
    whole_seconds_between,
)
from ordermart.operators.asof import Timeline, asof_join
from ordermart.operators.dedupe import get_current_rows
from ordermart.operators.joins import skew_join
from ordermart.operators.ordered import OrderedGroups
from ordermart.operators.union import union_by_name
from ordermart.sources.scratch import checkpointed

DOUBLE_CHARGE_WINDOW = timedelta(minutes=10)
RETRY_WINDOW = timedelta(hours=24)
PAYMENT_WINDOW = timedelta(hours=24)


def _is_success() -> Column:
    return F.col("status") == "success"


def compute_settlements(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Reconcile each order's amount with its payments and refunds in the same currency.

    The settlement is unknown if any payment or refund has a different currency or no amount.
    """
    successful_payments = get_current_rows(payments, "payment_id").where(_is_success())
    transactions = union_by_name(
        successful_payments.selectExpr("order_id", "currency", "amount AS paid"),
        get_current_rows(refunds, "refund_id").selectExpr(
            "order_id", "currency", "amount AS refunded"
        ),
    )
    currency_totals = transactions.groupBy(
        "order_id", F.col("currency").alias("moved_in")
    ).agg(
        exact_sum("paid").alias("paid"),
        exact_sum("refunded").alias("refunded"),
        F.count("*").alias("movements"),
        F.count(nan_to_null(F.coalesce("paid", "refunded"))).alias("with_amount"),
    )

    def if_same_currency(column: str) -> Column:
        return F.when(F.col("moved_in") == F.col("currency"), F.col(column))

    order_columns = ("order_id", "currency", "gross_amount")
    totals = (
        orders.select(*order_columns)
        .join(currency_totals, "order_id", "left")
        .groupBy(*order_columns)
        .agg(
            coalesce_zero(
                round_to_cents(sum_exact_amounts(if_same_currency("paid")))
            ).alias("paid_amount"),
            coalesce_zero(
                round_to_cents(sum_exact_amounts(if_same_currency("refunded")))
            ).alias("refunded_amount"),
            (
                coalesce_zero(F.sum("movements"))
                - coalesce_zero(F.sum(if_same_currency("with_amount")))
            ).alias("skipped_count"),
        )
    )
    due_amount = round_to_cents(to_exact_amount("gross_amount"))
    paid_amount = F.col("paid_amount")
    return totals.withColumn(
        "settlement",
        F.when(
            due_amount.isNull() | F.isnull("currency") | (F.col("skipped_count") > 0),
            "unknown",
        )
        .when(F.col("refunded_amount") > paid_amount, "over_refunded")
        .when(paid_amount == due_amount, "settled")
        .when(paid_amount == 0, "unpaid")
        .when(paid_amount < due_amount, "underpaid")
        .otherwise("overpaid"),
    )


def find_duplicate_charges(
    payments: DataFrame, window: timedelta = DOUBLE_CHARGE_WINDOW
) -> DataFrame:
    """Find successful payments that follow another for the same order and amount within ``window``."""
    charges = (
        get_current_rows(payments, "payment_id")
        .where(_is_success() & (nan_to_null("amount") > 0))
        .select("payment_id", "order_id", "amount", "currency", "attempted_at")
        .dropna()
    )
    gap_columns = ("previous.attempted_at", "attempted_at")
    return (
        OrderedGroups.of(
            charges, ["order_id", "currency", "amount"], ["attempted_at", "payment_id"]
        )
        .with_previous("previous", F.struct("payment_id", "attempted_at"))
        .rows.where(micros_between(*gap_columns) <= to_micros(window))
        .select(
            *charges.columns,
            F.col("previous.payment_id").alias("previous_payment_id"),
            whole_seconds_between(*gap_columns).alias("gap_seconds"),
        )
    )


def retry_recovery(payments: DataFrame, window: timedelta = RETRY_WINDOW) -> DataFrame:
    """Count failures followed by a success on the same order within ``window``, per vendor and method."""
    attempts = (
        get_current_rows(payments, "payment_id")
        .dropna(subset=["order_id", "attempted_at"])
        .select(
            "payment_id",
            "order_id",
            "vendor_id",
            "status",
            "payment_method",
            "attempted_at",
        )
    )
    failures = asof_join(
        Timeline(
            attempts.where(F.col("status") == "failed"), "attempted_at", "payment_id"
        ),
        Timeline(attempts.where(_is_success()), "attempted_at", "payment_id"),
        "order_id",
        forward=True,
        inclusive=False,
    )
    recovery_micros = micros_between("attempted_at", "match.attempted_at")
    is_recovered = recovery_micros <= to_micros(window)
    has_switched_method = F.col("match.payment_method") != F.col("payment_method")
    return failures.groupBy("vendor_id", "payment_method").agg(
        F.count("*").alias("failed_count"),
        F.count_if(is_recovered).alias("recovered_count"),
        F.count_if(is_recovered & has_switched_method).alias("switched_count"),
        (F.count_if(is_recovered) / F.count("*")).alias("recovery_rate"),
        (F.avg(F.when(is_recovered, recovery_micros)) / MICROS_PER_SECOND).alias(
            "mean_recovery_seconds"
        ),
    )


def match_refunds(refunds: DataFrame, payments: DataFrame) -> DataFrame:
    """Match refunds by payment id, falling back to the order's latest successful payment as of the refund."""
    current_payments = checkpointed(
        get_current_rows(payments, "payment_id").select(
            "payment_id", "order_id", "status", "attempted_at"
        )
    )
    current_refunds = checkpointed(
        get_current_rows(refunds, "refund_id").select(
            "refund_id", "order_id", "payment_id", "refunded_at"
        )
    )
    payment = F.struct("payment_id", "order_id", "attempted_at")
    joined_by_id = skew_join(
        current_refunds,
        current_payments.select("payment_id", payment.alias("stated")),
        "payment_id",
    )
    matched = asof_join(
        Timeline(joined_by_id, "refunded_at", "refund_id"),
        Timeline(
            current_payments.where(_is_success()).drop("status"),
            "attempted_at",
            "payment_id",
        ),
        "order_id",
        forward=False,
        inclusive=True,
    )
    match_kind = F.when(F.isnotnull("stated"), "stated").when(
        F.isnotnull("match"), "inferred"
    )
    matched_payment = F.coalesce("stated", "match")
    return matched.select(
        "refund_id",
        "order_id",
        "refunded_at",
        match_kind.otherwise("none").alias("match_kind"),
        matched_payment["payment_id"].alias("matched_payment_id"),
        matched_payment["attempted_at"].alias("matched_attempted_at"),
    )


def match_first_payments(
    orders: DataFrame,
    successful_payments: DataFrame,
    window: timedelta = PAYMENT_WINDOW,
) -> DataFrame:
    """Match each order to its earliest successful payment within ``window`` of creation, if any."""
    matched = asof_join(
        Timeline(orders, "created_at", "order_id"),
        Timeline(successful_payments, "attempted_at", "payment_id"),
        "order_id",
        forward=True,
        inclusive=True,
    )
    is_within_window = micros_between("created_at", "match.attempted_at") <= to_micros(
        window
    )
    return matched.withColumn(
        "match", F.when(is_within_window, F.col("match"))
    ).selectExpr(
        "order_id",
        "created_at",
        "match.payment_id AS payment_id",
        "match.attempted_at AS paid_at",
        "match IS NULL AS is_unpaid",
    )


def failure_windows(attempts: DataFrame) -> DataFrame:
    """Aggregate payment outcomes per method over one-hour windows sliding every 15 minutes."""
    return (
        attempts.groupBy(
            F.window("attempted_at", "1 hour", "15 minutes"), "payment_method"
        )
        .agg(
            F.count("*").alias("attempt_count"),
            F.count_if(_is_success()).alias("success_count"),
            F.count_if(F.col("status") == "failed").alias("failed_count"),
        )
        .selectExpr(
            "window.start AS window_start",
            "* EXCEPT (window)",
            "failed_count / attempt_count AS failure_rate",
        )
    )
