"""Compute per-vendor outlier scores for payments, to build a review queue."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import nan_to_null, coalesce_zero
from ordermart.functions.times import SECONDS_PER_DAY, hours_between
from ordermart.operators.dedupe import get_current_rows
from ordermart.operators.joins import broadcast_if_small, skew_join
from ordermart.operators.union import union_by_name
from ordermart.sources.scratch import checkpointed

SIGNALS = ("amount", "order_share", "time_of_day", "delay", "retries", "refunds")

# Each vendor's histogram is smoothed with the global distribution, weighted as this many payments.
GLOBAL_PRIOR_WEIGHT = 50

# Payments whose combined signals are about a thousand times rarer than usual are flagged for review.
REVIEW_THRESHOLD = 7.0

# Placeholder order ids shared by many customers. These orders carry no information about their
# payments, which would otherwise fill the review queue.
PLACEHOLDER_ORDERS = ("ORD-240101-000000000",)

_RARITY_KEY = ("of_signal", "of_scale", "of_vendor", "of_band")


def score_payments(
    payments: DataFrame,
    orders: DataFrame,
    refunds: DataFrame,
    placeholder_ids: Collection[str] = PLACEHOLDER_ORDERS,
) -> DataFrame:
    """Return each payment's per-signal scores, total score and top contributing signal.

    Each signal is binned, and a bin's score is the log ratio of the vendor's peak density to its
    own (Goldstein and Dengel, "Histogram-based outlier score", 2012). A signal scores 0 if it can't
    be computed for a payment or depends on an order in ``placeholder_ids``. All other orders are
    included, regardless of how many payments they have.
    """
    binned = checkpointed(_bin_signals(payments, orders, refunds, placeholder_ids))
    rarity_scores = broadcast_if_small(checkpointed(_compute_rarity_scores(binned)))
    scored = binned
    for signal in SIGNALS:
        score_lookup = rarity_scores.toDF(*_RARITY_KEY, f"{signal}_score")
        join_condition = f"""of_signal = '{signal}' AND of_scale = {_scale_sql(signal)}
                       AND of_vendor <=> vendor_id AND of_band = {signal}_band"""
        scored = scored.join(score_lookup, F.expr(join_condition), "left").drop(
            *_RARITY_KEY
        )

    scores = {
        signal: F.round(coalesce_zero(f"{signal}_score"), 4) for signal in SIGNALS
    }
    total = F.round(sum(scores.values()), 4)
    top_signal = F.greatest(
        *(
            F.struct(score.alias("score"), F.lit(name).alias("name"))
            for name, score in scores.items()
        )
    )
    return scored.select(
        *binned.drop(*(f"{signal}_band" for signal in SIGNALS)).columns,
        *(score.alias(f"{signal}_score") for signal, score in scores.items()),
        total.alias("unusual_score"),
        F.when(total > 0, top_signal["name"]).alias("main_reason"),
        (total >= REVIEW_THRESHOLD).alias("needs_review"),
    )


def _bin_signals(
    payments: DataFrame,
    orders: DataFrame,
    refunds: DataFrame,
    placeholder_ids: Collection[str],
) -> DataFrame:
    """Return each current payment with a histogram bin for each signal."""
    payment_columns = (
        "payment_id",
        "order_id",
        "vendor_id",
        "amount",
        "currency",
        "attempted_at",
    )
    attempts = checkpointed(
        get_current_rows(payments, "payment_id").select(*payment_columns)
    )
    transactions = union_by_name(
        attempts.select("order_id", "payment_id"),
        get_current_rows(refunds, "refund_id").select("order_id", "refund_id"),
    )
    transaction_counts = transactions.groupBy("order_id").agg(
        F.count("payment_id").alias("attempts"), F.count("refund_id").alias("refunds")
    )
    order_features = transaction_counts.where(
        ~F.col("order_id").isin(list(placeholder_ids))
    ).join(
        orders.selectExpr(
            "order_id", "gross_amount", "currency AS order_currency", "created_at"
        ),
        "order_id",
        "left",
    )
    amount = nan_to_null("amount")
    amount_due = F.when(
        F.col("currency") == F.col("order_currency"), nan_to_null("gross_amount")
    )
    bins = {
        "amount": _log_bin(amount, 2),
        "order_share": _log_bin(10 * (F.try_divide(amount, amount_due) - 1), 2),
        "time_of_day": F.floor(
            F.pmod(F.unix_seconds("attempted_at"), F.lit(SECONDS_PER_DAY)) / 10_800
        ),
        "delay": _log_bin(hours_between("created_at", "attempted_at"), 4),
        "retries": F.ceil(F.log2("attempts")),
        "refunds": F.ceil(F.log2(F.col("refunds") + 1)),
    }
    return skew_join(attempts, order_features, "order_id").select(
        *payment_columns,
        *(bins[signal].cast("int").alias(f"{signal}_band") for signal in SIGNALS),
    )


def _log_bin(value: Column, base: float) -> Column:
    """Assign ``value`` to logarithmic bins that widen by a factor of ``base`` on both sides of zero."""
    return (F.signum(value) * F.round(F.log(float(base), F.abs(value) + 1))).try_cast(
        "int"
    )


def _scale_sql(signal: str) -> str:
    """Return SQL for the unit within which a signal's bins are comparable."""
    return "upper(currency)" if signal == "amount" else "''"


def _compute_rarity_scores(binned: DataFrame) -> DataFrame:
    """Score every observed combination of signal, scale, vendor and bin."""
    stack_args = ", ".join(
        f"'{signal}', {_scale_sql(signal)}, {signal}_band" for signal in SIGNALS
    )
    counts = checkpointed(
        binned.selectExpr(
            "vendor_id", f"stack({len(SIGNALS)}, {stack_args}) AS (signal, scale, band)"
        )
        .dropna(subset=["scale", "band"])
        .groupBy("signal", "scale", "vendor_id", "band")
        .count()
    )
    histogram_window = Window.partitionBy("signal", "scale")
    neighbours = (
        offset_fn("band").over(histogram_window.orderBy("band"))
        for offset_fn in (F.lag, F.lead)
    )
    # A bin's width is the distance to its nearest non-empty bin, so isolated bins get a lower density.
    width = F.coalesce(
        F.least(*(F.abs(F.col("band") - neighbour) for neighbour in neighbours)),
        F.lit(1),
    )
    global_histogram = counts.groupBy("signal", "scale", "band").agg(
        (F.sum("count") / F.sum(F.sum("count")).over(histogram_window)).alias(
            "shop_share"
        ),
        width.alias("width"),
    )
    density = (F.col("count") + GLOBAL_PRIOR_WEIGHT * F.col("shop_share")) / F.col(
        "width"
    )
    max_density = F.max(density).over(
        Window.partitionBy("signal", "scale", "vendor_id")
    )
    return counts.join(global_histogram, ["signal", "scale", "band"]).select(
        "signal",
        "scale",
        "vendor_id",
        "band",
        F.log(max_density / density).alias("score"),
    )
