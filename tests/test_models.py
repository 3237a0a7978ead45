"""Tests for models against simple baselines on held-out data, and on injected anomalies and edge cases."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ordermart.entities import ENTITIES
from ordermart.models.aliases import suggest_aliases
from ordermart.models.forecast import forecast_orders
from ordermart.models.outcomes import PAYMENT_FAILURE, REFUND_RISK, TRANSIT_TIME
from ordermart.models.unusual_payments import score_payments
from ordermart.queries import predictions
from ordermart.queries.predictions import (
    FORECAST_START,
    PURCHASE_CUTOFF,
    TRAINING_CUTOFF,
)
from ordermart.queries.sql import load_query_sql
from ordermart.schemas import EVENTS_RAW, FACT_ORDERS, FACT_PAYMENTS, FACT_REFUNDS
from ordermart.sources.snapshot import read_tables
from tests.builders import utc_datetime, make_df
from tests.compare import assert_same_rows, connect

# Labeled examples for each model: key, timestamp, label, and a category whose mean label is the baseline.
REFUNDS_SQL = """SELECT order_id, created_at AS time, vendor_id AS category,
                    EXISTS (FROM fact_refunds WHERE order_id = fact_orders.order_id)::DOUBLE AS label
             FROM fact_orders"""
PAYMENT_FAILURES_SQL = f"""SELECT payment_id, attempted_at AS time, payment_method AS category,
                      (status = 'failed')::DOUBLE AS label
               FROM ({load_query_sql("current_payments")}) WHERE status IN ('success', 'failed')"""
TRANSIT_TIMES_SQL = f"""SELECT shipment_id, dispatched_at AS time, carrier AS category,
                      if(delivered_at >= time, (epoch(delivered_at) - epoch(time)) / 3600, NULL) AS label
               FROM ({load_query_sql("current_shipments")})"""


def table(data_dir: str, sql: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def backtest(spark, data_dir: str, query, examples_sql: str) -> pd.DataFrame:
    """Return the held-out examples with ``label``, ``predicted`` and ``baseline`` columns."""
    examples = table(data_dir, examples_sql)
    training = examples[examples.time < TRAINING_CUTOFF]
    holdout = examples[examples.time >= TRAINING_CUTOFF]
    result = query(spark, data_dir).toArrow().to_pandas()
    result.columns = [examples.columns[0], "reported", "predicted"]
    scored = holdout.merge(result, validate="1:1")
    assert len(scored) == len(holdout) == len(result)
    assert (scored.predicted >= 0).all()
    np.testing.assert_allclose(scored.reported.astype(float), scored.label, atol=1e-6)
    category_means = training.groupby("category").label.mean()
    return scored.assign(
        baseline=scored.category.map(category_means).fillna(training.label.mean())
    )


def test_refund_risk_ranks_orders_better_than_vendor_baseline(spark, shop_dir):
    scored = backtest(spark, shop_dir, predictions.refund_risk_model, REFUNDS_SQL)
    mean_ranks = (
        scored[["predicted", "baseline"]].rank(pct=True)[scored.label == 1].mean()
    )
    assert mean_ranks.predicted > mean_ranks.baseline + 0.05


def test_payment_failure_model_beats_payment_method_baseline(spark, shop_dir):
    scored = backtest(
        spark, shop_dir, predictions.payment_failure_model, PAYMENT_FAILURES_SQL
    )
    brier_scores = (
        scored[["predicted", "baseline"]].sub(scored.label, axis=0) ** 2
    ).mean()
    assert brier_scores.predicted < brier_scores.baseline


def test_transit_time_model_beats_carrier_baseline(spark, shop_dir):
    scored = backtest(
        spark, shop_dir, predictions.delivery_time_model, TRANSIT_TIMES_SQL
    )
    mae = scored[["predicted", "baseline"]].sub(scored.label, axis=0).abs().mean()
    assert mae.predicted < mae.baseline


@pytest.mark.parametrize(
    ("query", "examples"),
    [
        pytest.param(predictions.refund_risk_model, REFUNDS_SQL, id="refunds"),
        pytest.param(
            predictions.payment_failure_model, PAYMENT_FAILURES_SQL, id="failures"
        ),
        pytest.param(predictions.delivery_time_model, TRANSIT_TIMES_SQL, id="transits"),
    ],
)
def test_all_rows_are_scored_without_usable_training_data(
    spark, odd_dir, query, examples
):
    assert len(backtest(spark, odd_dir, query, examples)) > 0


@pytest.mark.parametrize(
    "model", [REFUND_RISK, PAYMENT_FAILURE, TRANSIT_TIME], ids=lambda m: m.label
)
def test_saved_model_scores_missing_and_unseen_values(spark, odd_dir, tmp_path, model):
    model.train(
        model.examples(*read_tables(spark, odd_dir, *model.facts)),
        utc_datetime("2030-01-01"),
        tmp_path / "m",
    )
    input_df = make_df(
        spark, model.facts[0], {}, {"vendor_id": "never seen", "currency": "XTS"}
    )
    scored = model.score(PipelineModel.load(str(tmp_path / "m")), input_df).collect()
    assert len(scored) == 2 and all(0 < row[-1] < 10_000 for row in scored)


def test_forecast_beats_baseline_without_data_leakage(spark, shop_dir):
    (orders,) = read_tables(spark, shop_dir, FACT_ORDERS)
    result = forecast_orders(orders, FORECAST_START)
    result_pdf = result.toArrow().to_pandas()
    mse = (
        result_pdf[["forecast_orders", "baseline_orders"]].sub(
            result_pdf.actual_orders, axis=0
        )
        ** 2
    ).mean()
    assert mse.forecast_orders < mse.baseline_orders
    history_only = forecast_orders(
        orders.where(F.col("created_at") < utc_datetime("2024-12-04")), FORECAST_START
    )
    assert_same_rows(history_only.drop("actual_orders"), result.drop("actual_orders"))


def test_forecast_reports_exact_actuals_and_baselines(spark, odd_dir):
    orders = table(odd_dir, "SELECT vendor_id, created_at FROM fact_orders").dropna()
    counts = Counter(
        (vendor, (created_at.date() - FORECAST_START).days)
        for vendor, created_at in orders.values
    )
    expected = [
        (
            vendor,
            FORECAST_START + timedelta(days=day_offset),
            counts[vendor, day_offset],
            sum(
                counts[vendor, day_offset % 7 - 7 * lag_weeks]
                for lag_weeks in (1, 2, 3, 4)
            )
            / 4,
        )
        for vendor in {vendor for vendor, day_offset in counts if day_offset < 0}
        for day_offset in range(28)
    ]
    result = predictions.vendor_order_forecast(spark, odd_dir).where(
        "forecast_orders >= 0"
    )
    assert_same_rows(result.drop("forecast_orders"), expected)


def test_customer_segments_are_compact_and_match_nearest_centroid(spark, shop_dir):
    result = predictions.customer_segments(spark, shop_dir).toArrow().to_pandas()
    customers = table(shop_dir, load_query_sql("customer_rfm_scores")).merge(
        result, how="outer"
    )
    log_rfm = np.log1p(
        customers[["recency_days", "order_count", "spend_ngn"]].clip(lower=0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            (features - features.groupby(labels).transform("mean")) ** 2
        ).values.sum()

    centroids = features.groupby(customers.segment).mean().values
    nearest_segment = (
        ((features.values[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert len(customers) == len(result) and set(customers.segment) == set(range(5))
    assert (nearest_segment == customers.segment).mean() >= 0.97
    assert compute_inertia(customers.segment) < compute_inertia(customers.spend_score)


def evaluate_recommendations(spark, data_dir: str, cutoff) -> tuple[int, int]:
    """Validate the recommendations and return hit counts for the model and the bestseller baseline."""
    line_items = table(data_dir, load_query_sql("order_line_items"))
    training_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    for customer, sku, created_at in (
        line_items[["customer_id", "sku", "created_at"]].dropna().values
    ):
        (training_skus if created_at < cutoff else holdout_skus)[customer].add(sku)
    buyer_counts = Counter(sku for skus in training_skus.values() for sku in skus)
    skus_by_popularity = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    recommendations = defaultdict(dict)
    for customer, rank_no, sku, is_hit in predictions.product_recommendations(
        spark, data_dir, cutoff
    ).collect():
        assert (
            sku in buyer_counts
            and sku not in training_skus[customer]
            and is_hit == (sku in holdout_skus[customer])
        )
        recommendations[customer][sku] = rank_no
    hits = baseline_hits = 0
    for customer, purchased in training_skus.items():
        bestsellers = [
            sku
            for sku in skus_by_popularity[: len(purchased) + 5]
            if sku not in purchased
        ][:5]
        assert sorted(recommendations[customer].values()) == list(
            range(1, len(bestsellers) + 1)
        )
        hits += len(holdout_skus[customer] & set(recommendations[customer]))
        baseline_hits += len(holdout_skus[customer] & set(bestsellers))
    return hits, baseline_hits


def test_recommendations_beat_bestseller_baseline(spark, data_root):
    hits, baseline_hits = evaluate_recommendations(
        spark, str(data_root / "sf0.1"), PURCHASE_CUTOFF
    )
    assert hits > baseline_hits >= 100


def test_recommendations_fill_top_k_unless_catalog_is_exhausted(
    spark, odd_dir, as_if_large
):
    evaluate_recommendations(spark, odd_dir, utc_datetime("2025-01-11"))


def test_suggest_aliases_recovers_held_out_aliases(spark, shop_dir):
    held_out = {
        "totalAmount",
        "customerID",
        "buyerEmail",
        "ccy",
        "txRef",
        "paidAt",
        "amt",
        "tracking_code",
    }
    reduced_entities, expected = [], {}
    for entity in ENTITIES:
        fields = []
        for field in entity.fields:
            fields.append(
                replace(
                    field,
                    feed_keys=tuple(k for k in field.feed_keys if k not in held_out),
                )
            )
            expected |= {
                (entity.name, key): field.name
                for key in held_out & set(field.feed_keys)
            }
        reduced_entities.append(replace(entity, fields=tuple(fields)))

    result = suggest_aliases(
        *read_tables(spark, shop_dir, EVENTS_RAW), reduced_entities
    ).where("is_suggested")
    suggested = {
        (row.entity, row.key_path): row.suggested_field for row in result.collect()
    }
    assert expected.items() <= suggested.items()
    non_alias_keys = {
        "notes",
        "region",
        "change",
        "promo.code",
        "refund_id",
        "refundedAt",
    }
    assert not non_alias_keys & {key for _, key in suggested}


def test_injected_payment_anomalies_are_flagged_for_review(spark, as_if_large):
    base_time = utc_datetime("2024-06-01 12:00")
    defaults = {"vendor_id": None, "currency": "NGN", "_ingested_at": base_time}
    orders = {
        str(n): {
            **defaults,
            "order_id": str(n),
            "gross_amount": 100.0 + n,
            "created_at": base_time,
        }
        for n in range(1500)
    }
    orders["1"]["gross_amount"] = 1e9
    payments = {
        order_id: {
            **order,
            "payment_id": order_id,
            "amount": order["gross_amount"],
            "attempted_at": base_time,
        }
        for order_id, order in orders.items()
    }
    payments["2"]["attempted_at"] += timedelta(days=90)
    payments["3"]["amount"] *= 10
    payments["blank"] = {"payment_id": "blank"}
    scores = score_payments(
        make_df(spark, FACT_PAYMENTS, *payments.values()),
        make_df(spark, FACT_ORDERS, *orders.values()),
        make_df(
            spark,
            FACT_REFUNDS,
            *({"refund_id": refund_id, "order_id": "4"} for refund_id in "abc"),
        ),
    )
    assert scores.count() == len(payments)
    assert_same_rows(
        scores.where("needs_review").select("payment_id", "main_reason"),
        [("1", "amount"), ("2", "delay"), ("3", "order_share"), ("4", "refunds")],
    )


def test_order_signals_are_suppressed_only_for_house_order_regardless_of_payment_count(
    spark,
):
    ts = utc_datetime("2024-06-01 12:00")
    house_id = "ORD-240101-000000000"
    defaults = {"currency": "NGN", "_ingested_at": ts}
    normal = {"amount": 100.0, "attempted_at": ts}
    outlier = {"amount": 900.0, "attempted_at": utc_datetime("2024-09-01 12:00")}
    attempts = [(str(n), normal) for n in range(500)] + [
        ("retried", outlier),
        (house_id, outlier),
    ] * 51
    payments = [
        {**defaults, **attrs, "payment_id": str(n), "order_id": key}
        for n, (key, attrs) in enumerate(attempts)
    ]
    orders = [
        {**defaults, "order_id": key, "gross_amount": 100.0, "created_at": ts}
        for key in dict(attempts)
    ]
    scores = score_payments(
        make_df(spark, FACT_PAYMENTS, *payments),
        make_df(spark, FACT_ORDERS, *orders),
        make_df(
            spark,
            FACT_REFUNDS,
            *({"refund_id": key, "order_id": key} for key in ("retried", house_id)),
        ),
    )
    signal_flags = (
        F.col(f"{signal}_score") > 0
        for signal in ("retries", "refunds", "delay", "order_share")
    )
    assert_same_rows(
        scores.where(F.col("order_id").isin("retried", house_id)).select(
            "order_id", *signal_flags
        ),
        [("retried", True, True, True, True), (house_id, False, False, False, False)]
        * 51,
    )


def test_flagged_payments_have_much_higher_upheld_dispute_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = predictions.unusual_payment_scores(spark, data_dir).toArrow().to_pandas()
    upheld = table(
        data_dir,
        "SELECT payment_id FROM payment_disputes WHERE lower(trim(outcome)) = 'upheld'",
    )
    is_disputed = scores.payment_id.isin(upheld.payment_id)
    assert is_disputed[scores.needs_review].mean() > 4 * is_disputed.mean()
