"""Small hand-computed test cases covering ties, nulls and boundary values in each report.

Email addresses and malformed payloads are synthetic test data.
"""

import hashlib
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from ordermart.operators.components import connected_components
from ordermart.queries.catalogue import QUERIES
from ordermart.schemas import EVENTS_RAW, FACTS, FX_RATES, STAGED_ORDERS
from tests.builders import arrow_table, utc_datetime, event
from tests.compare import assert_same_rows

JUNE_1 = date(2024, 6, 1)
TICK = timedelta(microseconds=1)


def at_hour(hours: float | None) -> datetime | None:
    return (
        None if hours is None else utc_datetime("2024-06-01") + timedelta(hours=hours)
    )


def make_order(order_id, created=0, **values):
    return {
        "order_id": order_id,
        "created_at": at_hour(created),
        "currency": "NGN",
        **values,
    }


def make_payment(payment_id, order_id, status="success", attempted=0, **values):
    base_fields = {"payment_id": payment_id, "order_id": order_id, "status": status}
    return {
        **base_fields,
        "attempted_at": at_hour(attempted),
        "currency": "NGN",
        **values,
    }


def make_refund(refund_id, order_id, refunded=0, **values):
    return {
        "refund_id": refund_id,
        "order_id": order_id,
        "refunded_at": at_hour(refunded),
        "currency": "NGN",
        **values,
    }


def make_shipment(shipment_id, dispatched, delivered, **values):
    return {
        "shipment_id": shipment_id,
        "dispatched_at": at_hour(dispatched),
        "delivered_at": at_hour(delivered),
        **values,
    }


def line(sku, qty=1, price=1):
    return {"sku": sku, "qty": qty, "price": price}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the given rows. Other tables are empty; event order is list order."""

    def run_query(
        name,
        events=(),
        orders=(),
        payments=(),
        refunds=(),
        shipments=(),
        rates=(),
        staged=(),
        **options,
    ):
        inputs = (events, orders, payments, refunds, shipments, rates, staged)
        for spec, rows in zip((EVENTS_RAW, *FACTS, FX_RATES, STAGED_ORDERS), inputs):
            timestamps = {"ingested_at": at_hour(0), "_ingested_at": at_hour(0)}
            records = (
                {"event_id": f"e{n:03}", "row_id": n, **timestamps, **row}
                for n, row in enumerate(rows)
            )
            pq.write_table(
                arrow_table(spec, records), tmp_path / f"{spec.name}.parquet"
            )
        return QUERIES[name](spark, str(tmp_path), **options)

    return run_query


def test_order_settlement_statuses(ask):
    orders = [
        make_order(order_id, gross_amount=0.3)
        for order_id in ("even", "none", "under", "over", "back", "mixed")
    ]
    paid_amounts = [
        ("even", 0.1),
        ("even", 0.2),
        ("under", 0.294),
        ("over", 0.305),
        ("back", 0.3),
        ("none", 0.3),
    ]
    payments = [
        make_payment(str(n), order_id, amount=amount)
        for n, (order_id, amount) in enumerate(paid_amounts)
    ]
    payments += [make_payment("5", "none", "failed", _ingested_at=at_hour(1))]
    payments += [make_payment("6", "mixed", amount=1.0, currency="USD")]
    result = ask(
        "order_settlement",
        orders=orders,
        payments=payments,
        refunds=[make_refund("r", "back", amount=0.31)] * 2,
    )
    assert_same_rows(
        result.drop("currency", "gross_amount"),
        [
            ("even", 0.3, 0.0, 0, "settled"),
            ("none", 0.0, 0.0, 0, "unpaid"),
            ("under", 0.29, 0.0, 0, "underpaid"),
            ("over", 0.31, 0.0, 0, "overpaid"),
            ("back", 0.3, 0.31, 0, "over_refunded"),
            ("mixed", 0.0, 0.0, 1, "unknown"),
        ],
    )


def test_recovery_is_strictly_after_failure_and_within_one_day(ask):
    payments = [
        make_payment(f"f{id_}", id_, "failed", payment_method="card")
        for id_ in ("a", "b", "c", None)
    ]
    payments += [make_payment("1", "a"), make_payment("4", "c", attempted=24.001)]
    payments += [
        make_payment(id_, "b", attempted=24, payment_method=method)
        for id_, method in (("2", "ussd"), ("3", "card"))
    ]
    assert_same_rows(
        ask("payment_retry_recovery", payments=payments),
        [(None, "card", 3, 1, 1, 1 / 3, 86_400.0)],
    )


def test_refund_matches_referenced_or_latest_successful_payment(ask):
    payments = [
        make_payment("a", "o", attempted=1),
        make_payment("b", "o", attempted=1),
        make_payment("c", "x", "failed", 9),
    ]
    refunds = [
        make_refund("1", "o", payment_id="c"),
        make_refund("2", "o", 1, payment_id="?"),
        make_refund("3", "o", 0.5),
    ]
    result = ask(
        "refund_payment_matching",
        payments=payments,
        refunds=[*refunds, make_refund("4", "o", None)],
    )
    assert_same_rows(
        result.drop("order_id", "refunded_at"),
        [
            ("1", "stated", "c", at_hour(9)),
            ("2", "inferred", "b", at_hour(1)),
            *((n, "none", None, None) for n in "34"),
        ],
    )


def test_lifecycle_milestones_are_computed_independently(ask):
    result = ask(
        "order_lifecycle_snapshot",
        orders=[make_order("a", 4), make_order("b", status="delivered")],
        payments=[
            make_payment("1", "a", attempted=2),
            make_payment("2", "a", "failed", 1),
            make_payment("3", "b", "SUCCESS"),
        ],
        shipments=[
            make_shipment("1", 1, 9, order_id="a"),
            make_shipment("2", 2, 3.5, order_id="a"),
        ],
        refunds=[make_refund("1", "a", None)],
    )
    assert_same_rows(
        result.drop("vendor_id", "created_at"),
        [
            ("a", at_hour(2), at_hour(1), at_hour(3.5), None, "delivered", -0.5),
            ("b", None, None, None, None, "created", None),
        ],
    )


def test_status_transitions_combine_history_and_live_updates(ask):
    history = [
        {"status": status, "time": time}
        for status, time in ((" B", 7200), ("a", 0), ("x", "soon"))
    ]
    events = [
        event("shipment", {"id": "s", "status": "ignored", "ts": 1, "updates": history})
    ]
    events += [
        event("shipment", {"id": "s", "status": status, "ts": 7200})
        for status in ("b", "A")
    ]
    transitions_df = ask("shipment_status_transitions", events)
    assert_same_rows(
        transitions_df, [("a", "a", 1, 1, 2.0, 2.0), ("a", "b", 1, 1, 0.0, 0.0)]
    )


def test_transit_quantiles_use_nearest_rank(ask):
    shipments = [
        make_shipment(str(n), 0, hours)
        for n, hours in enumerate([0, 2, 4, 10, -1, None])
    ]
    assert_same_rows(
        ask(
            "carrier_delivery_times",
            shipments=[
                *shipments,
                make_shipment("x", None, 1),
                make_shipment("may", -0.01, None),
            ],
        ),
        [
            (None, JUNE_1, 6, 4, 1, 4.0, 2.0, 10.0),
            (None, date(2024, 5, 1), 1, 0, 0, None, None, None),
        ],
    )


def test_shipment_is_overdue_seven_days_after_dispatch(ask):
    shipments = [
        make_shipment("never", 0, None),
        make_shipment("day 8", 0, 168),
        make_shipment("same day", 170, 171),
    ]
    shipments += [
        make_shipment("failed", 0, None, status="failed"),
        make_shipment("inverted", 500, 1),
    ]
    inactive_days = [(None, date(2024, 6, day), 0, 0, 2, 0) for day in range(2, 8)]
    assert_same_rows(
        ask("shipments_in_transit_daily", shipments=shipments),
        [
            (None, JUNE_1, 2, 0, 2, 0),
            *inactive_days,
            (None, date(2024, 6, 8), 1, 2, 1, 1),
        ],
    )


def test_cohort_retention_uses_calendar_months(ask):
    order_times = [
        ("a", -0.01),
        ("a", 0),
        ("a", 1),
        ("b", -700),
        (None, 0),
        ("c", None),
    ]
    orders = [
        make_order(str(n), created, customer_id=customer)
        for n, (customer, created) in enumerate(order_times)
    ]
    may = date(2024, 5, 1)
    assert_same_rows(
        ask("customer_cohort_retention", orders=orders),
        [(may, 0, 2, 2, 2, 1.0), (may, 1, 1, 2, 2, 0.5)],
    )


def test_tied_values_get_equal_rfm_scores(ask):
    orders = [
        make_order(order_id, 48, customer_id="a", gross_amount=5.0) for order_id in "12"
    ]
    orders += [
        make_order("3", 71, customer_id="b", gross_amount=2.0, currency="USD"),
        make_order("4", 23, customer_id="c"),
    ]
    assert_same_rows(
        ask(
            "customer_rfm_scores",
            orders=orders,
            rates=[{"rate_date": JUNE_1, "usdngn": 100}],
        ),
        [
            ("a", 0, 2, 10.0, 2, 4, 2),
            ("b", 0, 1, 200.0, 2, 1, 4),
            ("c", 2, 1, 0.0, 1, 1, 1),
        ],
    )


def test_identity_resolution_follows_transitive_links_across_iterations(
    ask, monkeypatch
):
    small_task_components = partial(connected_components, edges_per_task=8)
    monkeypatch.setattr(
        "ordermart.plans.customers.connected_components", small_task_components
    )
    links = [
        (f"{n:02}", f" M{n + step}@mail.example") for n in range(12) for step in (0, 1)
    ] + [("alone", " ")]
    events = [
        event("order", {"cust_id": customer, "email": email})
        for customer, email in links
    ]
    linked_ids = [f"c:{n:02}" for n in range(12)] + [
        f"e:m{n}@mail.example" for n in range(13)
    ]
    expected = [(identifier, "c:00", 25) for identifier in linked_ids] + [
        ("c:alone", "c:alone", 1)
    ]
    assert_same_rows(ask("customer_identity_resolution", events), expected)


def test_profile_uses_latest_non_blank_email(ask):
    emails = ("b@mail.example", "A@mail.example", " a@mail.example", " ")
    events = [
        event("order", {"cust_id": "c", "email": email, "created": "2024-06-01"})
        for email in emails
    ]
    orders = [
        make_order("1", 5, customer_id="c"),
        make_order("2", None, customer_id="d"),
    ]
    assert_same_rows(
        ask("customer_profile_enrichment", events, orders),
        [("c", at_hour(0), "a@mail.example", 2), ("d", None, None, 0)],
    )


def test_rollup_totals_are_consistent_across_grains(ask):
    orders = [
        make_order("1", 1, gross_amount=1.005, currency="USD"),
        make_order("2", -1, gross_amount=9.0, currency="USD"),
    ]
    rates = [{"rate_date": JUNE_1, "usdngn": rate} for rate in (1, 3)]
    may = date(2024, 5, 1)
    assert_same_rows(
        ask(
            "revenue_rollup_ngn",
            orders=orders,
            refunds=[make_refund("r", "x", amount=1.0, vendor_id="v")],
            rates=rates,
        ),
        [
            ("vendor_month", may, None, 1, 0, 0.0, 0.0, 0.0, 1),
            ("vendor_month", JUNE_1, None, 1, 0, 3.02, 0.0, 3.02, 0),
            ("vendor_month", JUNE_1, "v", 0, 1, 0.0, 1.0, -1.0, 0),
            ("month", may, None, 1, 0, 0.0, 0.0, 0.0, 1),
            ("month", JUNE_1, None, 1, 1, 3.02, 1.0, 2.02, 0),
            ("quarter", date(2024, 4, 1), None, 2, 1, 3.02, 1.0, 2.02, 1),
            ("total", None, None, 2, 1, 3.02, 1.0, 2.02, 1),
        ],
    )


def test_top_products_break_ties_by_sku(ask):
    items = [
        line("b", 1, 2),
        line("b", 1, 2),
        line("B", 4, 1),
        line("c", 2, 2),
        line("z", None, 9),
        line(None, 9, 9),
    ]
    result = ask(
        "top_products_per_vendor",
        [event("order", {"id": "o", "items": items}, vendor="v")],
        per_vendor=2,
    )
    assert_same_rows(result, [("v", 1, "B", 4.0, 4.0, 1), ("v", 2, "b", 4.0, 2.0, 1)])


def test_refund_line_items_and_unmatched_units(ask):
    events = [
        event("order", {"id": "o", "items": [line("a", 2)]}),
        event("refund", {"id": "r", "order": "o", "items": [line("replaced")]}),
        event(
            "refund",
            {
                "id": "r",
                "order": "o",
                "refunded_items": [line("a", 3), 7, line("b", "1", None)],
            },
        ),
        event("refund", {"id": "s", "items": [line("a", 5)]}),
        event("refund", {"id": "whole", "order": "o"}),
    ]
    assert_same_rows(
        ask("refund_line_items", events),
        [
            ("r", "o", 1, "a", 3.0, 1.0),
            ("r", "o", 3, "b", 1.0, None),
            ("s", None, 1, "a", 5.0, 1.0),
        ],
    )
    assert_same_rows(
        ask("product_refund_rates", events),
        [("a", 2.0, 8.0, 5.0, 1.5), ("b", 0.0, 1.0, 1.0, None)],
    )


def test_recurring_status_starts_new_period(ask):
    versions = [
        (4, "paid"),
        (1, "Paid "),
        (2, "paid"),
        (3, "lost"),
        (3, "shipped"),
        (None, "x"),
        (5, None),
    ]
    staged = [
        {"order_id": "o", "updated_at": at_hour(time), "status": status}
        for time, status in versions
    ]
    assert_same_rows(
        ask("order_status_history", staged=staged).drop("order_id"),
        [
            (1, "paid", at_hour(1), at_hour(3), False),
            (2, "shipped", at_hour(3), at_hour(4), False),
            (3, "paid", at_hour(4), None, True),
        ],
    )


def test_lateness_is_rounded_down_and_exactly_one_day_is_not_late(ask):
    times = ["2024-06-01 00:00:00.5", "2024-05-31", "2024-05-30 23:59:59", "soon"]
    events = [event(None, {}, event_time=time) for time in times] + [
        event("historical_order", {}, event_time="0")
    ]
    events.append(
        event(None, {}, event_id="e000", event_time=times[0], ingested_at=at_hour(99))
    )
    assert_same_rows(
        ask("arrival_lateness_profile", events),
        [(None, 4, 1, 1, 1, 86_400, 86_401, 86_401)],
    )


def test_early_unknown_and_missing_order_references_are_flagged(ask):
    references = [("o", 0), ("o", 1), ("stored", 0), ("updated", 0), (None, 0)]
    events = [
        event("payment", {"order": order_id}, ingested_at=at_hour(time))
        for order_id, time in references
    ]
    events += [
        event("order", {"id": "o", "created": 0}, ingested_at=at_hour(1)),
        event("order", {"id": "updated"}),
    ]
    result = ask("orphan_order_references", events, [make_order("stored")])
    assert_same_rows(
        result.select("event_id", "finding", "order_ingested_at"),
        [
            ("e000", "before_order", at_hour(1)),
            ("e003", "unknown_order", None),
            ("e004", "no_reference", None),
        ],
    )


def test_reconciliation_tolerates_differences_under_half_a_cent(ask):
    raw_amounts = {"close": 1, "off": 1, "nan": None, "new": 1}
    fact_values = {
        "close": {"amount": 1.004},
        "off": {"amount": 1.006, "status": ""},
        "nan": {"amount": float("nan")},
    }
    events = [
        event("payment", {"id": payment_id, "amount": amount})
        for payment_id, amount in raw_amounts.items()
    ]
    payments = [
        {"payment_id": payment_id, **values}
        for payment_id, values in fact_values.items()
    ]
    assert_same_rows(
        ask("raw_to_fact_reconciliation", events, payments=payments).drop("entity"),
        [
            ("close", "same", None),
            ("off", "differs", "amount,status"),
            ("nan", "same", None),
            ("new", "missing", None),
        ],
    )


def test_audit_sample_is_selected_by_hash_and_weighted(ask):
    events = [event("common", {}, event_id=event_id) for event_id in "abcdea"] + [
        event(None, {}, event_id="rare")
    ]
    first, second, *_ = sorted(
        "abcde", key=lambda event_id: hashlib.sha256(event_id.encode()).hexdigest()
    )
    assert_same_rows(
        ask("audit_sample_events", events, per_stratum=2).select(
            "event_id", "draw_no", "stratum_size", "weight"
        ),
        [(first, 1, 5, 2.5), (second, 2, 5, 2.5), ("rare", 1, 1, 1.0)],
    )


def test_schema_drift_flags_key_as_new_only_after_full_week(ask):
    payloads = [("cut {", at_hour(-9)), ({}, at_hour(0))]
    payloads += [
        ({"a": {"b": 1}, "a.b": None}, at_hour(168)),
        ({"c": []}, at_hour(168) + TICK),
    ]
    result = ask(
        "schema_drift_report",
        [event(None, payload, ingested_at=time) for payload, time in payloads],
    )
    assert_same_rows(
        result.select(
            "key_path", "event_count", "event_share", "value_kinds", "is_new"
        ),
        [("a.b", 1, 1 / 3, "null,number", False), ("c", 1, 1 / 3, "array", True)],
    )


def test_first_alias_takes_precedence_even_when_null(ask):
    payloads = [
        {"amount": None, "total": 1},
        {"total": 2, "status": ""},
        {"Amount": 3, "state": "x"},
        "[]",
    ]
    result = ask(
        "resolve_aliases_per_batch", [event("Payment", payload) for payload in payloads]
    )
    assert result.count() == 7
    resolved_df = result.dropna().drop("ingest_date")
    assert_same_rows(
        resolved_df, [("amount", "amount", 4, 0, 2), ("status", "status", 4, 1, 1)]
    )


def test_hot_references_include_one_percent_key_and_exclude_rare_keys(ask):
    events = [
        event("order_refund", {"order": "hot" if n < 3 else n}) for n in range(300)
    ]
    assert_same_rows(ask("approx_hot_references", events), [("order", "hot", 6, 600)])


def test_gaps_report_activity_missing_from_daily_summary(ask):
    refunds = [
        make_refund("in", "o", amount=1.0, vendor_id="v"),
        make_refund("out", "o", 24, amount=2.0, vendor_id="v"),
    ]
    payments = [
        make_payment("1", "o", "failed"),
        make_payment("2", "o", "pending", 48, vendor_id="v"),
    ]
    result = ask(
        "daily_summary_gaps",
        (),
        [make_order("o", vendor_id="v"), make_order("p")],
        payments,
        refunds,
    )
    assert_same_rows(
        result, [(date(2024, 6, 2), "v", 1, 2.0, 0, 0), (JUNE_1, None, 0, 0.0, 0, 1)]
    )


def test_validation_errors_are_counted_once_per_row_and_entity(ask):
    payloads = [
        "[1]",
        {"id": "x"},
        {"order": "x", "amount": "1e3", "ts": "soon"},
        {"order": "x", "amount": ""},
    ]
    assert_same_rows(
        ask(
            "preload_validation",
            [event("ORDER_refunded", payload) for payload in payloads],
        ),
        [
            ("order", None, 4, 1, 0, 1, 1, 2, 0.5),
            ("refund", None, 4, 1, 1, 1, 1, 3, 0.75),
        ],
    )


def test_incremental_extract_excludes_watermark_and_includes_upper_bound(ask):
    timestamps = [at_hour(0), at_hour(0) + TICK, at_hour(1), at_hour(1) + TICK]
    events = [event("Order_Refunded", {}, ingested_at=ts) for ts in timestamps] + [
        event(None, {})
    ]
    result = ask(
        "incremental_extract", events, marks={"order": at_hour(0)}, until=at_hour(1)
    )
    expected = [("order", ts) for ts in timestamps[1:3]] + [
        ("refund", ts) for ts in timestamps[:3]
    ]
    assert_same_rows(result.select("entity", "ingested_at"), expected)
