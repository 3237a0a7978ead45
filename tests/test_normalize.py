import hashlib

from ordermart.entities import ORDER, PAYMENT, REFUND, SHIPMENT
from ordermart.plans.normalize import normalize
from ordermart.plans.orders import aggregate_order_state, orders_as_of
from ordermart.plans.payloads import with_batch_keys
from ordermart.plans.products import order_lines
from tests.builders import utc_datetime, event, events
from tests.compare import assert_same_rows


def test_vendor_payload_schemas_normalize_to_same_order_columns(spark):
    created_at = utc_datetime("2025-01-15 09:30")
    raw_events = events(
        spark,
        event(
            "order_created",
            {"orderRef": "a", "created": "2025-01-15 09:30", "total": 5},
        ),
        event(
            "ORDER_CREATED",
            {"order_id": "b", "created_at": created_at.isoformat(), "totalAmount": "5"},
        ),
        event(
            "historical_order",
            {"order": {"id": "c", "ts": int(created_at.timestamp())}, "amount": 5.0},
        ),
    )
    orders = normalize(raw_events, ORDER).select(
        "order_id", "created_at", "gross_amount"
    )
    assert_same_rows(orders, [(order_id, created_at, 5.0) for order_id in "abc"])
    assert_same_rows(
        normalize(raw_events, ORDER.with_core_keys()).select("order_id"), [("b",)]
    )


def test_extracts_only_numbers_and_non_empty_strings(spark):
    payloads = [
        {
            "order_id": "",
            "orderId": None,
            "id": True,
            "orderRef": [1],
            "order": "fell through",
        },
        {"order_id": "true", "id": "no"},
        {"order": '{"id": "a string"}'},
        {"order_id": 12345678901234567890},
        {"order": {"number": 1}},
        {"ORDER_ID": "wrong case"},
    ]
    orders = normalize(
        events(spark, *(event("order", payload) for payload in payloads)), ORDER
    )
    expected = ["fell through", "true", '{"id": "a string"}', "12345678901234567890"]
    assert_same_rows(orders.select("order_id"), [(order_id,) for order_id in expected])


def test_unparseable_value_does_not_fall_back_to_next_alias(spark):
    raw_events = events(
        spark,
        event("payment", {"id": "words", "amount": "n/a", "total": 3}),
        event("payment", {"id": "text", "amount": "1E3"}),
        event("payment", '{"id": "number", "amount": 1E9}'),
    )
    payments = normalize(raw_events, PAYMENT).select("payment_id", "amount")
    assert_same_rows(payments, [("words", None), ("text", None), ("number", 1e9)])


def test_keys_are_resolved_per_event_unless_batch_keys_are_used(spark):
    raw_events = events(
        spark,
        event("payment", {"id": "a", "amount": 1}),
        event("payment", {"id": "b", "amountPaid": 2}),
    )
    batch_entity = with_batch_keys(raw_events, PAYMENT)
    assert_same_rows(normalize(raw_events, PAYMENT).select("amount"), [(1.0,), (2.0,)])
    assert_same_rows(
        normalize(raw_events, batch_entity).select("amount"), [(1.0,), (None,)]
    )


def test_order_state_key_is_used_only_for_known_statuses(spark):
    raw_events = events(
        spark,
        event("order", {"id": "a", "state": "Lagos"}),
        event("order", {"id": "b", "state": " PAID ", "vendor": "own"}),
        event("order", {"id": "c", "status": "On Hold", "state": "paid"}),
    )
    assert_same_rows(
        normalize(raw_events, ORDER).select("order_id", "status", "vendor_id"),
        [("a", None, "sender"), ("b", "paid", "own"), ("c", "on hold", "sender")],
    )


def test_aggregate_order_state_preserves_fields_with_out_of_order_update(spark):
    creation_payload = {
        "id": "a",
        "cust_id": "c",
        "amount": 9,
        "ccy": "USD",
        "created": "2025-01-01",
    }
    raw_events = events(
        spark,
        event(
            "order",
            {"id": "a", "status": "paid"},
            event_time="2025-01-02",
            vendor="other",
        ),
        event(
            "order",
            creation_payload,
            event_time="2025-01-01",
            ingested_at=utc_datetime("2025-01-09"),
        ),
    )
    sparse_row = ("a", None, "other", "paid", None, None, None, None)
    assert_same_rows(normalize(raw_events, ORDER), [sparse_row])
    assert_same_rows(
        aggregate_order_state(raw_events),
        [("a", "c", "sender", "paid", 9.0, "USD", utc_datetime("2025-01-01"), None)],
    )
    assert_same_rows(
        orders_as_of(raw_events, utc_datetime("2025-01-05")), [(*sparse_row, 1, True)]
    )


def test_refunds_without_id_get_deterministic_id(spark):
    raw_events = events(
        spark,
        event("refund", {"order": "o", "ts": "whenever"}),
        event("refund", {"order": "o"}, event_id="no time"),
        event("refund", "{cut off", event_id="broken"),
    )
    derived_id = hashlib.md5(b"owhenever").hexdigest()
    assert_same_rows(
        normalize(raw_events, REFUND).select("refund_id"),
        [(derived_id,), ("no time",), ("broken",)],
    )


def test_shipment_history_overrides_top_level_fields(spark):
    def make_shipment_event(shipment_id, *entries, updates=None):
        history = [
            {"status": status, "time": timestamp} for status, timestamp in entries
        ]
        top_level_fields = {
            "id": shipment_id,
            "status": "Flat",
            "shipped_at": "2025-01-09",
        }
        return event("shipment", {**top_level_fields, "updates": updates or history})

    raw_events = events(
        spark,
        make_shipment_event("flat", updates="not a list"),
        make_shipment_event("empty"),
        make_shipment_event(
            "twice",
            ("Delivered", "2025-01-03"),
            ("DELIVERED", "2025-01-02"),
            ("LOST", None),
        ),
        make_shipment_event("untimed", ("PICKED_UP", ""), ("CREATED", "2025-01-01")),
        make_shipment_event(
            "unreadable", ("CREATED", "2025-01-01"), ("PICKED_UP", "soon")
        ),
    )
    assert_same_rows(
        normalize(raw_events, SHIPMENT).select(
            "shipment_id", "status", "dispatched_at", "delivered_at"
        ),
        [
            ("flat", "flat", utc_datetime("2025-01-09"), None),
            ("empty", None, None, None),
            ("twice", "lost", None, utc_datetime("2025-01-03")),
            ("untimed", "created", utc_datetime("2025-01-01"), None),
            ("unreadable", "picked_up", None, None),
        ],
    )


def test_order_lines_use_first_items_array_even_if_empty(spark):
    line_item = {"productSku": "s", "qty": "3", "price": 0.335}
    raw_events = events(
        spark,
        event(
            "order", {"id": "a", "items": None, "line_items": ["gift note", line_item]}
        ),
        event("order", {"id": "b", "items": []}),
        event("order", {"id": "b", "items": [line_item]}),
    )
    line_items = order_lines(raw_events).select(
        "order_id", "line_no", "sku", "line_amount"
    )
    assert_same_rows(line_items, [("a", 2, "s", 1.01)])
