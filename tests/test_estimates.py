"""Compare approximate query results with exact results."""

import math

import pytest

from ordermart.queries.raw_events import approx_seen_event_filter
from ordermart.queries.reports import (
    approx_active_customers,
    approx_order_value_quantiles,
)
from ordermart.queries.sql import load_query_sql
from ordermart.queries.streams import stream_dedupe_bounded
from tests.compare import connect


@pytest.fixture(params=["shop", "odd"])
def data_dir(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def query_exact_results(data_dir: str, sql: str, key_length: int) -> dict[tuple, tuple]:
    with connect(data_dir) as connection:
        return {
            row[:key_length]: row[key_length:] for row in connection.sql(sql).fetchall()
        }


def test_customer_estimates_are_within_five_percent(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT ['vendor_month', 'vendor', 'month', 'total'][1 + grouping(vendor_id, order_month)],
                  vendor_id, order_month, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, date_trunc('month', created_at)::DATE AS order_month FROM fact_orders)
           WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
           GROUP BY CUBE (vendor_id, order_month)""",
        key_length=3,
    )
    for *key, order_count, estimate in approx_active_customers(
        spark, data_dir
    ).collect():
        expected_orders, expected_customers = expected.pop(tuple(key))
        assert order_count == expected_orders
        assert abs(estimate - expected_customers) <= max(0.05 * expected_customers, 2)
    assert not expected


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT vendor_id, currency, list(gross_amount ORDER BY gross_amount)
           FROM fact_orders WHERE NOT isnan(gross_amount) GROUP BY ALL""",
        key_length=2,
    )
    for row in approx_order_value_quantiles(spark, data_dir).collect():
        (amounts,) = expected.pop(row[:2])
        count = len(amounts)
        assert row[2:5] == (count, amounts[0], amounts[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:]):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]
    assert not expected


def test_seen_event_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    expected = query_exact_results(
        data_dir,
        f"""SELECT event_id, count(*), event_id IN (SELECT event_id FROM events_raw)
            FROM ({load_query_sql("judged_lines")}) WHERE verdict = 'accepted' GROUP BY event_id""",
        key_length=1,
    )
    new_id_count = sum(not is_stored for _, is_stored in expected.values())
    false_positives = 0
    for event_id, line_count, maybe_stored in approx_seen_event_filter(
        spark, data_dir
    ).collect():
        expected_lines, is_stored = expected.pop((event_id,))
        assert line_count == expected_lines and maybe_stored >= is_stored
        false_positives += maybe_stored > is_stored
    assert not expected and false_positives <= 0.01 * new_id_count


def test_bounded_dedupe_emits_every_id_and_drops_duplicates_within_window(
    spark, data_dir
):
    expected = query_exact_results(
        data_dir,
        f"""SELECT event_id, min(feed_date),
                   if(max(feed_date) - min(feed_date) <= 4, 1, count(DISTINCT feed_date))
            FROM ({load_query_sql("judged_lines")}) WHERE verdict = 'accepted' GROUP BY event_id""",
        key_length=1,
    )
    for event_id, first_feed_date, passed_count in stream_dedupe_bounded(
        spark, data_dir
    ).collect():
        expected_first_date, max_count = expected.pop((event_id,))
        assert first_feed_date == expected_first_date and 1 <= passed_count <= max_count
    assert not expected
