from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.functions.json_values import DOCUMENT, with_parsed_json
from ordermart.functions.money import (
    to_exact_amount,
    exact_sum,
    multiply_and_round,
    round_to_cents,
)
from ordermart.functions.times import is_on_dates, utc_date, whole_seconds_between
from ordermart.plans.events import event_times
from tests.builders import utc_datetime, event, events
from tests.compare import assert_same_rows

TIMESTAMP_CASES = [
    ("2025-01-15T09:30:05Z", utc_datetime("2025-01-15 09:30:05"), "zoned"),
    ("2025-01-15T09:30+01:00", utc_datetime("2025-01-15 08:30"), "zoned"),
    ("2025/01/15 23:30:05.25-05:30", utc_datetime("2025-01-16 05:00:05.250"), "zoned"),
    ("2025-01-15T09:30-23:59", utc_datetime("2025-01-16 09:29"), "zoned"),
    ("2025-01-15T09:30-00:30", utc_datetime("2025-01-15 10:00"), "zoned"),
    ("2025-01-15T09:30:05", utc_datetime("2025-01-15 09:30:05"), "local"),
    ("2025-03-09 02:30", utc_datetime("2025-03-09 02:30"), "local"),
    ("2025/01/15 09:30:05.000001", utc_datetime("2025-01-15 09:30:05.000001"), "local"),
    ("2024-02-29", utc_datetime("2024-02-29"), "date"),
    ("1736933405", utc_datetime("2025-01-15 09:30:05"), "epoch"),
    ("0", utc_datetime("1970-01-01"), "epoch"),
    ("", None, "missing"),
    (None, None, "missing"),
]
INVALID_TIMESTAMPS = [
    "03:04:05",
    "17/01/2025",
    "2025-02-30",
    "0000-01-01",
    "2025-1-5",
    "2025-01/15",
    "2025-01-15Z",
    "2025-01-15T09",
    "2025-01-15 24:00",
    "2025-01-15 09:30:60",
    "2025-01-15 09:30:05.1234567",
    "2025-01-15T09:30+0100",
    "2025-01-15T09:30+01:60",
    "1736933405000",
    "-5",
    " 2025-01-15",
    "1736933405\n",
    "١٢٣",
]
UTC_OFFSETS = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timedelta(minutes=minutes)
)


def test_parses_mixed_timestamp_formats_per_row(spark):
    expected = TIMESTAMP_CASES + [
        (text, None, "unreadable") for text in INVALID_TIMESTAMPS
    ]
    events_df = events(
        spark, *(event("any", {}, event_time=text) for text, _, _ in expected)
    )
    assert_same_rows(
        event_times(events_df).select("event_time", "event_at", "time_form"), expected
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1600, 1, 1), datetime(9000, 1, 1)), UTC_OFFSETS
        ),
        min_size=60,
    )
)
def test_iso_timestamps_round_trip_with_any_utc_offset(spark, local_times):
    timestamps = [time.replace(tzinfo=timezone(offset)) for time, offset in local_times]
    events_df = events(
        spark, *(event("any", {}, event_time=ts.isoformat()) for ts in timestamps)
    )
    assert_same_rows(
        event_times(events_df).select("event_at"), [(ts,) for ts in timestamps]
    )


def test_json_parsing_requires_exactly_one_valid_value(spark):
    # The malformed inputs are synthetic test data.
    valid = ['{"a": 1}', ' {"a": 1}\t\r', "[]", "null", '"text"', "-1.5e3"]
    malformed = [
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        "{'a': 1}",
        "[1,]",
        "NaN",
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in valid + malformed], "text string"
    )
    parsed_df = with_parsed_json(texts_df, "text").where(F.isnotnull(DOCUMENT.source))
    assert_same_rows(parsed_df.select("text"), [(text,) for text in valid])


def test_dates_and_seconds_round_down_before_the_epoch(spark):
    times_df = spark.createDataFrame(
        [(utc_datetime("1970-01-01"), utc_datetime("1969-12-31 23:59:59.5"))],
        ["start", "end"],
    )
    result_df = times_df.select(utc_date("end"), whole_seconds_between("start", "end"))
    assert_same_rows(result_df, [(date(1969, 12, 31), -1)])


@pytest.mark.parametrize("offsets", [[], [3], [0, 1, 2, 9], list(range(0, 60, 3))])
def test_date_filter_matches_only_requested_dates(spark, offsets):
    target_dates = [date(1970, 1, 1) + timedelta(days=offset) for offset in offsets]
    hours_df = spark.range(-24, 70 * 24).select(
        F.timestamp_seconds(F.col("id") * 3600).alias("time")
    )
    daily_counts_df = (
        hours_df.where(is_on_dates("time", target_dates))
        .groupBy(utc_date("time"))
        .count()
    )
    assert_same_rows(daily_counts_df, [(day, 24) for day in target_dates])


def test_half_cents_round_away_from_zero(spark):
    expected = [
        (1.005, 1.01),
        (-1.005, -1.01),
        (2.675, 2.68),
        (0.004, 0.0),
        (float("nan"), None),
    ]
    amounts_df = spark.createDataFrame(
        [(amount,) for amount, _ in expected], "amount double"
    )
    assert_same_rows(
        amounts_df.select("amount", round_to_cents(to_exact_amount("amount"))), expected
    )


def test_exact_sum_preserves_precision_across_magnitudes(spark):
    amounts_df = spark.createDataFrame(
        [(1e16,), (0.01,), (-1e16,), (float("nan"),)], "amount double"
    )
    assert_same_rows(
        amounts_df.coalesce(1).agg(round_to_cents(exact_sum("amount"))), [(0.01,)]
    )


def test_money_arithmetic_avoids_double_rounding_and_overflow(spark):
    rows = [
        (10.0049996, 1),
        (1e21, 1),
        (1e18, 1500),
        (1500.015, 1501),
        (None, 2),
        (float("nan"), 2),
    ]
    amounts_df = spark.createDataFrame(rows, "amount double, rate int")
    expected_products = [(10.0,), (1e21,), (1.5e21,), (2251522.52,), (None,), (None,)]
    assert_same_rows(
        amounts_df.select(multiply_and_round("amount", "rate")), expected_products
    )
    assert_same_rows(
        amounts_df.where("amount < 11").agg(round_to_cents(exact_sum("amount"))),
        [(10.0,)],
    )
    assert_same_rows(amounts_df.agg(round_to_cents(exact_sum("amount"))), [(1.001e21,)])
