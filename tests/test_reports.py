"""Test boundary cases in the business reports that random data rarely covers."""

from datetime import date, timedelta

from ordermart.plans.currency import RateCalendar
from ordermart.plans.payments import find_duplicate_charges
from ordermart.plans.quality import (
    with_refund_flags,
    paid_without_payment,
    success_rates,
)
from ordermart.plans.revenue import vendor_trend
from ordermart.schemas import FACT_ORDERS, FACT_PAYMENTS, FACT_REFUNDS
from ordermart.sources.csv_files import read_rate_sheet
from tests.builders import utc_datetime, make_df, write_file
from tests.compare import assert_same_rows

NOON = utc_datetime("2024-06-01 12:00")


def test_duplicate_charges_are_reported_as_consecutive_pairs(spark, as_if_large):
    charge = {
        "order_id": "o",
        "status": "success",
        "amount": 9.0,
        "currency": "NGN",
        "_ingested_at": NOON,
    }
    offset_seconds = {"a": 0, "b": 0, "c": 600, "d": 1200.5, "e": 1201}
    payments = [
        {
            **charge,
            "payment_id": payment_id,
            "attempted_at": NOON + timedelta(seconds=offset),
        }
        for payment_id, offset in offset_seconds.items()
    ]
    duplicates_df = find_duplicate_charges(
        make_df(spark, FACT_PAYMENTS, *payments, *payments)
    )
    assert_same_rows(
        duplicates_df.select("previous_payment_id", "payment_id", "gap_seconds"),
        [("a", "b", 0), ("b", "c", 600), ("d", "e", 0)],
    )


def test_refund_is_late_only_strictly_after_grace_period(spark):
    orders = make_df(spark, FACT_ORDERS, {"order_id": "o", "updated_at": NOON})
    refunds = (
        {
            "refund_id": str(seconds),
            "order_id": "o",
            "refunded_at": NOON + timedelta(seconds=seconds),
        }
        for seconds in (0, 60, 61)
    )
    flagged_df = with_refund_flags(
        make_df(spark, FACT_REFUNDS, *refunds), orders, timedelta(minutes=1)
    )
    assert_same_rows(
        flagged_df.select("is_late", "late_seconds"),
        [(False, None), (False, None), (True, 61)],
    )


def test_paid_without_payment_excludes_orders_with_failed_payment(spark):
    statuses = {"failed": "paid", "unpaid": "paid", "shouted": "PAID"}
    orders = make_df(
        spark, FACT_ORDERS, *({"order_id": k, "status": v} for k, v in statuses.items())
    )
    payments = make_df(
        spark,
        FACT_PAYMENTS,
        {"order_id": "failed", "status": "failed"},
        {"order_id": None},
    )
    assert_same_rows(
        paid_without_payment(orders, payments).select("order_id"), [("unpaid",)]
    )


def test_success_rate_rounds_half_up(spark):
    payments = spark.range(160).selectExpr(
        "'v' AS vendor_id", "if(id < 23, 'success', NULL) AS status"
    )
    assert_same_rows(success_rates(payments), [("v", 160, 23, 14.38)])


def test_missing_fx_rates_are_forward_filled(spark, tmp_path):
    csv_lines = [
        "date,USDNGN",
        "2023-01-28,900",
        "2023-01-28,901",
        "2023-01-30,",
        "2023-02-01,950",
        "soon,1",
    ]
    write_file(tmp_path / "rates.csv", *csv_lines)
    days = ["2023-01-27 23:59", "2023-01-31 23:59", "2023-02-01", "2030-01-01"]
    orders = [
        {"currency": "USD", "gross_amount": 1.005, "created_at": utc_datetime(day)}
        for day in days
    ]
    orders += [
        {"currency": currency, "gross_amount": 2.0} for currency in ("NGN", "USD")
    ]
    rates = RateCalendar.of(read_rate_sheet(spark, tmp_path / "rates.csv"))
    converted_df = rates.convert(
        make_df(spark, FACT_ORDERS, *orders), "gross_amount", "created_at"
    )
    assert_same_rows(
        converted_df.select("rate_date", "amount_ngn"),
        [
            (date(2023, 1, 28), 905.51),
            *[(date(2023, 2, 1), 954.75)] * 2,
            (None, 2.0),
            *[(None, None)] * 2,
        ],
    )


def test_day_at_exactly_three_standard_deviations_is_not_an_outlier(spark):
    daily_counts = {
        "on the line": [8, 12] * 14 + [16],
        "beyond it": [8, 12] * 14 + [17],
    }
    orders = (
        {"vendor_id": vendor, "created_at": NOON + timedelta(days=day)}
        for vendor, series in daily_counts.items()
        for day, count in enumerate(series)
        for _ in range(count)
    )
    trend_df = vendor_trend(make_df(spark, FACT_ORDERS, *orders)).dropna()
    assert_same_rows(
        trend_df.select("vendor_id", "baseline_mean", "baseline_stddev", "is_unusual"),
        [("on the line", 10.0, 2.0, False), ("beyond it", 10.0, 2.0, True)],
    )
