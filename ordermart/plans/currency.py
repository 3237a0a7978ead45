"""Convert amounts to naira using the exchange rate as of the transaction date."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import multiply_and_round
from ordermart.functions.times import get_date_bounds, utc_date

HOME_CURRENCY, FOREIGN_CURRENCY = "NGN", "USD"


@dataclass(frozen=True)
class RateCalendar:
    """Daily exchange rates, forward-filled so that the as-of lookup becomes an equi-join."""

    days: DataFrame
    last_day: Column

    @classmethod
    def of(cls, rates: DataFrame) -> "RateCalendar":
        """Build the calendar from positive rates with a non-null date, taking the highest per date."""
        valid_rates = rates.where("rate_date IS NOT NULL AND usdngn > 0")
        quotes = valid_rates.groupBy("rate_date").agg(F.max("usdngn").alias("rate"))
        rate_intervals = quotes.agg(
            F.sort_array(F.collect_list(F.struct("rate_date", "rate"))).alias("quotes")
        ).selectExpr(
            """inline(transform(quotes, (quote, i) -> named_struct(
                   'rate_date', quote.rate_date, 'rate', quote.rate,
                   'days', coalesce(datediff(get(quotes, i + 1).rate_date, quote.rate_date), 1))))"""
        )
        daily_rates = rate_intervals.selectExpr(
            "*", "explode(sequence(0, days - 1)) AS age"
        ).selectExpr("date_add(rate_date, age) AS _rate_day", "rate_date", "rate")
        return cls(daily_rates, get_date_bounds(valid_rates, "rate_date")[1])

    def convert(self, df: DataFrame, amount_col: str, timestamp_col: str) -> DataFrame:
        """Add ``rate_date``, ``rate`` and ``amount_ngn`` based on ``currency`` and ``timestamp_col``.

        Future rates are never used. Unsupported currencies, and USD amounts dated before the first
        rate, yield null.
        """
        lookup_date = F.least(utc_date(timestamp_col), self.last_day)
        needs_rate = (F.col("currency") == FOREIGN_CURRENCY) & F.isnotnull(
            timestamp_col
        )
        rate = F.when(F.col("currency") == HOME_CURRENCY, 1).otherwise(F.col("rate"))
        # The calendar has one row per day regardless of data volume, so it is safe to broadcast.
        return (
            df.withColumn("_rate_day", F.when(needs_rate, lookup_date))
            .join(F.broadcast(self.days), "_rate_day", "left")
            .withColumn("rate", rate)
            .withColumn("amount_ngn", multiply_and_round(amount_col, "rate"))
            .drop("_rate_day")
        )
