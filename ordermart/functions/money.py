"""Arithmetic on monetary amounts.

Amounts are stored as doubles but summed as decimals, so that totals don't depend on partitioning
and half cents round without floating-point error. An exact amount is a struct with two fields:
a decimal, and an overflow double for amounts too large to have cent precision anyway.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Summing adds ten digits of precision. Doubles of 10 or more have fewer than 14 reliable decimal places.
_DECIMAL_TYPE = "decimal(28, 14)"
_AMOUNT_PARTS = ("decimal", "huge")


def nan_to_null(amount: Column | str) -> Column:
    return F.nanvl(amount, F.lit(None))


def to_exact_amount(amount: Column | str) -> Column:
    """Convert to an exact amount struct, using whichever field fits. Both fields are null for null and NaN."""
    amount = nan_to_null(amount)
    return F.struct(
        amount.try_cast(_DECIMAL_TYPE).alias("decimal"),
        F.when(F.abs(amount) >= 1e14, amount).alias("huge"),
    )


def exact_sum(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, ignoring null and NaN."""
    return sum_exact_amounts(to_exact_amount(amount))


def sum_exact_amounts(exact_amount: Column) -> Column:
    """Aggregate exact amount structs by summing each field."""
    return F.struct(*(F.sum(exact_amount[part]).alias(part) for part in _AMOUNT_PARTS))


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def round_to_cents(exact_amount: Column, minus: Column | None = None) -> Column:
    """Subtract ``minus`` if given, then round once to two decimal places (half away from zero).

    Returns a double, or null if ``exact_amount`` is null. A null ``minus`` is treated as zero.
    """
    decimal, overflow = (coalesce_zero(exact_amount[part]) for part in _AMOUNT_PARTS)
    if minus is not None:
        decimal = decimal - coalesce_zero(minus["decimal"])
        overflow = overflow - coalesce_zero(minus["huge"])
    is_present = F.isnotnull(exact_amount["decimal"]) | F.isnotnull(
        exact_amount["huge"]
    )
    return F.when(is_present, F.round(decimal, 2).cast("double") + overflow)


def multiply_and_round(amount: str, factor: str) -> Column:
    """Multiply two columns as decimals (doubles on overflow) and round to cents; null if either is null or NaN."""
    decimal_product = F.try_multiply(
        F.col(amount).try_cast(_DECIMAL_TYPE), F.col(factor).try_cast("decimal(20, 14)")
    )
    double_product = F.round(nan_to_null(F.col(amount) * F.col(factor)), 2)
    return F.coalesce(F.round(decimal_product, 2).cast("double"), double_product)
