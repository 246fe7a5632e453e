"""Business definitions shared across tables and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, try_subtract, when

# Inclusive price bounds of the Mid-range tier, in dollars.
MID_RANGE_PRICES = (50, 200)

# The only delivery status that counts as on time; early deliveries are excluded.
ON_TIME_STATUS = "Shipping on time"


def price_tier(price: Column) -> Column:
    """Classify a price as Budget, Mid-range or Premium. A null price is Premium."""
    low, high = MID_RANGE_PRICES
    return (
        when(price < low, "Budget")
        .when(price <= high, "Mid-range")
        .otherwise("Premium")
    )


def is_on_time(delivery_status: Column) -> Column:
    """Return whether the status exactly matches ``ON_TIME_STATUS``. The result is never null."""
    return delivery_status.eqNullSafe(ON_TIME_STATUS)


def shipping_delay(actual_days: Column | str, scheduled_days: Column | str) -> Column:
    """Return the number of days behind schedule, negative for early shipments."""
    return try_subtract(actual_days, scheduled_days)


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two columns, returning null instead of raising when the divisor is zero."""
    return try_divide(dividend, divisor)


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimals, with ties rounded away from zero."""
    return F.round(amount, 2)


def safe_money_ratio(amount: Column | str, total: Column | str) -> Column:
    """Return ``amount / total``, or null if the total rounds to zero cents: floats rarely cancel to exactly 0.0."""
    return when(round_to_cents(total) != 0, safe_ratio(amount, total))


def refund_rate_pct(refund: Column | str, order_value: Column | str) -> Column:
    """Return the refund as a percentage of the order value, to two decimals. The result may exceed 100."""
    return F.round(safe_ratio(refund, order_value) * 100, 2)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return coalesce(F.sum(value), lit(0))
