"""Calendar arithmetic on dates and timezone-naive timestamps."""

from datetime import UTC, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    datediff,
    dayname,
    dayofmonth,
    dayofweek,
    lit,
    month,
    monthname,
    quarter,
    trunc,
    weekday,
    weekofyear,
    year,
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all timestamps in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the system and session time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Count the month boundaries crossed between two dates."""
    return ((year(end) - year(start)) * 12 + month(end) - month(start)).cast("long")


def days_apart(end: Column | str, start: Column | str) -> Column:
    """Count the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(end, start).cast("long")


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturday and Sunday, and false for other days and null dates."""
    return coalesce(weekday(day) >= 5, lit(False))


def date_parts(timestamp: Column | str, prefix: str) -> dict[str, Column]:
    """Extract month, quarter and year columns, named ``<prefix>_month`` and so on."""
    extractors = {"month": month, "quarter": quarter, "year": year}
    return {
        f"{prefix}_{name}": extract(timestamp).cast("long")
        for name, extract in extractors.items()
    }


def days_from_run(timestamp: Column, run_at: datetime) -> Column:
    """Return the days from ``run_at``, floored before taking the absolute value: 10.25 days ago gives 11."""
    time_of_day = run_at - datetime.combine(run_at, time())
    return F.abs(days_apart(timestamp - lit(time_of_day), lit(run_at.date())))


def years_open(opening_date: Column | str, run_at: datetime) -> Column:
    """Count the year boundaries since ``opening_date``: a store opened on 31 December gives 1 the next day."""
    return (run_at.year - year(opening_date)).cast("long")


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Build the date dimension columns. Weeks are ISO weeks and Sunday is weekday 0."""
    numeric_columns = {
        "year": year(day),
        "month": month(day),
        "day": dayofmonth(day),
        "quarter": quarter(day),
        "week_of_year": weekofyear(day),
        "day_of_week": dayofweek(day) - 1,
    }
    return {
        **{name: column.cast("long") for name, column in numeric_columns.items()},
        "day_name": dayname(day),
        "month_name": monthname(day),
        "is_weekend": is_weekend(day),
    }
