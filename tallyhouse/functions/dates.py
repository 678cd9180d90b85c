"""Column expressions for date parts and date differences."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    datediff,
    lit,
    month,
    quarter,
    trunc,
    year,
)


def year_of(date_col: Column | str = "order_date") -> Column:
    """Return the calendar year."""
    return year(date_col).cast("long")


def quarter_start(date_col: Column | str = "order_date") -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(date_col, "quarter")


def quarter_label(date_col: Column | str = "order_date") -> Column:
    """Return the calendar quarter label, ``Q1`` through ``Q4``."""
    return concat(lit("Q"), quarter(date_col).cast("string"))


def month_name(date_col: Column | str = "order_date") -> Column:
    """Return the full English name of the month."""
    return date_format(date_col, "MMMM")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``."""
    return datediff(end, start).cast("long")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
