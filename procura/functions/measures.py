"""Typing of quantities, prices, counts and dates, and derived order measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import title_case

# Text that reads as a decimal number: optional sign, digits with an optional
# fraction, optional exponent, surrounding spaces allowed.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# An ISO calendar date, surrounding spaces allowed.
ISO_DATE_PATTERN = r"^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def to_number(text: Column) -> Column:
    """The value of a decimal-number text as a double; anything else is NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def to_integer(text: Column) -> Column:
    """Integer part of a decimal-number text; anything else (or overflow) is NULL."""
    return to_number(text).try_cast("int")


def to_iso_date(text: Column) -> Column:
    """The date of an ISO yyyy-MM-dd text; other text (n/a, yyyy/MM/dd, empty) is NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.trim(text).try_cast("date"))


def spend_amount(annual_spend: Column, quantity: Column, negotiated: Column, unit: Column) -> Column:
    """First non-NULL of stated spend, quantity x negotiated price, quantity x unit price."""
    return F.coalesce(annual_spend, quantity * negotiated, quantity * unit)


def delivery_days(order_date: Column, delivery_date: Column) -> Column:
    return F.datediff(delivery_date, order_date)


def status_clean(status: Column) -> Column:
    return title_case(F.trim(status))
