"""E-mail and phone cleaning and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import digits_only

# Accepted e-mail shape: local part, @, domain, a dot and a top-level label of
# two or more letters. \z anchors at the true end (a final newline does not match).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# A US tax id: two digits, a hyphen, seven digits.
TAX_ID_PATTERN = r"^[0-9]{2}-[0-9]{7}\z"


def email_clean(email: Column) -> Column:
    return F.lower(F.trim(email))


def email_is_valid(cleaned: Column) -> Column:
    """Whole-value match of the e-mail shape; NULL when the value is NULL."""
    return cleaned.rlike(EMAIL_PATTERN)


def phone_digits(phone: Column) -> Column:
    """Digits in order; an 11-digit number starting with 1 loses the 1; none gives NULL."""
    d = digits_only(phone)
    trimmed = F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)
    return F.nullif(trimmed, F.lit(""))


def phone_is_valid(digits: Column) -> Column:
    """Exactly ten digits; NULL when there are no digits."""
    return F.length(digits) == 10
