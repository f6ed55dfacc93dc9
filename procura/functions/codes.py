"""Category, NAICS and tax-id standardization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .contacts import TAX_ID_PATTERN
from .text import digits_only, title_case


def category_lookup_value(category: Column) -> Column:
    """The key a raw category is looked up by: trimmed and lower-cased."""
    return F.lower(F.trim(category))


def category_title(category: Column) -> Column:
    """The display name of a category without an alias: trimmed, in title case."""
    return title_case(F.trim(category))


def naics_clean(naics: Column) -> Column:
    """Digits only; no digits gives an empty string and NULL stays NULL."""
    return digits_only(naics)


def tax_id_clean(tax_id: Column) -> Column:
    return F.upper(F.trim(tax_id))


def tax_id_is_valid(cleaned: Column) -> Column:
    return cleaned.rlike(TAX_ID_PATTERN)
