"""Address, city, state and country cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import collapse_whitespace, title_case

# Country spellings folded into the ISO code US.
US_COUNTRY_ALIASES = ["USA", "UNITED STATES"]


def address_clean(address: Column) -> Column:
    return title_case(collapse_whitespace(address))


def city_clean(city: Column) -> Column:
    return title_case(F.trim(city))


def state_clean(state: Column) -> Column:
    """Trimmed and upper-cased; abbreviations and unknown values are kept."""
    return F.upper(F.trim(state))


def country_clean(country: Column) -> Column:
    c = F.upper(F.trim(country))
    return F.when(c.isin(*US_COUNTRY_ALIASES), F.lit("US")).otherwise(c)
