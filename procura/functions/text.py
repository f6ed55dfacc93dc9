"""Small text helpers shared by the cleaning rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(c: Column) -> Column:
    """Each space-separated word: first character upper case, the rest lower case."""
    return F.initcap(c)


def digits_only(c: Column) -> Column:
    """Keep the ASCII digits of a text in order (NULL stays NULL)."""
    return F.regexp_replace(c, "[^0-9]", "")


def collapse_whitespace(c: Column) -> Column:
    """Turn every run of white space into one space and trim the ends."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def is_filled(c: Column) -> Column:
    """True when a value is present and not blank after trimming."""
    return c.isNotNull() & (F.trim(c.cast("string")) != F.lit(""))


def is_blank(c: Column) -> Column:
    """True when a value is present but blank after trimming."""
    return F.trim(c.cast("string")) == F.lit("")


def half_up_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator rounded half-up to ``places`` decimals, exactly.

    Works in integer arithmetic, so the tie rule applies to the true ratio and
    not to its binary approximation. Both inputs must be non-negative integers;
    a zero denominator gives NULL.
    """
    scale = 10 ** places
    num = numerator.cast("long")
    den = denominator.cast("long")
    scaled = F.floor((num * (2 * scale) + den) / (den * 2))
    return F.when(den > 0, scaled.cast("double") / F.lit(float(scale)))
