"""Supplier name forms: display name, normalized name and match key."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import title_case

# Legal-form words dropped from a normalized name wherever they stand.
LEGAL_SUFFIX_WORDS = ["INC", "INCORPORATED", "LLC", "LTD", "LIMITED", "CORP", "CORPORATION", "CO", "COMPANY"]

# Words rewritten to a shared short form before matching.
WORD_REWRITES = {"TECHNOLOGY": "TECH", "TECHNOLOGIES": "TECH"}


def display_name(name: Column) -> Column:
    """Runs of underscores become one space, ends trimmed, then title case."""
    return title_case(F.trim(F.regexp_replace(name, "_+", " ")))


def normalized_name(name: Column, suffixes=None, rewrites=None) -> Column:
    """Upper-case ASCII words with legal forms removed, joined by single spaces.

    Anything but A-Z, 0-9 and space becomes a space (so accented letters split
    a word); rewrites map whole words; suffix words are dropped at any
    position; an empty result is NULL. Word-boundary regular expressions keep
    this inside generated code (no array functions per row).
    """
    suffixes = LEGAL_SUFFIX_WORDS if suffixes is None else list(suffixes)
    rewrites = WORD_REWRITES if rewrites is None else dict(rewrites)
    text = F.regexp_replace(F.upper(name), "[^A-Z0-9 ]", " ")
    for src, dst in rewrites.items():
        text = F.regexp_replace(text, rf"\b{re.escape(src)}\b", dst)
    if suffixes:
        words = "|".join(re.escape(w) for w in suffixes)
        text = F.regexp_replace(text, rf"\b(?:{words})\b", " ")
    return F.nullif(F.trim(F.regexp_replace(text, " +", " ")), F.lit(""))


def match_key(normalized: Column) -> Column:
    """The normalized name without spaces, so "North Wind" equals "Northwind"."""
    return F.replace(normalized, F.lit(" "), F.lit(""))
