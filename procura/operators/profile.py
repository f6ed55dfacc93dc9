"""Profiles of stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(name: str, kind: str) -> Column:
    """A value as text that is equal for equal values only."""
    c = F.col(f"`{name}`")
    if kind == "timestamp":
        c = F.unix_micros(c)  # wall clocks repeat when summer time ends
    elif kind in ("double", "float"):
        c = c + F.lit(0.0)  # minus zero is zero
    return c.cast("string")


def profile_columns(table: DataFrame) -> DataFrame:
    """Type of every column, and how many of its values are NULL, blank or distinct, all exact.

    The table is read once, as (column, value) pairs that are counted by value before they are shuffled.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(k).alias("data_type"), _text(n, k).alias("value"))
                               for n, k in table.dtypes]))
    values = table.select(pairs).groupBy("column_name", "data_type", "value").agg(F.count(F.lit(1)).alias("rows"))
    blank = (F.col("data_type") == "string") & (F.trim("value") == "")
    return values.groupBy("column_name", "data_type").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(blank, F.col("rows"))), F.lit(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"))
