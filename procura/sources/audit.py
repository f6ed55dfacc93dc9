"""Checking declared feed mappings against the columns that arrived."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_filled
from ..schema import CANONICAL_COLUMNS
from .feeds import FeedSpec, required_columns


def mapping_audit(specs: list[FeedSpec], feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per feed and canonical column: what it is mapped to, whether that arrived and how many rows fill it.

    A required column that hasn't arrived is a violation; one that arrived empty isn't. Each feed is read once, and only
    its mapped columns.
    """
    def audit(spec: FeedSpec) -> DataFrame:
        arrived = {c: spec.column_mapping.get(c) in feeds[spec.source_name].columns for c in CANONICAL_COLUMNS}
        filled = feeds[spec.source_name].agg(*[
            F.count_if(is_filled(F.col(f"`{spec.column_mapping[c]}`"))).alias(c) for c in CANONICAL_COLUMNS if arrived[c]] or [F.count(F.lit(1))])
        required = required_columns(spec.record_type)
        return filled.select(F.inline(F.array(*[F.struct(
            F.lit(spec.source_name).alias("source_name"), F.lit(c).alias("canonical_column"),
            F.lit(spec.column_mapping.get(c)).cast("string").alias("raw_column"), F.lit(c in required).alias("is_required"),
            F.lit(arrived[c]).alias("has_arrived"), (F.col(c) if arrived[c] else F.lit(0).cast("long")).alias("filled_rows"),
            F.lit(c in required and not arrived[c]).alias("is_violation")) for c in CANONICAL_COLUMNS])))

    return reduce(DataFrame.unionByName, map(audit, specs))
