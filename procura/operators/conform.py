"""Mapping feeds onto the canonical record and unioning them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CANONICAL_COLUMNS
from ..sources.feeds import FeedSpec

# Lineage columns kept by the canonical union, in output order.
UNION_LINEAGE = ["source_system", "source_priority", "ingestion_timestamp", "raw_file_name"]


def map_to_canonical(bronze: DataFrame, spec: FeedSpec, keep_batch: bool = True, carry: tuple = ()) -> DataFrame:
    """Rename a landed feed's mapped columns to canonical names as text.

    Mapped columns are cast to string (integers as digits, doubles in Java's
    shortest form with scientific notation from 10^7); unmapped or missing
    columns become NULL text; unmapped raw columns are dropped. Column names
    match case-sensitively. The raw columns ``carry`` stay as they are.
    """
    present = set(bronze.columns)
    lineage = [
        F.col("source_system") if "source_system" in present else F.lit(spec.source_name).alias("source_system"),
        (F.col("source_priority") if "source_priority" in present else F.lit(spec.source_priority))
        .cast("int").alias("source_priority"),
        (F.col("ingestion_timestamp") if "ingestion_timestamp" in present
         else F.col("landed_at") if "landed_at" in present else F.lit(None).cast("timestamp")
         ).alias("ingestion_timestamp"),
        (F.col("raw_file_name") if "raw_file_name" in present
         else F.col("src_file") if "src_file" in present else F.lit(None).cast("string")
         ).alias("raw_file_name"),
    ]
    if keep_batch:
        lineage.append(F.col("batch_id") if "batch_id" in present else F.lit(None).cast("string").alias("batch_id"))
    canonical = []
    for c in CANONICAL_COLUMNS:
        raw = spec.column_mapping.get(c)
        expr = F.col(f"`{raw}`").cast("string") if raw is not None and raw in present else F.lit(None).cast("string")
        canonical.append(expr.alias(c))
    return bronze.select(*carry, *lineage, *canonical)


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name, NULL-padding columns a frame lacks."""
    if not frames:
        raise ValueError("no sources to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def canonical_union(bronze_frames: dict, specs: list[FeedSpec], keep_batch: bool = False) -> DataFrame:
    """Every landed feed mapped to the canonical record, then unioned."""
    frames = [map_to_canonical(bronze_frames[s.source_name], s, keep_batch) for s in specs
              if s.source_name in bronze_frames]
    return union_sources(frames)
