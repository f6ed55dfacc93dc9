"""Landing feeds as bronze tables with lineage columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .feeds import FeedSpec


def add_lineage(feed: DataFrame, spec: FeedSpec, batch_id) -> DataFrame:
    """All raw columns unchanged, plus source_system, ingestion_timestamp (the
    row's landed_at), batch_id, raw_file_name (src_file) and source_priority.

    ``batch_id`` is a string, or a Column when rows belong to different batches.
    """
    spec.format_name  # an unknown format is an error before anything is read
    batch = batch_id if isinstance(batch_id, Column) else F.lit(batch_id).cast("string")
    return feed.select(
        "*",
        F.lit(spec.source_name).alias("source_system"),
        F.col("landed_at").alias("ingestion_timestamp"),
        batch.alias("batch_id"),
        F.col("src_file").alias("raw_file_name"),
        F.lit(spec.source_priority).cast("int").alias("source_priority"),
    )


def land_summary(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row describing a landed feed: rows and distinct files."""
    return bronze.agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_distinct("raw_file_name").alias("files_landed"),
    ).select(
        F.lit(spec.source_name).alias("source_system"),
        F.lit(spec.source_priority).cast("int").alias("source_priority"),
        "rows_landed", "files_landed",
    )
