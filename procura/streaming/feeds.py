"""Streaming reads of feed files and stateful aggregations into stored tables.

A feed table is read as a file stream, oldest files first; each row is landed,
mapped and standardized exactly like a batch row. State lives in the stream's
checkpoint, so a restarted query resumes where it stopped and neither loses nor
double-counts rows. Each micro-batch merges the keys that it changed into a stored
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.timeutil import utc_date
from ..operators.conform import map_to_canonical
from ..operators.marts import exact_sum
from ..operators.resolve import records
from ..operators.standardize import standardize
from ..plans.incremental import place
from ..sources.bronze import add_lineage
from ..sources.feeds import FeedSpec
from ..sources.tables import table_exists


def read_feed_stream(spark: SparkSession, table: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder of them, as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = table.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")  # a pattern may also match a single file


def standardized_stream(stream: DataFrame, spec: FeedSpec, aliases, transaction_feeds, batch_id: str) -> DataFrame:
    """Keyed, typed records of a streamed feed (the batch standardization)."""
    canonical = map_to_canonical(add_lineage(stream, spec, batch_id), spec)
    return records(standardize(canonical, aliases, transaction_feeds))


def run_to_table(aggregate: DataFrame, key: str, table_path: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate over everything available, merging the keys that change into a stored table; that table.

    A micro-batch replaces the rows of its keys in the table that the one before has left. The two tables take turns in two
    places, so a repeated micro-batch starts from the same rows again.
    """
    spark = aggregate.sparkSession
    schema = StructType([*aggregate.schema.fields, StructField("changed_in", LongType())])

    def store(changed: DataFrame, number: int) -> None:
        rows = changed.withColumn("changed_in", F.lit(number).cast("long"))
        if number > 0:
            before = changed.sparkSession.read.schema(schema).parquet(place(table_path, number - 1))
            rows = rows.unionByName(before.join(changed.select(key), key, "left_anti"))
        rows.write.mode("overwrite").parquet(place(table_path, number))

    query = (aggregate.writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    tables = [spark.read.schema(schema).parquet(place(table_path, n)) for n in (0, 1) if table_exists(spark, place(table_path, n))]
    newest = max(tables, key=lambda table: table.agg(F.coalesce(F.max("changed_in"), F.lit(-1))).first()[0])
    return newest.drop("changed_in")


def order_day_totals(order_recs: DataFrame, late_days: int = 30) -> DataFrame:
    """Per order day: lines, spend and lines that arrived more than late_days
    after it. No watermark: late rows still update their own day."""
    late = F.datediff(utc_date(F.col("ingestion_timestamp")), F.col("order_date")) > late_days
    return order_recs.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_lines"),
        exact_sum(F.col("annual_spend_amount")).alias("total_spend"),
        F.count_if(late).alias("late_lines"),
    )


def latest_activity(activity_recs: DataFrame) -> DataFrame:
    """Per name key: the latest extract (ties by smallest record hash) and how
    many extracts were seen."""
    pick = F.struct(
        (-F.unix_micros(F.col("ingestion_timestamp"))).alias("k1"), F.col("record_hash").alias("k2"),
        F.col("ingestion_timestamp").alias("landed_at"), F.col("activity_count").alias("activity_count"),
        F.col("last_activity_date").alias("last_activity_date"), F.col("risk_signal").alias("risk_signal"),
    )
    return activity_recs.where(F.col("supplier_name_match_key").isNotNull()).groupBy("supplier_name_match_key").agg(
        F.min(pick).alias("_latest"), F.count(F.lit(1)).alias("extracts_seen"))


def stream_order_totals(spark: SparkSession, table: str, schema, spec: FeedSpec, aliases, transaction_feeds,
                        root: str, batch_id: str, files_per_batch: int | None = None) -> DataFrame:
    stream = read_feed_stream(spark, table, schema, files_per_batch)
    totals = order_day_totals(standardized_stream(stream, spec, aliases, transaction_feeds, batch_id))
    return run_to_table(totals, "order_date", f"{root}/order_day_totals", f"{root}/_checkpoint")


def stream_latest_activity(spark: SparkSession, table: str, schema, spec: FeedSpec, aliases, root: str, batch_id: str,
                           files_per_batch: int | None = None) -> DataFrame:
    stream = read_feed_stream(spark, table, schema, files_per_batch)
    latest = latest_activity(standardized_stream(stream, spec, aliases, [], batch_id))
    return run_to_table(latest, "supplier_name_match_key", f"{root}/latest_activity", f"{root}/_checkpoint").select(
        "supplier_name_match_key", "_latest.landed_at", "_latest.activity_count", "_latest.last_activity_date",
        "_latest.risk_signal", "extracts_seen")
