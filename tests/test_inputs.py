"""How feed tables are dealt out to tasks. Rows are made up for the tests."""

from pyspark.sql import functions as F

from procura.plans import inputs


def test_large_feed_is_dealt_by_supplier_to_tasks_of_bounded_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(inputs, "MOST_IN_ONE_TASK", 200)
    # a third of the rows have one name
    name = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 50))
    spark.range(4000).select(name.alias("Supplier"), F.timestamp_seconds("id").alias("landed_at")).repartition(4).write.parquet(f"{scratch}/feed")
    feed = inputs.LazyFeeds({"feed": spark.read.parquet(f"{scratch}/feed")}, {"feed": "Supplier"})["feed"]
    tasks = feed.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("Supplier").alias("names")).collect()
    assert sum(t.rows for t in tasks) == 4000 and max(t.rows for t in tasks) <= 400
    assert max(t.names for t in tasks) < 10


def test_small_feed_stays_as_it_is(spark, scratch):
    spark.range(100).select(F.col("id").cast("string").alias("Supplier"), F.timestamp_seconds("id").alias("landed_at")).repartition(4).write.parquet(f"{scratch}/feed")
    feed = inputs.spread_by_supplier(spark.read.parquet(f"{scratch}/feed"), "Supplier")
    assert feed.rdd.getNumPartitions() == 4
