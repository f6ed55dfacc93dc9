"""Lasting supplier ids, kept while batches of records arrive and join suppliers.

Suppliers are groups of records that share evidence, directly or through others. A supplier's id is the hash of its first
record, so when new evidence joins suppliers, the oldest id stays and the others retire. What is stored is small beside
the records: the id that each piece of evidence belongs to, every id ever issued, and the hashes of the records counted.
A batch is linked only to the ids that its own evidence touches; no earlier record is read again.

Records with the same evidence are combined first. Each of these sets then joins the oldest supplier that any of its
evidence leads to, which never changes that supplier's id. Only sets whose evidence leads to several suppliers retire ids.
A backlog of several batches is merged in one job without losing what happened in between: these few links between
suppliers are laid out once for each batch from their arrival on, and all these layers are grouped at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import utc_month
from ..operators.components import connected_components, linking_keys
from ..operators.resolve import records
from .incremental import CommitLog, arrivals, in_months, place
from .inputs import Inputs
from .workspace import checkpoint_root, stored

KEYS = "key string, supplier_id string"
COUNTED = "record_hash string"
IDS = "supplier_id string, issued_batch string, retired_batch string, current struct<at:timestamp,name:string>, records long"


def arrived(recs: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Distinct keyed records with their first arrival, its batch and their evidence."""
    return recs.groupBy("record_hash").agg(
        F.min("ingestion_timestamp").alias("at"), F.min(batch).alias("batch"), F.first(linking_keys()).alias("keys"))


def _follow(rows: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """``rows`` with first records in ``column`` replaced by those that ``moves`` (node, component) leads to."""
    to = moves.select(F.col("node").alias("_from"), F.col("component").alias("_to"))
    return rows.join(to, rows[column] == F.col("_from"), "left").withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")


def _joined(links: DataFrame, batches: list[str]) -> DataFrame:
    """What becomes of suppliers that are linked over these batches: (node, left_batch, component).

    ``links`` are pairs of suppliers (owner, other), each named by its first record, with the batch that links them.
    left_batch is the first batch after which ``node`` belongs to another supplier, component the one that it belongs
    to after the last batch.
    """
    links = links.where(F.col("owner") != F.col("other")).groupBy("owner", "other").agg(F.min("batch").alias("batch"))
    layer = F.explode(F.filter(F.array(*map(F.lit, batches)), lambda b: b >= F.col("batch"))).alias("layer")
    groups = connected_components(links.select(layer, "owner", "other").select(
        *[F.struct("layer", f"{c}.at", f"{c}.name").alias(u) for c, u in (("owner", "u"), ("other", "v"))]))
    return groups.select("node.layer", *[F.struct(f"{c}.at", f"{c}.name").alias(c) for c in ("node", "component")]) \
        .groupBy("node").agg(F.min("layer").alias("left_batch"), F.max_by("component", "layer").alias("component"))


def merge_batches(new: DataFrame, keys: DataFrame, ids: DataFrame, batches: list[str]) -> tuple[DataFrame, DataFrame]:
    """The stored (keys, ids) after these batches, which follow all those merged before.

    ``new`` are records that none of those had, as ``arrived`` returns them.
    """
    sets = new.groupBy("keys").agg(F.min("batch").alias("batch"), F.min(F.struct("at", F.col("record_hash").alias("name"))).alias("member"),
                                   F.count(F.lit(1)).alias("records"))
    touched = stored(sets.select("batch", "member", "records", F.explode("keys").alias("key")), "evidence")
    known = keys.join(ids, "supplier_id").select("key", "current")
    firsts = stored(touched.groupBy("key").agg(F.min("member").alias("first")).join(known, "key", "left")
                    .select("key", F.coalesce("current", "first").alias("first"), F.col("current").isNull().alias("is_new")), "first-records")
    # a set joins the supplier of the first record that its evidence leads to, which may have joined another one itself
    sets = stored(touched.join(firsts, "key").groupBy("member", "batch", "records").agg(
        F.min("first").alias("owner"), F.collect_set("first").alias("owners")), "evidence-sets")
    trees = stored(connected_components(sets.select(F.col("member").alias("u"), F.col("owner").alias("v"))), "supplier-trees")
    several = sets.where(F.size("owners") > 1).select("batch", "owner", F.explode("owners").alias("other"))
    moved = stored(_joined(_follow(_follow(several, "owner", trees), "other", trees), batches), "joined-suppliers")

    def now(rows: DataFrame, column: str) -> DataFrame:
        return _follow(_follow(rows, column, trees), column, moved)

    added_keys = now(firsts.where("is_new"), "first").select("key", F.col("first.name").alias("supplier_id"))
    left = moved.select(F.col("node.name").alias("name"), "left_batch", F.col("component").alias("now"))
    issued = sets.where(F.col("member") == F.col("owner")).join(left, F.col("member.name") == left["name"], "left") \
        .where(F.col("left_batch").isNull() | (F.col("left_batch") > F.col("batch"))).select(
            F.col("member.name").alias("supplier_id"), F.col("batch").alias("issued_batch"), F.col("left_batch").alias("retired_batch"),
            F.coalesce("now", "member").alias("current"), F.lit(0).cast("long").alias("records"))
    in_use = F.col("supplier_id") == F.col("current.name")
    before = ids.join(left, F.col("current.name") == left["name"], "left").select(
        "supplier_id", "issued_batch", F.coalesce("retired_batch", F.when(in_use, F.col("left_batch"))).alias("retired_batch"),
        F.coalesce("now", "current").alias("current"), "records")
    counts = now(sets.select("owner", "records"), "owner").groupBy(F.col("owner.name").alias("supplier_id")).agg(F.sum("records").alias("more"))
    all_ids = before.unionByName(issued).join(counts, "supplier_id", "left") \
        .withColumn("records", F.col("records") + F.coalesce("more", F.lit(0))).drop("more")
    return keys.unionByName(added_keys), all_ids


def keep_supplier_ids(inputs: Inputs, root: str, batches_per_job: int = 1) -> DataFrame:
    """Merge the months of arrival that are new into the stored ids, and return every id that was in use after any month.

    A month counts once its commit record is written: a stopped run goes on with the first one that has none, and a rerun
    changes nothing. If rows of an applied month have changed, ids are issued anew from the first month on.
    ``record_count`` counts the distinct records of the supplier that the id's first record belongs to now.
    """
    spark = inputs.spark
    checkpoint_root(spark)
    log = CommitLog(spark, f"{root}/commits")
    found = arrivals(list(inputs.feeds.values()))
    version, done = log.last()
    todo = [m for m in found if done.get(m) != found[m]]
    if todo and done and todo[0] <= max(done):
        todo, done = list(found), {}
    if todo:
        silver = inputs.filtered(in_months(todo)).silver(utc_month(F.col("landed_at")))
        new = arrived(records(silver))
        if done:
            new = new.join(spark.read.schema(COUNTED).parquet(place(f"{root}/counted", version)), "record_hash", "left_anti")
        new = stored(new, "arrived")
    for i in range(0, len(todo), batches_per_job):
        months = todo[i:i + batches_per_job]
        keys, ids, counted = [spark.read.schema(schema).parquet(place(f"{root}/{name}", version)) if done else spark.createDataFrame([], schema)
                              for name, schema in (("keys", KEYS), ("ids", IDS), ("counted", COUNTED))]
        version, done = version + 1, done | {m: found[m] for m in months}
        batch = new.where(F.col("batch").isin(months))
        merged_tables = (*merge_batches(batch, keys, ids, months), counted.unionByName(batch.select("record_hash")))
        for name, merged in zip(("keys", "ids", "counted"), merged_tables):
            merged.write.mode("overwrite").parquet(place(f"{root}/{name}", version))
        log.commit(version, done)
    ids = spark.read.schema(IDS).parquet(place(f"{root}/ids", version)) if done else spark.createDataFrame([], IDS)
    ids = ids.withColumn("current_id", F.col("current.name"))
    sizes = ids.groupBy("current_id").agg(F.sum("records").alias("record_count"))
    return ids.join(sizes, "current_id").select("supplier_id", "issued_batch", "retired_batch", "current_id", "record_count")
