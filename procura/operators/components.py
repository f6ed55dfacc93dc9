"""Transitive supplier resolution: connected components of shared evidence.

The one-key-per-record entities of ``resolve`` are deliberately not
transitive. Here every record contributes all of its evidence keys (valid
phone, valid e-mail, name with city and state, name) and records sharing any
key are linked. Records with the same keys are combined first, and only the
keys are nodes of the graph, so its size follows the suppliers and not their
records. Components are found with the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014), which needs a logarithmic number of rounds. Each round is two
aggregates and two joins; a hub key (a placeholder phone shared by very many
suppliers) is combined partially before its shuffle and its join partition is
split by adaptive execution. Keys are mapped to 64-bit ids once, and every
round's edges are checkpointed so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys
from ..plans.workspace import checkpoint_root, stored


# What measuring the accuracy reads of keyed records.
ACCURACY_COLUMNS = ["record_hash", "master_supplier_id", "phone_digits", "phone_is_valid", "email_clean", "email_is_valid",
                    "supplier_name_match_key", "city_clean", "state_clean", "tax_id_clean", "tax_id_is_valid"]


def evidence_keys() -> F.Column:
    """Every evidence key a record carries (NULLs dropped)."""
    c = F.col
    return F.array_compact(F.array(
        keys.phone_key(c("phone_digits"), c("phone_is_valid")),
        keys.email_key(c("email_clean"), c("email_is_valid")),
        keys.name_city_state_key(c("supplier_name_match_key"), c("city_clean"), c("state_clean")),
        keys.name_key(c("supplier_name_match_key")),
    ))


def _orient(e: DataFrame) -> DataFrame:
    """Undirected edges stored once as (larger id u, smaller id v), no loops."""
    return e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.join(low, "u").where(F.col("v") > F.col("u")) \
        .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("u").agg(F.min("v").alias("m"))
    moved = e.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _orient(moved.unionByName(low.select("u", F.col("m").alias("v")))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node on an edge: (node, component), the component
    being its smallest node id. ``edges`` has columns u and v of one type: long,
    or any other that has an order.

    Rounds go on until one changes nothing. Each round's edges are a set, so
    their number and the sum of their node ids (as decimals, which hold the
    sum of any number of 64-bit ids) stay the same only when it has. Of ids
    that aren't numbers, hashes are summed."""
    checkpoint_root(edges.sparkSession)
    number = F.col if dict(edges.dtypes)["u"] == "bigint" else F.xxhash64
    e = _orient(edges.select("u", "v")).distinct().checkpoint(eager=True)
    previous = None
    while True:
        current = tuple(e.agg(F.count(F.lit(1)), *(F.sum(number(c).cast("decimal(20,0)")) for c in "uv")).first())
        if current == previous or not current[0]:
            return e.select(F.col("u").alias("node"), F.col("v").alias("component"))
        previous = current
        e = _small_star(_large_star(e)).checkpoint(eager=True)


def linking_keys() -> F.Column:
    """All evidence keys of a record, strongest first; its hash if it has none. Never empty."""
    return F.when(F.size(evidence_keys()) > 0, evidence_keys()).otherwise(F.array("record_hash"))


def key_components(key_sets: DataFrame) -> DataFrame:
    """The component of every first key: (key, component). ``key_sets`` are stored rows with ``keys``, as ``linking_keys`` gives them.

    A component is named by one of its keys' numbers, or by the key if nothing is linked with it.
    """
    checkpoint_root(key_sets.sparkSession)
    links = key_sets.where(F.size("keys") > 1).select(F.col("keys")[0].alias("a"), F.explode(F.slice("keys", 2, 3)).alias("b")).distinct()
    ids = links.select(F.explode(F.array("a", "b")).alias("key")).distinct() \
        .withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True)
    edges = links.join(ids.toDF("a", "u"), "a").join(ids.toDF("b", "v"), "b").select("u", "v")
    linked = ids.join(connected_components(edges), F.col("id") == F.col("node"), "left") \
        .select("key", F.coalesce("component", "id").cast("string").alias("number"))
    firsts = key_sets.select(F.col("keys")[0].alias("key")).distinct()
    return firsts.join(linked, "key", "left").select("key", F.coalesce("number", "key").alias("component"))


def record_components(recs: DataFrame) -> DataFrame:
    """Distinct records with the component they belong to: (record_hash, component). ``recs`` are stored keyed records."""
    keyed = recs.select("record_hash", linking_keys().alias("keys"))
    components = key_components(stored(keyed.select("keys").distinct(), "evidence"))
    return keyed.select("record_hash", F.col("keys")[0].alias("key")).distinct().join(components, "key").drop("key")


def contact_components(recs: DataFrame) -> DataFrame:
    """One row per component: smallest record hash, records and entities. Repeated rows count."""
    # records with the same keys share their entity, too, which comes from the first one; hashes as bytes
    # keep their order and are half as long to shuffle
    alike = stored(recs.groupBy(linking_keys().alias("keys")).agg(
        F.min(F.unhex("record_hash")).alias("first_hash"), F.count(F.lit(1)).alias("records"),
        F.min(F.unhex("master_supplier_id")).alias("entity")), "evidence")
    return alike.withColumn("key", F.col("keys")[0]).join(key_components(alike), "key").groupBy("component").agg(
        F.lower(F.hex(F.min("first_hash"))).alias("component_id"),
        F.sum("records").cast("long").alias("record_count"),
        F.count_distinct("entity").alias("entity_count"),
    ).select("component_id", "record_count", "entity_count")


def resolution_accuracy(recs: DataFrame) -> DataFrame:
    """How well three ways of grouping records agree with their valid tax ids: by entity, by component and by name.

    Pairs of distinct records are counted from group sizes and never listed. ``recs`` are stored keyed records.
    """
    labelled = recs.where("tax_id_is_valid").groupBy("record_hash").agg(
        F.min("tax_id_clean").alias("tax"), F.min("supplier_name_match_key").alias("name"),
        F.min("master_supplier_id").alias("entity"), F.min(linking_keys()[0]).alias("key"))
    components = key_components(stored(recs.select(linking_keys().alias("keys")).distinct(), "evidence"))
    grouped = labelled.join(components, "key").select("tax", F.inline(F.array(*[
        F.struct(F.lit(method).alias("method"), group.alias("group")) for method, group in (
            ("entity", F.col("entity")), ("component", F.col("component")),
            ("name", F.coalesce(F.concat(F.lit("name:"), "name"), "record_hash")))])))
    sizes = stored(grouped.groupBy("method", "group", "tax").agg(F.count(F.lit(1)).alias("n")), "accuracy")

    def pairs(name: str, *by: str) -> DataFrame:
        n = F.col("n").cast("decimal(20,0)")
        return sizes.groupBy("method", *by).agg(F.sum("n").alias("n")).groupBy("method").agg(F.sum(n * (n - 1) / 2).cast("long").alias(name))

    correct = F.col("correct_pairs")
    return sizes.groupBy("method").agg(F.sum("n").alias("labelled_records")) \
        .join(pairs("merged_pairs", "group"), "method").join(pairs("true_pairs", "tax"), "method").join(pairs("correct_pairs", "group", "tax"), "method") \
        .withColumns({"precision": F.when(F.col("merged_pairs") > 0, correct / F.col("merged_pairs")), "recall": F.when(F.col("true_pairs") > 0, correct / F.col("true_pairs"))})
