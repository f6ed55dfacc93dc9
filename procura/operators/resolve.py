"""Entity resolution: keys, survivorship, group sizes and duplicate scores.

Every record gets exactly one deduplication key from its strongest evidence
(a valid phone, a valid e-mail, name with city and state, name alone, or the
record's content hash); records with equal keys form one supplier entity.
Matching is deliberately not transitive: see ``operators.components`` for the
transitive view. Nothing is removed: duplicates are labelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import keys
from ..functions.similarity import name_similarity
from ..plans.workspace import stored
from ..schema import SILVER_DEDUPLICATED_COLUMNS
from .ranking import rank_within_groups
from .standardize import typed

# Largest timestamp in microseconds, used to sort missing times last.
_MAX_MICROS = 2**63 - 1
_DAY_MICROS = 86_400_000_000

# What resolving keyed records reads of them.
RANKED_BY = ["record_hash", "dedupe_key", "completeness_score", "source_priority",
             "ingestion_timestamp", "raw_file_name", "batch_id", "supplier_name_normalized"]


def with_keys(silver: DataFrame) -> DataFrame:
    """Add record_hash, dedupe_key and master_supplier_id (those not yet present).

    The hash reads the canonical columns as received, so call this before
    ``typed``.
    """
    c = F.col
    out = silver
    if "record_hash" not in out.columns:
        out = out.withColumn("record_hash", keys.record_hash())
    if "dedupe_key" not in out.columns:
        out = out.withColumn("dedupe_key", keys.dedupe_key(
            c("phone_digits"), c("phone_is_valid"), c("email_clean"), c("email_is_valid"),
            c("supplier_name_match_key"), c("city_clean"), c("state_clean"), c("record_hash")))
    if "master_supplier_id" not in out.columns:
        out = out.withColumn("master_supplier_id", keys.entity_id(c("dedupe_key")))
    return out


def records(silver: DataFrame) -> DataFrame:
    """Keyed, typed records: the working form every mart and report reads.

    ``silver`` is standardized records as ``standardize`` gives them, or ones that are typed
    already, as they are stored; these have their record hash.
    """
    return with_keys(silver) if "record_hash" in silver.columns else typed(with_keys(silver))


def survivorship_key() -> Column:
    """The survivorship order as one struct whose minimum is the survivor.

    Completeness descending, priority ascending, latest ingestion first, then the
    content hash; file name and batch make the order total over rows that differ at
    all. An aggregate ``min`` picks the survivor; aggregates combine partially
    before the shuffle, so a very large entity never lands whole in one task.
    """
    return F.struct(
        (-F.col("completeness_score")).alias("k1"),
        F.coalesce(F.col("source_priority"), F.lit(2**31 - 1)).alias("k2"),
        F.coalesce(-F.unix_micros(F.col("ingestion_timestamp")), F.lit(_MAX_MICROS)).alias("k3"),
        F.col("record_hash").alias("k4"),
        F.col("raw_file_name").alias("k5"),
        F.col("batch_id").alias("k6"),
    )


def survivorship_columns() -> list[Column]:
    """The order of ``survivorship_key`` as sort columns."""
    c = F.col
    return [c("completeness_score").desc_nulls_first(), c("source_priority").asc_nulls_last(),
            c("ingestion_timestamp").desc_nulls_last(), c("record_hash").asc(), c("raw_file_name").asc(), c("batch_id").asc()]


def survivorship_part() -> Column:
    """The start of the survivorship order, down to the day of arrival: an entity of very many records
    has far fewer days than records, and few records of a day."""
    key = survivorship_key()
    return F.struct(key["k1"].alias("k1"), key["k2"].alias("k2"), F.floor(key["k3"] / _DAY_MICROS).alias("k3"))


def packed(recs: DataFrame) -> DataFrame:
    """Keyed records in a shorter form to store or shuffle: hashes as bytes, which keep their order, and no entity
    ids, which follow from the keys."""
    return recs.withColumn("record_hash", F.unhex("record_hash")).drop("master_supplier_id")


def unpacked(recs: DataFrame) -> DataFrame:
    """Records that ``packed`` shortened, with their hashes as text."""
    return recs.withColumn("record_hash", F.lower(F.hex("record_hash")))


def with_short_hashes(recs: DataFrame) -> DataFrame:
    """Keyed records whose hashes keep only the 12 bytes that still put the records of an entity in the same order.

    The hash of a record without evidence is its key, so it stays whole."""
    is_key = F.col("dedupe_key") == F.col("record_hash")
    return recs.withColumn("record_hash", F.when(is_key, F.col("record_hash")).otherwise(F.substring("record_hash", 1, 24)))


def stored_to_resolve(recs: DataFrame, *columns: str) -> DataFrame:
    """Keyed records, stored with what ``resolve`` reads of them and these further columns.

    Hashes are whole only if ``record_hash`` is among these. Records of one entity lie next to each other in every
    partition, so that they are far shorter when they are stored and shuffled."""
    recs = recs.select(*dict.fromkeys([*RANKED_BY, *columns]))
    if "record_hash" not in columns:
        recs = with_short_hashes(recs)
    return unpacked(stored(packed(recs).sortWithinPartitions("dedupe_key"), "records"))


def is_contact_key(key: Column) -> Column:
    return key.startswith("phone:") | key.startswith("email:")


def resolve(silver: DataFrame, *, within: tuple = (), keep_details: bool = False) -> DataFrame:
    """Label every record with its entity: the 61-column deduplicated record, and its hash.

    Adds dedupe_key, master_supplier_id, duplicate_record_count, record_rank,
    is_master_record and duplicate_score. ``within`` names columns whose values never share an
    entity, such as the batch. With ``keep_details`` the entity's survivor name and the raw name
    similarity stay too. Records that lack columns not in ``RANKED_BY`` can be resolved, too. The records are
    read twice, so pass stored ones.
    """
    ranked = with_keys(unpacked(rank_within_groups(
        packed(records(silver)), [*within, "dedupe_key"], survivorship_part(), survivorship_key(), order_by=survivorship_columns(),
        rank_col="record_rank", size_col="duplicate_record_count",
        value_col="supplier_name_normalized", value_name="master_supplier_name_normalized")))
    similarity = name_similarity(F.col("supplier_name_normalized"), F.col("master_supplier_name_normalized"))
    out = ranked.withColumns({
        "is_master_record": F.col("record_rank") == 1,
        "name_similarity": similarity,
        "duplicate_score": F.when(F.col("duplicate_record_count") == 1, F.lit(0.0))
        .when(is_contact_key(F.col("dedupe_key")), F.lit(100.0))
        .otherwise(similarity),
    })
    extra = ["master_supplier_name_normalized", "name_similarity"] if keep_details else []
    return out.select(*[c for c in SILVER_DEDUPLICATED_COLUMNS if c in out.columns], "record_hash", *extra)


def entity_sizes(recs: DataFrame) -> DataFrame:
    """master_supplier_id, dedupe_key and the entity's record count."""
    return recs.groupBy("master_supplier_id").agg(
        F.min("dedupe_key").alias("dedupe_key"),
        F.count(F.lit(1)).alias("duplicate_record_count"),
    )
