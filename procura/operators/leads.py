"""Linking leads to known vendors by their strongest shared evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys
from .components import evidence_keys


def _by_evidence(recs: DataFrame, **fields) -> DataFrame:
    """Distinct records with these fields, one row for each evidence key (one with NULL if there is none)."""
    distinct = recs.groupBy("record_hash").agg(F.first(evidence_keys()).alias("keys"), *[f.alias(n) for n, f in fields.items()])
    return distinct.select("*", F.explode_outer("keys").alias("key")).drop("keys")


def match_leads(leads: DataFrame, vendors: DataFrame) -> DataFrame:
    """For every distinct lead: the strongest kind of evidence that it shares with any vendor, how many distinct vendors
    share it, and the best kept of them.

    Both are keyed records (``resolve.records``). Vendors are combined for each key before the join, so a
    placeholder phone that very many of them share is one row.
    """
    best = F.struct((-F.col("score")).alias("score"), (-F.unix_micros("landed")).alias("landed"), "record_hash", "name")
    known = _by_evidence(vendors, score=F.max("completeness_score"), landed=F.max("ingestion_timestamp"), name=F.min("supplier_name_clean")) \
        .where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("vendors"), F.min(best).alias("vendor"))
    kind = keys.key_kind(F.col("key"))
    strength = F.array_position(F.array(*map(F.lit, keys.KEY_KINDS)), kind)
    found = _by_evidence(leads, supplier_name_clean=F.min("supplier_name_clean"), event_name=F.min("event_name")).join(known, "key", "left")
    return found.groupBy(F.col("record_hash").alias("lead_hash")).agg(
        F.min("supplier_name_clean").alias("supplier_name_clean"), F.min("event_name").alias("event_name"),
        F.min(F.when(F.col("vendors").isNotNull(), F.struct(strength.alias("strength"), kind.alias("kind"), "vendors", "vendor"))).alias("match"),
    ).select("lead_hash", "supplier_name_clean", "event_name", F.coalesce("match.kind", F.lit("none")).alias("match_kind"),
             F.coalesce("match.vendors", F.lit(0)).alias("vendor_count"), F.col("match.vendor.record_hash").alias("vendor_hash"),
             F.col("match.vendor.name").alias("vendor_name"))
