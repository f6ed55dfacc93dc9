"""Vendors linked to registry entries: held-out accuracy, copies, and tables without labels."""

from pyspark.sql import functions as F

from procura.operators import registry_match
from procura.plans import catalog


def _feeds(spark, data_dir):
    inp = catalog._inputs(spark, data_dir)
    return [catalog.records(inp.only([feed]).silver("b")) for feed in ("erp_export", "gov_registry")]


def test_held_out_vendors_find_their_entry(spark, data_root):
    vendors, entries = _feeds(spark, f"{data_root}/sf0.1")
    links = registry_match.link_vendors(vendors, entries).cache()
    assert links.count() == links.select("vendor_hash").distinct().count() == vendors.select("record_hash").distinct().count()
    found = registry_match.accuracy(links).first()
    assert found.listed_vendors >= 200 and found.recall >= 0.95 and found.precision >= 0.97
    odd = links.where("(registry_hash is null) != (match_probability is null) or match_probability not between 0.5 and 1")
    assert odd.isEmpty()
    tax = entries.where("tax_id_is_valid").select(F.col("record_hash").alias("registry_hash"), "tax_id_clean").distinct()
    assert links.join(tax, "registry_hash", "left").where("not registry_tax_id <=> tax_id_clean").isEmpty()


def test_copies_share_an_entry_and_nothing_is_linked_without_labels(spark, small_dir):
    vendors, entries = _feeds(spark, small_dir)
    copies = vendors.unionByName(vendors.withColumn("record_hash", F.concat(F.lit("copy"), "record_hash"))).unionByName(vendors)
    links = {r.vendor_hash: r.registry_hash for r in registry_match.link_vendors(copies, entries).collect()}
    assert any(links.values()) and len(links) == 2 * vendors.select("record_hash").distinct().count()
    assert all(links[h] == links["copy" + h] for h in links if not h.startswith("copy"))
    unlabelled = registry_match.link_vendors(vendors.withColumn("tax_id_is_valid", F.lit(False)), entries)
    assert {r.registry_hash for r in unlabelled.collect()} == {None}
    assert unlabelled.count() == vendors.select("record_hash").distinct().count()
    assert registry_match.link_vendors(vendors, entries.limit(0)).where("registry_hash is not null").isEmpty()
