"""Accuracy of record groups against listing all pairs, and entity ids that change between made-up snapshots."""

import datetime as dt
from itertools import combinations

from pyspark.sql import functions as F

from procura.operators import analytics, components
from procura.plans import catalog
from procura.plans.workspace import stored


def test_accuracy_matches_all_pairs(spark, odd_dir):
    recs = stored(catalog._records(spark, odd_dir), "records")
    got = {r.method: r for r in components.resolution_accuracy(recs).collect()}
    component = {r.record_hash: r.component for r in components.record_components(recs).collect()}
    rows = {r.record_hash: r for r in recs.where("tax_id_is_valid").collect()}
    groups = {"entity": lambda r: r.master_supplier_id, "component": lambda r: component[r.record_hash],
              "name": lambda r: (r.supplier_name_match_key or r.record_hash, r.supplier_name_match_key is None)}
    for method, group in groups.items():
        pairs = [(group(a) == group(b), a.tax_id_clean == b.tax_id_clean) for a, b in combinations(rows.values(), 2)]
        merged, true, correct = sum(m for m, _ in pairs), sum(t for _, t in pairs), sum(m and t for m, t in pairs)
        r = got[method]
        assert (r.labelled_records, r.merged_pairs, r.true_pairs, r.correct_pairs) == (len(rows), merged, true, correct)
        assert r.precision == (correct / merged if merged else None) and r.recall == (correct / true if true else None)
    assert got["component"].correct_pairs >= max(got["entity"].correct_pairs, got["name"].correct_pairs) > 0


def test_changed_entities_between_snapshots(spark):
    days = [dt.date(2025, m, 1) for m in (1, 2, 3)]
    rows = [(1, days[0], "phone:1", "a"), (1, days[0], "phone:1", "a"), (1, days[1], "email:x", "b"), (1, days[2], "email:x", "b"),
            (2, days[0], "name:N", "c"), (2, days[2], "abc", "d"), (3, days[1], "name:M", "e"), (3, days[2], "f00", "f")]
    vendors = spark.createDataFrame(rows, "vendor_no long, snapshot_date date, dedupe_key string, master_supplier_id string")
    got = sorted(map(tuple, analytics.entity_key_churn(vendors).collect()))
    assert got == [(1, days[1], days[0], "phone", "email", "a", "b"), (3, days[2], days[1], "name", "hash", "e", "f")]
    # vendor 2 is missing from the snapshot before


def test_snapshots_are_keyed_like_the_vendor_feed(spark, small_dir):
    churn = catalog.entity_key_churn(spark, small_dir).collect()
    assert churn and all(r.master_supplier_id != r.previous_master_supplier_id and r.previous_snapshot_date < r.snapshot_date for r in churn)


def test_graph_follows_suppliers_not_their_records(spark, monkeypatch):
    # made-up orders: a thousand of each of three suppliers, of which two share a phone
    n = F.col("id") % 3
    recs = spark.range(3000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("record_hash"), n.cast("string").alias("master_supplier_id"),
        F.when(n < 2, "2125550199").alias("phone_digits"), (n < 2).alias("phone_is_valid"), F.lit(None).cast("string").alias("email_clean"),
        F.lit(False).alias("email_is_valid"), F.concat(F.lit("S"), n.cast("string")).alias("supplier_name_match_key"),
        F.lit("X").alias("city_clean"), F.lit("NY").alias("state_clean"))
    sizes, find = [], components.connected_components
    monkeypatch.setattr(components, "connected_components", lambda edges: sizes.append(edges.count()) or find(edges))
    assert sorted((r.record_count, r.entity_count) for r in components.contact_components(recs).collect()) == [(1000, 1), (2000, 2)]
    assert sizes == [5]  # links between keys: two for each supplier with a phone, one for the other
