"""Jobs without a SQL statement: brute-force checks, restarts, bounds, order."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from procura.functions.similarity import token_set_similarity
from procura.operators import analytics, marts
from procura.operators.components import contact_components, evidence_keys
from procura.operators.fuzzy import fuzzy_name_pairs
from procura.operators.resolve import resolve
from procura.plans import catalog
from procura.plans.incremental import append_history, batch_record_counts, upsert_current_state, upsert_master
from procura.plans.inputs import load_inputs
from procura.plans.pipeline import Pipeline, bronze_presence
from procura.sources.feeds import FeedSpec
from procura.sources.tables import LayerStore


def test_components_match_union_find(spark, odd_dir):
    recs = catalog._records(spark, odd_dir).cache()
    got = sorted(map(tuple, contact_components(recs).collect()))
    rows = recs.select("record_hash", "master_supplier_id", evidence_keys().alias("ev")).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        find("r:" + r.record_hash)
        for k in r.ev:
            a, b = find("r:" + r.record_hash), find("k:" + k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for r in rows:
        groups[find("r:" + r.record_hash)].append(r)
    want = sorted((min(r.record_hash for r in g), len(g), len({r.master_supplier_id for r in g}))
                  for g in groups.values())
    assert got == want
    # every one-key entity lies inside one component
    assert sum(e for _, _, e in got) == recs.select("master_supplier_id").distinct().count()


@pytest.mark.parametrize("threshold", [90.0, 70.0])
def test_fuzzy_pairs_equal_all_pairs(spark, odd_dir, threshold):
    recs = catalog._records(spark, odd_dir).cache()
    got = sorted(map(tuple, fuzzy_name_pairs(recs, threshold).collect()))
    block = ["city_clean", "state_clean"]
    names = recs.where("supplier_name_normalized is not null").select(*block, F.col("supplier_name_normalized").alias("name")).distinct()
    pairs = names.join(names.select(*block, F.col("name").alias("other")), block).where("name < other")
    scored = pairs.select(*block, "name", "other", token_set_similarity(F.col("name"), F.col("other")).alias("score"))
    want = sorted(map(tuple, scored.where(F.col("score") >= threshold).collect()))
    assert got == want and len(got) > 0


def test_order_upsert_is_idempotent_and_resumes(spark, small_dir, scratch):
    orders = load_inputs(spark, small_dir).feeds["purchase_orders"]
    root = os.path.join(scratch, "orders")
    first = upsert_current_state(spark, orders, root, batches_per_job=4)
    rows = sorted(map(tuple, first.collect()))
    # rerun: every batch is already committed, nothing changes
    again = sorted(map(tuple, upsert_current_state(spark, orders, root).collect()))
    assert rows == again
    want = orders.groupBy("PO_ID").agg(F.max("landed_at").alias("landed_at")).join(orders, ["PO_ID", "landed_at"]) \
        .dropDuplicates().count()
    assert len(rows) == want == orders.select("PO_ID").distinct().count()


def test_order_upsert_any_split(spark, small_dir, scratch):
    orders = load_inputs(spark, small_dir).feeds["purchase_orders"]
    a = upsert_current_state(spark, orders, os.path.join(scratch, "a"), batches_per_job=3)
    b = upsert_current_state(spark, orders, os.path.join(scratch, "b"), batches_per_job=None)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_history_counts_and_rerun(spark, small_dir, scratch):
    inputs = load_inputs(spark, small_dir)
    root = os.path.join(scratch, "history")
    counts = sorted(map(tuple, batch_record_counts(append_history(inputs, root, batches_per_job=7)).collect()))
    again = sorted(map(tuple, batch_record_counts(append_history(inputs, root)).collect()))
    assert counts == again
    total = sum(f.count() for f in inputs.feeds.values())
    assert sum(c for _, _, c in counts) == total


def test_master_upsert_equals_full_build(spark, small_dir, scratch):
    inputs = load_inputs(spark, small_dir)
    cols = ["master_supplier_id", "supplier_name", "category_standardized", "state_clean", "source_system",
            "source_record_count", "source_system_count", "duplicate_record_count", "activity_count",
            "last_activity_date"]
    got = upsert_master(inputs, os.path.join(scratch, "m"), batches_per_job=5).select(cols)
    want = marts.supplier_master(catalog.records(inputs.silver("b"))).select(cols)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_streamed_table_has_one_row_a_key(spark, small_dir, scratch):
    from procura.streaming.feeds import stream_latest_activity
    inputs = load_inputs(spark, small_dir)
    spec, feed = inputs.spec("activity_extract"), inputs.feeds["activity_extract"]
    table = os.path.join(scratch, "activity_extract.parquet")
    args = (spark, table, feed.schema, spec, inputs.category_aliases, os.path.join(scratch, "s"), "b", 1)
    for part in range(3):  # files that arrive between runs, the latest extracts first
        feed.where(F.pmod(F.hash("landed_at"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(table)
        latest = stream_latest_activity(*args)
    want = sorted(map(repr, catalog.stream_activity_latest(spark, small_dir).collect()))
    assert sorted(map(repr, latest.collect())) == want
    assert len(os.listdir(os.path.join(scratch, "s", "latest_activity"))) == 2


def test_stream_restart_does_not_double_count(spark, small_dir, scratch):
    from procura.streaming.feeds import stream_order_totals
    inputs = load_inputs(spark, small_dir)
    spec = inputs.spec("purchase_orders")
    orders = inputs.feeds["purchase_orders"].sortWithinPartitions("landed_at").repartition(5)
    table = os.path.join(scratch, "purchase_orders.parquet")  # a table stored as a folder of files
    orders.where("hash(PO_ID) % 3 != 0").write.parquet(table)
    args = (spark, table, orders.schema, spec, inputs.category_aliases, [spec.source_name], os.path.join(scratch, "s"), "b", 2)
    first = sorted(map(tuple, stream_order_totals(*args).collect()))
    assert first == sorted(map(tuple, stream_order_totals(*args).collect()))
    orders.where("hash(PO_ID) % 3 = 0").write.mode("append").parquet(table)  # files that arrive later
    second = sorted(map(tuple, stream_order_totals(*args).collect()))
    whole = catalog.stream_order_arrivals(spark, small_dir).collect()
    assert [x[:2] + x[3:] for x in second] == [x[:2] + x[3:] for x in sorted(map(tuple, whole))]
    first = second
    dated = catalog._order_records(spark, small_dir).where(F.col("order_date").isNotNull()).count()
    assert sum(r[1] for r in first) == dated


def test_pipeline_restart_gives_same_tables(spark, small_dir, scratch):
    inputs = load_inputs(spark, small_dir)
    store = LayerStore(spark, os.path.join(scratch, "layers"))
    p = Pipeline(inputs, store, "b1", "dq", None)
    counts = dict(map(tuple, p.run().collect()))
    master = sorted(map(tuple, store.read("gold_supplier_master").collect()))
    again = dict(map(tuple, Pipeline(inputs, store, "b1", "dq", None).run(start="resolve").collect()))
    assert counts == again
    assert sorted(map(tuple, store.read("gold_supplier_master").collect())) == master
    census = {r.table_name: (r.rows, r.columns) for r in p.census().collect()}
    assert census["silver_supplier_standardized"][1] == 55
    assert census["silver_supplier_deduplicated"][1] == 61
    assert census["gold_supplier_master"][1] == 22


def test_presence_reports_missing_feeds(spark, small_dir, scratch):
    inputs = load_inputs(spark, small_dir).only(["gov_registry"])
    store = LayerStore(spark, os.path.join(scratch, "bronze"))
    Pipeline(inputs, store, "b1").land_bronze()
    got = {r.source_system: (r.row_count, r.is_present) for r in
           bronze_presence(store, ["gov_registry", "erp_export"]).collect()}
    assert got["erp_export"] == (0, False) and got["gov_registry"][1] is True


def test_unknown_feed_format_is_rejected():
    with pytest.raises(ValueError):
        FeedSpec("x", "supplier_profile", "xml").format_name


def test_approximations_within_bounds(spark, small_dir):
    recs = catalog._records(spark, small_dir)
    exact = {r.value: r.supplier_count for r in analytics.supplier_counts(recs).where("dimension = 'state'").collect()}
    for r in analytics.approx_entities_by_state(recs).collect():
        assert abs(r.approx_supplier_count - exact[r.state_clean]) <= 0.05 * exact[r.state_clean]
    orders = catalog._order_records(spark, small_dir).where(
        F.col("category_standardized").isNotNull() & F.col("annual_spend_amount").isNotNull())
    values = collections.defaultdict(list)
    for r in orders.select("category_standardized", "annual_spend_amount").collect():
        values[r[0]].append(r[1])
    for r in analytics.approx_order_value_quantiles(orders).collect():
        v = sorted(values[r.category_standardized])
        n = len(v)
        assert r.lines == n
        for q, got in ((0.5, r.p50_value), (0.9, r.p90_value)):
            import math
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_classifier_holdout_auc(spark, small_dir):
    from procura.operators.classifier import train_and_score
    scores, auc = train_and_score(marts.ml_features(catalog._records(spark, small_dir)))
    assert auc >= 0.70
    assert scores.where("high_risk_probability < 0 or high_risk_probability > 1").count() == 0


def test_reports_are_sorted(spark, small_dir):
    spend = [r.total_annual_spend for r in catalog.report_spend_by_supplier(spark, small_dir).collect()]
    assert spend == sorted(spend, reverse=True)
    dup = catalog.report_duplicate_suppliers(spark, small_dir).collect()
    keys = [(-r.duplicate_record_count, r.supplier_name or "") for r in dup]
    assert keys == sorted(keys)
    names = [r.supplier_name for r in catalog.report_master_directory(spark, small_dir).collect()]
    assert names == sorted(names, key=lambda s: (s is not None, s or ""))
    members = [(r.dedupe_key, r.record_rank) for r in catalog.report_duplicate_members(spark, small_dir).collect()]
    assert members == sorted(members) and len(members) == 40


def test_marts_of_ranked_records_equal_those_of_unranked_ones(spark, odd_dir, scratch):
    # some records lack a currency, a state or values to add up; some come twice
    recs = catalog._records(spark, odd_dir)
    recs = recs.unionByName(recs.limit(20))
    recs.write.parquet(f"{scratch}/records")
    recs = spark.read.parquet(f"{scratch}/records")
    ranked, unranked = (marts.entity_rollup(r) for r in (resolve(recs), recs))
    assert ranked.columns == unranked.columns
    got, want = (sorted(map(repr, r.collect())) for r in (ranked, unranked))
    assert got == want and len(got) > 20


def test_marts_of_ranked_records_do_not_sort_the_records_of_a_task(spark, small_dir, scratch, capsys):
    resolve(catalog._records(spark, small_dir)).write.parquet(f"{scratch}/ranked")
    marts.entity_rollup(spark.read.parquet(f"{scratch}/ranked")).explain()
    scans = 0
    plan = capsys.readouterr().out.splitlines()
    for i, line in enumerate(plan):
        if "FileScan" in line:
            scans += 1
            before_shuffle = plan[max(k for k in range(i) if "Exchange" in plan[k]):i]
            assert not [x for x in before_shuffle if "Sort" in x or "ObjectHashAggregate" in x]
    assert scans > 0
