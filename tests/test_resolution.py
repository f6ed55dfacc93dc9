"""Entity keys, survivorship and the skew-safe ranking.

Rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from procura.operators import ranking
from procura.operators.ranking import rank_within_groups
from procura.operators.resolve import records, resolve, stored_to_resolve, survivorship_key, survivorship_part
from procura.operators.standardize import standardize
from procura.schema import CANONICAL_COLUMNS, SILVER_DEDUPLICATED_COLUMNS, SILVER_STANDARDIZED_COLUMNS

T0 = dt.datetime(2024, 1, 1)


def canonical_rows(spark, rows):
    """Canonical records from partial dicts (missing fields are NULL)."""
    cols = ["source_system", "source_priority", "ingestion_timestamp", "raw_file_name", "batch_id", *CANONICAL_COLUMNS]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    schema = ", ".join(f"{c} {'int' if c == 'source_priority' else 'timestamp' if c == 'ingestion_timestamp' else 'string'}"
                       for c in cols)
    return spark.createDataFrame(full, schema)


def base(i, **kw):
    row = dict(source_system="feed_a", source_priority=1, ingestion_timestamp=T0 + dt.timedelta(minutes=i),
               raw_file_name=f"f{i}.csv", batch_id="b1")
    row.update(kw)
    return row


def test_table_shapes(spark):
    silver = standardize(canonical_rows(spark, [base(0, supplier_name="Acme")]))
    assert silver.columns == SILVER_STANDARDIZED_COLUMNS and len(silver.columns) == 55
    assert resolve(silver).columns == [*SILVER_DEDUPLICATED_COLUMNS, "record_hash"] and len(SILVER_DEDUPLICATED_COLUMNS) == 61


def test_matching_is_not_transitive(spark):
    rows = [base(0, supplier_name="Acme", email="ops@acme.example", phone="2125550199"),
            base(1, supplier_name="Acme", email="ops@acme.example")]
    recs = records(standardize(canonical_rows(spark, rows)))
    assert recs.select("master_supplier_id").distinct().count() == 2


def test_later_ingestion_wins_ties_and_survivor_name(spark):
    rows = [base(0, supplier_name="Red Wood", city="Oak", state="NY"),
            base(5, supplier_name="Redwood", city="Oak", state="NY")]
    out = resolve(standardize(canonical_rows(spark, rows)), keep_details=True).orderBy("record_rank").collect()
    # both rows lack contacts and share the match key REDWOOD with city and state
    assert len({r.master_supplier_id for r in out}) == 1
    assert out[0].supplier_name_normalized == "REDWOOD" and out[0].is_master_record
    assert [r.duplicate_score for r in out] == [100.0, 87.5]


def test_survivor_name_skips_missing_names(spark):
    rows = [base(0, supplier_name=None, phone="3035550102", email="a@b.example", city="X", state="CO",
                 country="US", category="MRO", naics_code="11"),
            base(1, supplier_name="Beta Co", phone="3035550102")]
    out = resolve(standardize(canonical_rows(spark, rows)), keep_details=True).orderBy("record_rank").collect()
    assert out[0].supplier_name_normalized is None
    assert {r.master_supplier_name_normalized for r in out} == {"BETA"}
    assert [r.duplicate_score for r in out] == [100.0, 100.0]


def test_rank_splits_a_hot_group_across_partitions(spark):
    # one group holds a third of the rows; ranks must match a plain window
    n = 3000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 97).cast("string")))
        .alias("g"),
        (F.col("id") * 7919 % 1000).alias("score"), F.col("id").cast("string").alias("tie"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.concat(F.lit("v"), F.col("id").cast("string")))
        .alias("v"))
    order = F.struct((-F.col("score")).alias("score"), "tie")
    got = rank_within_groups(df, ["g"], F.floor(-F.col("score") / 100), order, rank_col="r", size_col="n", value_col="v",
                             value_name="first_v")
    w = Window.partitionBy("g").orderBy(order)
    want = df.select("*", F.row_number().over(w).alias("r"), F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"),
                     F.first("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding,
                                                                         Window.unboundedFollowing)).alias("first_v"))
    cols = ["g", "score", "tie", "v", "r", "n", "first_v"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_groups_in_one_task_or_in_parts_are_ranked_alike(spark):
    df = spark.range(900).select((F.col("id") % 7 % 4).alias("g"), (F.col("id") * 31 % 50).alias("score"), F.col("id").alias("tie"),
                                 F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("v"))
    ranked = [sorted(map(repr, rank_within_groups(df, ["g"], F.floor(F.col("score") / 10), F.struct("score", "tie"), order_by=order_by, most=most,
                                                  value_col="v", value_name="first_v").collect()))
              for most, order_by in ((0, None), (200, [F.col("score"), F.col("tie")]), (900, None))]
    assert ranked[0] == ranked[1] == ranked[2] and len(ranked[0]) == 900


def test_ranking_small_groups_shuffles_rows_once(spark, scratch, capsys):
    # parts of small groups would be about as many as their rows, so only groups of many rows are cut into parts
    spark.range(5000).select((F.col("id") % 1000).alias("g"), F.col("id").alias("score")).write.parquet(f"{scratch}/rows")
    ranked = rank_within_groups(spark.read.parquet(f"{scratch}/rows"), ["g"], F.col("score"), F.col("score"))
    ranked.collect()
    ranked.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0]
    assert "SortMergeJoin" not in final and final.count("Window ") == 1


def test_tasks_rank_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(ranking, "MOST_TO_SORT", 200)
    spark.range(5000).select((F.col("id") % 1000).alias("g"), F.col("id").alias("score")).write.parquet(f"{scratch}/rows")
    ranked = rank_within_groups(spark.read.parquet(f"{scratch}/rows"), ["g"], F.col("score"), F.col("score"))
    sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) < 400


def test_entity_of_many_records_has_few_parts(spark):
    # made-up records that arrive every ten minutes for ten days
    recs = spark.range(1440).select(F.lit(0.5).alias("completeness_score"), F.lit(1).alias("source_priority"), F.lit("h").alias("record_hash"),
                                    F.timestamp_seconds(F.col("id") * 600).alias("ingestion_timestamp"), F.lit("f").alias("raw_file_name"), F.lit("b").alias("batch_id"))
    assert recs.select(survivorship_part()).distinct().count() <= 11


def test_rank_result_does_not_depend_on_partitioning(spark, small_dir):
    from procura.plans.inputs import load_inputs
    silver = load_inputs(spark, small_dir).silver("b")
    cols = ["master_supplier_id", "record_rank", "duplicate_record_count", "duplicate_score", "is_master_record"]
    a = sorted(map(tuple, resolve(silver.repartition(3)).select(cols).collect()))
    b = sorted(map(tuple, resolve(silver.repartition(11)).select(cols).collect()))
    assert a == b


def test_ranks_match_window_on_feeds(spark, odd_dir):
    from procura.plans.inputs import load_inputs
    ded = resolve(load_inputs(spark, odd_dir).silver("b"), keep_details=True)
    w = Window.partitionBy("master_supplier_id").orderBy(survivorship_key())
    bad = ded.withColumn("rn", F.row_number().over(w)).where(F.col("rn") != F.col("record_rank")).count()
    assert bad == 0
    assert ded.where("is_master_record").count() == ded.select("master_supplier_id").distinct().count()


def test_short_hashes_give_the_same_ranks(spark, odd_dir):
    from procura.plans.inputs import load_inputs
    recs = records(load_inputs(spark, odd_dir).silver("b"))
    length = F.when(F.col("dedupe_key") == F.col("record_hash"), 64).otherwise(24)
    stored = stored_to_resolve(recs)
    assert stored.where(F.length("record_hash") != length).count() == 0
    columns = ["master_supplier_id", "record_rank", "duplicate_score", F.substring("record_hash", 1, 24)]
    short, whole = [sorted(map(repr, resolve(r).select(columns).collect())) for r in (stored, stored_to_resolve(recs, "record_hash"))]
    assert short == whole and len(whole) == recs.count()
