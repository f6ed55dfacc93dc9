"""The stages of the corpus pipeline on small documents."""

import random
import re

from pyspark.sql import functions as F

import corpus_pipeline

from .rows import DOCUMENTS, documents, words


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    docs = documents(spark)
    known = {(r.doc_id, r.text) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns, name
        docs = spark.createDataFrame(after.collect(), after.schema)
        assert docs.count() > 0, name
    assert {i for i, _ in known} >= {r.doc_id for r in docs.collect()}
    last = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
    assert sorted(r.text for r in last) == sorted(r.text for r in docs.collect())


def test_short_documents_keep_their_place(spark, scratch):
    long = [(i, " ".join(words(random.Random(i), 60)), "en") for i in range(20)]
    short = [(100 + i, word, None) for i, word in enumerate(words(random.Random(1), 40, "mnopqrstuvwxyz"))]
    docs = spark.createDataFrame([*long, *short, (200, "12 -- 3", "en")], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, scratch).collect()
    assert {r.doc_id for r in kept} == {i for i, *_ in long + short}


def test_only_wanted_languages_stay(spark, scratch):
    r = random.Random(3)
    rows = [(i, " ".join(words(r, 60, letters)), lang) for i, (letters, lang) in enumerate([("abcdefgh", "en"), ("mnopqrst", "xx")] * 20)]
    rows += [(100, rows[0][1], None), (101, rows[1][1], None), (102, "12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {x.doc_id for x in corpus_pipeline.known_language(spark, docs, scratch).collect()}
    assert kept == {i for i, _, lang in rows if lang == "en"} | {100}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, scratch).count() == len(rows)


def test_columns_that_stages_use_themselves_are_kept(spark, scratch):
    docs = documents(spark).withColumns({"copies": F.lit(7), "copy": F.lit("x"), "n_words": F.lit(3), "n_removed": F.lit(1), "removed": F.lit("r"), "of": F.lit(2)})
    for stage in (corpus_pipeline.without_repeated_passages, corpus_pipeline.mixed_sources):
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns
        assert {tuple(x) for x in after.select("copies", "copy", "n_words", "n_removed", "removed", "of").distinct().collect()} == {(7, "x", 3, 1, "r", 2)}


def test_near_copies_leave_one_document(spark, scratch):
    docs = documents(spark)
    kept = corpus_pipeline.one_of_each_group(spark, docs, scratch).collect()
    repeated = [r for r in kept if len(re.findall("edit", r.text or "")) > 0]
    assert len(repeated) < 12 and len(kept) < docs.count()
    again = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(kept, docs.schema), scratch)
    assert again.count() == len(kept)


def test_run_over_a_folder(spark, scratch):
    documents(spark).write.parquet(f"{scratch}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.count() > 0 and out.where(F.length("ids") != F.col("n_tokens") * 4).count() == 0
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
