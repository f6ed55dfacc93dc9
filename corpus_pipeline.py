"""Preparing a corpus of documents for training, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir), works
on all documents that the stage before kept, and returns a DataFrame; all but
the last return the columns they were given. ``run`` applies them to the
``documents`` table of a folder, storing each stage's result as Parquet in the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm import byte_bpe, language_id, mixing, simhash, substring_dedup
from procura.plans.workspace import scratch_path


#: Languages that the corpus is for.
LANGUAGES = ("de", "en", "es", "fr")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str, languages: tuple = LANGUAGES) -> DataFrame:
    """Keep the documents whose text is in one of ``languages``, as learned from the documents that have a language.

    A text without a letter is in none. How like a language a text is doesn't decide: a short one may be hardly like its own.
    Where no document has a language, nothing can be told and all stay.
    """
    known, prototypes = language_id.learn_prototypes(docs)
    if not known:
        return docs
    named = language_id.identify(docs, known, prototypes, lang_to="_language", score_to="_likeness")
    return named.where(F.col("_language").isin(*languages)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents whose fingerprints are linked, keep the one with the smallest id; of rows that repeat id and text, one."""
    groups = simhash.near_groups(simhash.fingerprints(docs, shingle=4), most_bits=4)
    keep = groups.select(F.col("component_id").alias("kept_id")).distinct()
    return docs.join(keep, docs["doc_id"].eqNullSafe(keep["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document holds; drop documents of which nothing is left."""
    own = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text")}  # the operator adds columns
    cut = substring_dedup.remove_repeated_passages(docs.withColumnsRenamed(own), window=13).where("n_words > n_removed")
    kept = cut.select("doc_id", "text", *[F.col(mine).alias(c) for c, mine in own.items()])
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their weights."""
    mix = mixing.mix_sources(docs, weights=(1, 2, 3), most=3).where("copies > 0") \
        .groupBy("id", F.col("source").alias("of"), "size").agg(F.first("copies").cast("int").alias("copies"))
    same = docs["doc_id"].eqNullSafe(mix["id"]) & docs["source"].eqNullSafe(mix["of"]) & (mixing.word_count(docs["text"]) == mix["size"])
    copies = F.explode(F.sequence(F.lit(1), mix["copies"])).alias("_copy")
    return docs.join(mix, same).select(*(docs[c] for c in docs.columns), copies).drop("_copy")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's packed token ids, and the text they decode to."""
    return byte_bpe.encode(docs, byte_bpe.vocabulary_path(), decoded=True).select(
        F.col("id").alias("doc_id"), "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a folder after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
