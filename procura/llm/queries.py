"""Corpus jobs over a folder of tables, one result each.

Every job takes (spark, data_dir) and reads whole tables from the folder. The
operators return texts, spans and sketches; the jobs reduce long texts to
SHA-256 digests so that results stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_bpe, embedding_dedup, html_text, language_id, mixing, packing, quality, simhash, substring_dedup, toxicity, version_sketch


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 13 words or more that an earlier document holds are cut."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"), window=13)
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near duplicates."""
    prints = simhash.fingerprints(_table(spark, data_dir, "documents"), shingle=4)
    return simhash.near_groups(prints, most_bits=4).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def edited_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each document's sketch is to that of an edited version, and to that of the next document.

    The last quarter of the edited text is replaced by the start of the next document.
    """
    docs = version_sketch.with_next(_table(spark, data_dir, "documents"))
    text, after = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    size = F.length(text)
    cut = F.floor(size / 4).cast("int")
    texts = docs.select("block", "position", F.col("id").alias("doc_id"), text.alias("text"), after.alias("next_text"), size.cast("long").alias("n_chars"),
                        F.concat(F.substring(text, F.lit(1), size - cut), F.substring(after, F.lit(1), cut)).alias("edited"))
    rows = texts.select("block", "position", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        F.array(*(version_sketch.digests(F.col(c)) for c in ("text", "edited", "next_text"))).alias("versions"))
    own, edited = (version_sketch.fingerprint(F.col("versions")[i]) for i in range(2))
    return version_sketch.likeness(rows, ["block", "position"]).select(
        "doc_id", "n_chars", "edited_sha256", own.alias("fingerprint"), edited.alias("edited_fingerprint"),
        F.col("likeness")[0].alias("near_edited"), F.col("likeness")[1].alias("near_next"))


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and digests of its ids and of the bytes they decode to."""
    coded = byte_bpe.encode(_table(spark, data_dir, "documents"), byte_bpe.vocabulary_path(), decoded=True)
    return coded.select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' token ids, packed into rows of 2048."""
    return packing.pack(byte_bpe.encode(_table(spark, data_dir, "documents"), byte_bpe.vocabulary_path()), length=2048)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by the weights 1, 2, 3 takes from each document."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"), weights=(1, 2, 3), most=3)
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the documents that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", language_id.held_out(F.col("doc_id")).alias("held_out"))
    model = language_id.learn_prototypes(docs.where(~F.col("held_out")))
    return language_id.identify(docs.drop("lang"), *model).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from labelled documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~language_id.held_out(F.col("doc_id")))
    return toxicity.score(docs, toxicity.learn(docs, labels)).select(
        F.col("id").alias("doc_id"), language_id.held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learned from labelled documents that are not held out; a fifth of all ids is."""
    docs, held_out = _table(spark, data_dir, "documents"), F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    machine = quality.learn(docs, _table(spark, data_dir, "labels").where(~held_out), metadata=("n_chars",))
    return quality.score(docs, machine, metadata=("n_chars",)).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's near duplicates of the same label: how many, and the smallest id of its group."""
    return embedding_dedup.near_duplicates(_table(spark, data_dir, "embeddings"), cosine=0.98).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract(_table(spark, data_dir, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
