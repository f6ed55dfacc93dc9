"""Near-duplicate supplier names within a city and state, for review.

The score of names a and b is the token-set similarity: with I the sorted
shared words and X, Y the words of a and of b (I first, then each side's own
words sorted), the best edit similarity among (I, X), (I, Y) and (X, Y).

Pairs are found by an exact similarity join instead of comparing every pair
in a block. With t the threshold as a fraction and L the length of a name's
sorted distinct words joined by spaces (the length of X):

* sim(I, X) >= t means the words of a missing from b are short: their lengths
  plus separators sum to at most (1 - t) L. Ordering each name's words by
  global rarity, b must contain one of a's first words whose lengths exceed
  that budget (a word prefix). Candidates: a's prefix words joined to b's
  words in the same block; the same join in the other direction covers
  sim(I, Y).
* sim(X, Y) >= t bounds the edit distance by k = (1 - t) L / t. Each edit
  destroys at most two bigrams, and bigrams inside words do not depend on how
  words are ordered, so the names share at least |bigrams| - 2k of them.
  Ordering bigram occurrences by global rarity, the first 2k + 1 of each name
  must meet (prefix filtering). Names with so few bigrams that the bound is
  empty are compared only with equally degenerate names of compatible length.

Every candidate is then scored exactly. The filters use a threshold lowered
by half a rounding step, so rounding never loses a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.similarity import token_set_similarity
from ..plans.workspace import stored

BLOCK = ["city_clean", "state_clean"]


def _names(recs: DataFrame) -> DataFrame:
    named = recs.where(F.col("city_clean").isNotNull() & F.col("state_clean").isNotNull()
                       & F.col("supplier_name_normalized").isNotNull())
    names = named.select(*BLOCK, F.col("supplier_name_normalized").alias("name")).distinct()
    words = F.array_sort(F.array_distinct(F.filter(F.split("name", " "), lambda w: w != "")))
    return names.withColumn("_words", words).withColumn("_len", F.length(F.array_join("_words", " ")))


def _ordered_by_rarity(tokens: DataFrame, token: str) -> DataFrame:
    freq = tokens.groupBy(token).agg(F.count(F.lit(1)).alias("_freq"))
    return tokens.join(freq, token)


def _word_candidates(names: DataFrame, slack: float) -> DataFrame:
    words = names.select(*BLOCK, "name", "_len", F.explode("_words").alias("word"))
    ranked = _ordered_by_rarity(words, "word")
    w = Window.partitionBy(*BLOCK, "name").orderBy("_freq", "word").rowsBetween(Window.unboundedPreceding, 0)
    cost = F.length("word") + 1
    prefix = ranked.withColumn("_before", F.sum(cost).over(w) - cost) \
        .where(F.col("_before") <= F.col("_len") * slack).select(*BLOCK, "name", "word")
    other = words.select(*BLOCK, F.col("name").alias("other"), "word")
    return prefix.join(other, [*BLOCK, "word"]).where(F.col("name") != F.col("other")) \
        .select(*BLOCK, F.least("name", "other").alias("left_name"), F.greatest("name", "other").alias("right_name"))


def _bigram_candidates(names: DataFrame, t: float) -> DataFrame:
    k = F.floor(F.col("_len") * (1 - t) / t)
    grams = names.select(*BLOCK, "name", "_len", k.alias("_k"), F.explode("_words").alias("word")) \
        .where(F.length("word") >= 2) \
        .select(*BLOCK, "name", "_len", "_k", F.explode(F.transform(
            F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))).alias("gram"))
    occ = grams.withColumn("_n", F.row_number().over(
        Window.partitionBy(*BLOCK, "name", "gram").orderBy("gram"))) \
        .withColumn("occ", F.concat("gram", F.lit("#"), F.col("_n").cast("string")))
    ranked = _ordered_by_rarity(occ, "occ")
    w = Window.partitionBy(*BLOCK, "name").orderBy("_freq", "occ")
    prefix = ranked.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= 2 * F.col("_k") + 1) \
        .select(*BLOCK, "name", "_len", "occ")
    other = prefix.select(*BLOCK, F.col("name").alias("other"), F.col("_len").alias("_olen"), "occ")
    pairs = prefix.join(other, [*BLOCK, "occ"]).where(F.col("name") != F.col("other"))
    longest = F.greatest("_len", "_olen")
    pairs = pairs.where(F.abs(F.col("_len") - F.col("_olen")) <= longest * (1 - t))
    return pairs.select(*BLOCK, F.least("name", "other").alias("left_name"),
                        F.greatest("name", "other").alias("right_name"))


def _degenerate_candidates(names: DataFrame, t: float) -> DataFrame:
    """Names whose bigram bound is empty, paired with equally degenerate names
    of a compatible length (an equi-join on block and length)."""
    bigrams = F.aggregate(F.transform("_words", lambda w: F.greatest(F.length(w) - 1, F.lit(0))),
                          F.lit(0), lambda acc, x: acc + x)
    k = F.floor(F.col("_len") * (1 - t) / t)
    weak = names.where(bigrams <= 2 * k).select(*BLOCK, "name", "_len")
    lo = F.ceil(F.col("_len") * t).cast("int")
    hi = F.floor(F.col("_len") / t).cast("int")
    wanted = weak.select(*BLOCK, "name", F.explode(F.sequence(lo, F.greatest(lo, hi))).alias("_olen"))
    other = weak.select(*BLOCK, F.col("name").alias("other"), F.col("_len").alias("_olen"))
    return wanted.join(other, [*BLOCK, "_olen"]).where(F.col("name") != F.col("other")) \
        .select(*BLOCK, F.least("name", "other").alias("left_name"), F.greatest("name", "other").alias("right_name"))


def fuzzy_name_pairs(recs: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Pairs of different normalized names in one (city, state) block whose
    token-set similarity is at least ``threshold`` (0 < threshold <= 100)."""
    if not 0 < threshold <= 100:
        raise ValueError("threshold must be in (0, 100]")
    t = (threshold - 0.005) / 100.0
    names = stored(_names(recs), "names")  # read by every kind of candidates
    candidates = _word_candidates(names, 1 - t) \
        .unionByName(_bigram_candidates(names, t)) \
        .unionByName(_degenerate_candidates(names, t)).distinct()
    scored = candidates.withColumn("score", token_set_similarity(F.col("left_name"), F.col("right_name")))
    return scored.where(F.col("score") >= threshold).select(*BLOCK, "left_name", "right_name", "score")
