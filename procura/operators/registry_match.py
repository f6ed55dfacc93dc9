"""Each vendor's entry in a public registry, by a learned match of names, contacts and places.

A vendor is compared with the entries that agree with it in two things at least, such as phone and city or street and the
beginning of the name. Logistic regression learns from pairs with valid tax ids how much each agreement tells; tax ids
say which pairs match and are no part of the comparison. Since such candidates are nearly all right, every vendor is also
compared with a few strangers for learning: one entry of its city, one of its state and one whose name begins alike.

Records that are equal in everything compared count as one profile, so copies don't multiply the pairs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.similarity import edit_similarity
from ..plans.workspace import stored
from .classifier import HOLDOUT_SUFFIXES, right_sized

AGREEMENTS = [("phone", "start"), ("phone", "city"), ("name", "city"), ("name", "state"), ("street", "city"), ("street", "start"), ("start", "city")]
STRANGERS = ("city", "state", "start")
SIMILAR, EQUAL = ("name", "site"), ("phone", "street", "city", "state")
FEATURES = [*SIMILAR, "no_name", "no_site", *EQUAL]


def _compared() -> dict[str, Column]:
    """What is compared of a keyed record, and the tax id that labels it; NULL where nothing valid is known."""
    c = F.col
    street = F.regexp_replace("address_clean", r"(?i)\s+(suite|ste|unit|apt)\b.*$", "")
    known = {"street": F.upper(street), "city": F.upper("city_clean"), "state": c("state_clean")}
    return {
        "name": c("supplier_name_normalized"), "start": F.substring("supplier_name_match_key", 1, 6),
        "phone": F.when(c("phone_is_valid"), c("phone_digits")),
        "site": F.when(c("email_is_valid"), F.substring_index("email_clean", "@", -1)),
        **{name: F.nullif(value, F.lit("")) for name, value in known.items()},
        "tax": F.when(c("tax_id_is_valid"), c("tax_id_clean")),
    }


def _members(recs: DataFrame) -> DataFrame:
    """Distinct records with what is compared, and the profile that they share with their equals."""
    held_out = F.substring("record_hash", -1, 1).isin(*HOLDOUT_SUFFIXES)
    fields = _compared()
    rows = recs.select("record_hash", held_out.alias("in_holdout"), *[v.alias(n) for n, v in fields.items()]).dropDuplicates(["record_hash"])
    return rows.withColumn("profile", F.sha2(F.to_json(F.struct("in_holdout", *fields)), 256))


def _profiles(members: DataFrame) -> DataFrame:
    """One row a profile, under its smallest record hash."""
    fields = [c for c in members.columns if c not in ("record_hash", "profile")]
    return members.groupBy("profile").agg(F.min("record_hash").alias("record_hash"), *[F.first(c).alias(c) for c in fields])


def _candidates(vendors: DataFrame, entries: DataFrame) -> DataFrame:
    """Pairs of profiles that agree in two things."""
    keys = F.explode(F.array_compact(F.array(*[
        F.concat(F.lit(f"{a}+{b}:"), a, F.lit("|"), b) for a, b in AGREEMENTS]))).alias("key")
    return vendors.select(F.col("profile").alias("vendor"), keys).join(entries.select(F.col("profile").alias("entry"), keys), "key") \
        .select("vendor", "entry").distinct()


def _strangers(vendors: DataFrame, entries: DataFrame) -> DataFrame:
    """Every labelled vendor profile with one labelled entry profile for each thing in which they agree, whichever that is."""
    pairs = None
    for field in STRANGERS:
        one = entries.where(F.col("tax").isNotNull() & F.col(field).isNotNull()).groupBy(field).agg(F.min("profile").alias("entry"))
        found = vendors.where("tax is not null and not in_holdout").join(one, field).select(F.col("profile").alias("vendor"), "entry")
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs.distinct()


def _comparison(pairs: DataFrame, vendors: DataFrame, entries: DataFrame) -> DataFrame:
    """Pairs with how alike they are: names and sites from 0 to 1, the rest 1 if equal, -1 if different, 0 if unknown."""
    left = vendors.select(F.col("profile").alias("vendor"), "in_holdout", *[F.col(c).alias(f"v_{c}") for c in (*SIMILAR, *EQUAL, "tax")])
    right = entries.select(F.col("profile").alias("entry"), F.col("record_hash").alias("registry_hash"),
                           *[F.col(c).alias(f"e_{c}") for c in (*SIMILAR, *EQUAL, "tax")])
    likeness = {c: edit_similarity(F.col(f"v_{c}"), F.col(f"e_{c}")) / 100 for c in SIMILAR}
    equal = {c: F.col(f"v_{c}") == F.col(f"e_{c}") for c in EQUAL}
    return pairs.join(left, "vendor").join(right, "entry").select(
        "vendor", "in_holdout", "registry_hash", F.col("e_tax").alias("registry_tax_id"), (F.col("v_tax") == F.col("e_tax")).cast("double").alias("label"),
        *[F.coalesce(x, F.lit(0.0)).alias(c) for c, x in likeness.items()],
        *[x.isNull().cast("double").alias(f"no_{c}") for c, x in likeness.items()],
        *[F.when(x, 1.0).when(~x, -1.0).otherwise(0.0).alias(c) for c, x in equal.items()])


def link_vendors(vendors: DataFrame, entries: DataFrame) -> DataFrame:
    """One row for each distinct vendor: vendor_hash; registry_hash, match_probability and registry_tax_id of its most
    probable entry (equals go to the smallest hash), NULL if none reaches 0.5; in_holdout, whether nothing was learned from
    it; vendor_tax_id if valid, and vendor_is_listed, whether any entry has that tax id.

    Both are keyed records (``resolve.records``). If no pair has two valid tax ids, nothing can be learned and no vendor is linked.
    """
    members = stored(_members(vendors), "vendors")
    known, listed = _profiles(members), stored(_profiles(_members(entries)), "entries")
    pairs = stored(_comparison(_candidates(known, listed), known, listed), "candidates")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learned = pairs.unionByName(_comparison(_strangers(known, listed), known, listed)).where("not in_holdout and label is not null")
    learned = right_sized(learned.select("label", *FEATURES))
    best = F.min(F.struct((-F.col("probability")).alias("score"), "registry_hash", "registry_tax_id"))
    if learned.isEmpty():
        scored = pairs.withColumn("probability", F.lit(0.0))
    else:
        model = LogisticRegression(maxIter=100, regParam=0.001).fit(assembler.transform(learned))
        scored = model.transform(assembler.transform(pairs)).withColumn("probability", vector_to_array("probability")[1])
    learned.unpersist()
    matches = scored.where("probability >= 0.5").groupBy(F.col("vendor").alias("profile")).agg(best.alias("best"))
    taxes = listed.where("tax is not null").select("tax", F.lit(True).alias("is_listed")).distinct()
    return members.join(matches, "profile", "left").join(taxes, "tax", "left").select(
        F.col("record_hash").alias("vendor_hash"), "best.registry_hash", (-F.col("best.score")).alias("match_probability"),
        "best.registry_tax_id", "in_holdout", F.col("tax").alias("vendor_tax_id"), F.coalesce("is_listed", F.lit(False)).alias("vendor_is_listed"))


def accuracy(links: DataFrame) -> DataFrame:
    """Of held-out vendors: how many have a tax id that is listed, the share of them that is linked to an entry with it
    (recall), and the share of links between valid tax ids that joins equal ones (precision)."""
    right = F.coalesce(F.col("vendor_tax_id") == F.col("registry_tax_id"), F.lit(False))
    both = F.col("vendor_tax_id").isNotNull() & F.col("registry_tax_id").isNotNull()
    return links.where("in_holdout").agg(
        F.count_if("vendor_is_listed").alias("listed_vendors"),
        F.avg(F.when(F.col("vendor_is_listed"), right.cast("int"))).alias("recall"),
        F.avg(F.when(both, right.cast("int"))).alias("precision"))
