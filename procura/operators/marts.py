"""Gold marts: golden supplier record, spend, category cells, ML features.

Every mart is an aggregate over keyed records (``resolve.records``). Entity
aggregates combine partially on the map side before the shuffle, so an entity
holding a large share of all records costs one small partial row per task,
not one huge task. Means and sums of money are computed through decimals, so
results do not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .resolve import survivorship_key

ID = "master_supplier_id"

# Golden-record fields copied from the surviving record: (output, record column).
SURVIVOR_FIELDS = [
    ("supplier_name", "supplier_name_clean"),
    ("supplier_name_normalized", "supplier_name_normalized"),
    ("email_clean", "email_clean"),
    ("phone_digits", "phone_digits"),
    ("address_clean", "address_clean"),
    ("city_clean", "city_clean"),
    ("state_clean", "state_clean"),
    ("country_clean", "country_clean"),
    ("category_standardized", "category_standardized"),
    ("naics_code_clean", "naics_code_clean"),
    ("tax_id_clean", "tax_id_clean"),
    ("small_business_flag", "small_business_flag"),
    ("risk_signal", "risk_signal"),
    ("source_system", "source_system"),
    ("batch_id", "batch_id"),
]

SUMMARY_COLUMNS = ["source_record_count", "source_system_count", "duplicate_record_count",
                   "avg_completeness_score", "activity_count", "last_activity_date"]

MASTER_COLUMNS = [ID] + [o for o, _ in SURVIVOR_FIELDS] + SUMMARY_COLUMNS

FLAGS = ["has_valid_email", "has_valid_phone", "has_high_risk_signal"]

ROLLUP_COLUMNS = [*MASTER_COLUMNS, "total_annual_spend", "currency_count", "primary_currency", *FLAGS]


def exact_parts(c: Column) -> tuple[Column, Column]:
    """A double as the decimal(28,10) that sums without error, and what this decimal can't hold
    (from 1e18 on, NaN, infinite), which is added as doubles. One of the two is NULL."""
    exact = c.cast("double").try_cast("decimal(28,10)")
    return exact, F.when(exact.isNull(), c.cast("double"))


def exact_total(exact: Column, beyond: Column, null_as_zero: bool = True) -> Column:
    """The double that sums of ``exact_parts`` stand for."""
    s = exact.cast("double")
    total = F.when(beyond.isNull(), s).otherwise(beyond + F.coalesce(s, F.lit(0.0)))
    return F.coalesce(total, F.lit(0.0)) if null_as_zero else total


def exact_sum(c: Column, null_as_zero: bool = True) -> Column:
    """Sum of a double column that doesn't depend on the order of rows."""
    return exact_total(*(F.sum(part) for part in exact_parts(c)), null_as_zero)


def completeness_mean(c: Column = None) -> Column:
    """Mean of 4-place completeness scores, summed exactly."""
    c = F.col("completeness_score") if c is None else c
    return F.sum(c.cast("decimal(20,4)")).cast("double") / F.count(c)


def source_count() -> Column:
    """Distinct feeds among an entity's records. The set is bounded by the
    number of configured feeds, so collecting it is safe, and it avoids a
    second distinct aggregation (which would duplicate every row)."""
    return F.size(F.collect_set("source_system")).cast("long")


def _summary_aggs(records: Column = None, completeness: Column = None) -> list[Column]:
    """Aggregates of records; of rows that combine several, given how their numbers and mean completeness follow."""
    records = F.count(F.lit(1)) if records is None else records
    completeness = completeness_mean() if completeness is None else completeness
    return [
        records.alias("source_record_count"),
        source_count().alias("source_system_count"),
        records.alias("duplicate_record_count"),
        completeness.alias("avg_completeness_score"),
        F.max("activity_count").cast("int").alias("activity_count"),
        F.max("last_activity_date").alias("last_activity_date"),
    ]


def _currency_aggs() -> list[Column]:
    return [F.count_distinct("currency").alias("currency_count"), F.max("currency").alias("primary_currency")]


def _flag_aggs() -> list[Column]:
    return [
        F.max(F.col("email_is_valid").cast("int")).alias("has_valid_email"),
        F.max(F.col("phone_is_valid").cast("int")).alias("has_valid_phone"),
        F.max(F.when(F.col("risk_signal") == "high", 1).otherwise(0)).cast("int").alias("has_high_risk_signal"),
    ]


def _survivor_agg(recs: DataFrame) -> Column:
    """The entity's first record: by its rank if records are ranked already."""
    order = F.col("record_rank") if "record_rank" in recs.columns else survivorship_key()
    fields = F.struct(*[F.col(src).alias(out) for out, src in SURVIVOR_FIELDS])
    return F.min(F.struct(order.alias("k"), fields.alias("v"))).alias("_survivor")


def entity_summary(recs: DataFrame) -> DataFrame:
    """Per entity: records, distinct sources, group size, mean completeness,
    largest activity count and latest activity date."""
    return recs.groupBy(ID).agg(*_summary_aggs())


def survivor_records(recs: DataFrame) -> DataFrame:
    """Per entity, the rank-1 record's cleaned fields, gaps not filled."""
    return recs.groupBy(ID).agg(_survivor_agg(recs)).select(
        ID, *[F.col(f"_survivor.v.{o}").alias(o) for o, _ in SURVIVOR_FIELDS])


def supplier_master(recs: DataFrame) -> DataFrame:
    """The 22-column golden supplier record, one row per entity."""
    agg = recs.groupBy(ID).agg(_survivor_agg(recs), *_summary_aggs())
    return agg.select(ID, *[F.col(f"_survivor.v.{o}").alias(o) for o, _ in SURVIVOR_FIELDS], *SUMMARY_COLUMNS)


def spend_summary(recs: DataFrame) -> DataFrame:
    """Per entity: total spend (NULL as 0, no currency conversion), number of
    distinct stated currencies and the greatest one by code point."""
    return recs.groupBy(ID).agg(
        exact_sum(F.col("annual_spend_amount")).alias("total_annual_spend"),
        F.count_distinct("currency").alias("currency_count"),
        F.max("currency").alias("primary_currency"),
    )


def category_analytics(recs: DataFrame) -> DataFrame:
    """Per (category, state) of each record, NULL kept as a value: distinct
    entities, spend, mean completeness and the largest entity size.

    Records are combined per (cell, entity) in one pass; an entity's size is
    the sum of its partial counts, taken by a window over that small table
    (an entity has at most one row per cell), so records are read once.
    """
    cell = recs.groupBy("category_standardized", "state_clean", ID).agg(
        exact_sum(F.col("annual_spend_amount"), null_as_zero=False).alias("_spend"),
        F.sum(F.col("completeness_score").cast("decimal(20,4)")).alias("_completeness"),
        F.count(F.lit(1)).alias("_records"),
    )
    joined = cell.withColumn("_entity_records", F.sum("_records").over(Window.partitionBy(ID)))
    return joined.groupBy("category_standardized", "state_clean").agg(
        F.count(F.lit(1)).alias("supplier_count"),
        exact_sum(F.col("_spend")).alias("total_annual_spend"),
        (F.sum("_completeness").cast("double") / F.sum("_records")).alias("avg_completeness_score"),
        F.max("_entity_records").cast("long").alias("max_duplicate_record_count"),
    )


def ml_features(recs: DataFrame) -> DataFrame:
    """Per-entity numeric features for analytics and models."""
    return recs.groupBy(ID).agg(
        F.max(F.col("email_is_valid").cast("int")).alias("has_valid_email"),
        F.max(F.col("phone_is_valid").cast("int")).alias("has_valid_phone"),
        completeness_mean().alias("avg_completeness_score"),
        F.count(F.lit(1)).alias("duplicate_record_count"),
        source_count().alias("source_system_count"),
        exact_sum(F.col("annual_spend_amount")).alias("total_annual_spend"),
        F.coalesce(F.max("activity_count"), F.lit(0)).cast("int").alias("activity_count"),
        F.max(F.when(F.col("risk_signal") == "high", 1).otherwise(0)).cast("int").alias("has_high_risk_signal"),
    )


def feature_history(recs: DataFrame, month: Column) -> DataFrame:
    """The ML features of every entity at the end of each month in which records of it arrived.

    ``month`` is a record's month of arrival. Records are combined for each entity and month; features are then running
    totals over an entity's months, so a month never knows what arrives later.
    """
    exact, beyond = exact_parts(F.col("annual_spend_amount"))
    months = recs.groupBy(ID, month.alias("feature_month")).agg(
        F.count(F.lit(1)).alias("new_records"),
        F.max(F.col("email_is_valid").cast("int")).alias("email"),
        F.max(F.col("phone_is_valid").cast("int")).alias("phone"),
        F.sum(F.col("completeness_score").cast("decimal(20,4)")).alias("completeness"),
        F.count("completeness_score").alias("scored"),
        F.collect_set("source_system").alias("sources"),  # as many as there are feeds at most
        F.sum(exact).alias("exact"), F.sum(beyond).alias("beyond"),
        F.max("activity_count").alias("activity"),
        F.max(F.when(F.col("risk_signal") == "high", 1).otherwise(0)).alias("high_risk"),
    )
    so_far = Window.partitionBy(ID).orderBy("feature_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        ID, "feature_month", "new_records",
        F.max("email").over(so_far).alias("has_valid_email"),
        F.max("phone").over(so_far).alias("has_valid_phone"),
        (F.sum("completeness").over(so_far).cast("double") / F.sum("scored").over(so_far)).alias("avg_completeness_score"),
        F.sum("new_records").over(so_far).alias("duplicate_record_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("sources").over(so_far)))).cast("long").alias("source_system_count"),
        exact_total(F.sum("exact").over(so_far), F.sum("beyond").over(so_far)).alias("total_annual_spend"),
        F.coalesce(F.max("activity").over(so_far), F.lit(0)).cast("int").alias("activity_count"),
        F.max("high_risk").over(so_far).cast("int").alias("has_high_risk_signal"),
    )


def metrics_view(master: DataFrame, spend: DataFrame, features: DataFrame,
                 view_name: str | None = None) -> DataFrame:
    """The master joined one-to-one with spend (missing as 0) and features
    (missing as NULL); registered as a temp view when ``view_name`` is given."""
    f = features.select(ID, "has_valid_email", "has_valid_phone", "has_high_risk_signal")
    s = spend.select(ID, "total_annual_spend")
    out = master.join(s, ID, "left").join(f, ID, "left").select(
        ID, "supplier_name", "category_standardized", "state_clean", "source_record_count",
        "source_system_count", "duplicate_record_count", "avg_completeness_score",
        F.coalesce(F.col("total_annual_spend"), F.lit(0.0)).alias("total_annual_spend"),
        "has_valid_email", "has_valid_phone", "has_high_risk_signal",
    )
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def entity_rollup(recs: DataFrame) -> DataFrame:
    """Master, spend and feature columns of every entity.

    Reports that combine the golden record with spend or features read the
    records once instead of once per mart plus a join. Ranked records are stored,
    so their survivors are read apart and only numbers are aggregated over all of them.
    """
    if "record_rank" in recs.columns:
        return _ranked_rollup(recs).select(*ROLLUP_COLUMNS)
    agg = recs.groupBy(ID).agg(
        _survivor_agg(recs), *_summary_aggs(),
        exact_sum(F.col("annual_spend_amount")).alias("total_annual_spend"),
        *_currency_aggs(), *_flag_aggs(),
    )
    return agg.select("*", "_survivor.v.*").select(*ROLLUP_COLUMNS)


def _ranked_rollup(recs: DataFrame) -> DataFrame:
    """``entity_rollup`` of ranked records.

    Aggregates that hold text make Spark sort every record of a task. Those of the first step are
    numbers and dates, which it updates in place, so a task holds its entities and not its records.
    """
    exact, beyond = exact_parts(F.col("annual_spend_amount"))
    combined = recs.groupBy(ID, "source_system", "currency").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("completeness_score").cast("decimal(20,4)")).alias("completeness"),
        F.count("completeness_score").alias("scored"),
        F.max("activity_count").alias("activity_count"),
        F.max("last_activity_date").alias("last_activity_date"),
        F.sum(exact).alias("exact"), F.sum(beyond).alias("beyond"), *_flag_aggs(),
    )
    totals = combined.groupBy(ID).agg(
        *_summary_aggs(F.sum("records"), F.sum("completeness").cast("double") / F.sum("scored")),
        exact_total(F.sum("exact"), F.sum("beyond")).alias("total_annual_spend"),
        *_currency_aggs(), *[F.max(flag).alias(flag) for flag in FLAGS],
    )
    # an entity has one survivor, so there is nothing to combine before the shuffle
    survivors = survivor_records(recs.where("record_rank = 1").repartition(ID))
    return survivors.join(totals, ID)


def master_of(rollup: DataFrame) -> DataFrame:
    return rollup.select(*MASTER_COLUMNS)


def spend_of(rollup: DataFrame) -> DataFrame:
    return rollup.select(ID, "total_annual_spend", "currency_count", "primary_currency")


def features_of(rollup: DataFrame, *labels: str) -> DataFrame:
    """The ML features of every entity, after its id and these further columns."""
    return rollup.select(
        ID, *labels, "has_valid_email", "has_valid_phone", "avg_completeness_score", "duplicate_record_count",
        "source_system_count", "total_annual_spend",
        F.coalesce(F.col("activity_count"), F.lit(0)).cast("int").alias("activity_count"), "has_high_risk_signal")
