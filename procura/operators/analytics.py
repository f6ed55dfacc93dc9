"""Supplier and spend analytics beyond the marts.

Every function takes keyed records (``resolve.records``) and is an aggregate,
a window over an already aggregated table, or a join of entity-grain tables.
Hot entities, categories or states are combined partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import category_lookup_value
from ..functions.keys import key_kind
from ..functions.text import is_filled, title_case
from ..functions.timeutil import utc_date, utc_month
from .marts import completeness_mean, exact_sum, source_count
from .ranking import rank_all
from .resolve import is_contact_key, survivorship_key
from .standardize import alias_table

ID = "master_supplier_id"


def supplier_counts(recs: DataFrame) -> DataFrame:
    """Distinct entities per state and, separately, per category (NULL a value)."""
    sets = recs.groupingSets([["state_clean"], ["category_standardized"]], "state_clean", "category_standardized")
    agg = sets.agg(F.count_distinct(ID).alias("supplier_count"),
                   F.grouping("state_clean").alias("_gs"))
    return agg.select(
        F.when(F.col("_gs") == 0, F.lit("state")).otherwise(F.lit("category")).alias("dimension"),
        F.when(F.col("_gs") == 0, F.col("state_clean")).otherwise(F.col("category_standardized")).alias("value"),
        F.col("supplier_count").cast("long").alias("supplier_count"),
    )


def spend_by_category(recs: DataFrame) -> DataFrame:
    return recs.groupBy("category_standardized").agg(
        exact_sum(F.col("annual_spend_amount")).alias("total_annual_spend"),
        F.count_distinct(ID).alias("supplier_count"),
    )


def supplier_risk_signals(order_recs: DataFrame) -> DataFrame:
    """Order-based risk measures per entity with at least one order record."""
    delivered = F.coalesce(F.col("order_status_clean") == "Delivered", F.lit(False))
    return order_recs.groupBy(ID).agg(
        F.count(F.lit(1)).alias("order_count"),
        exact_sum(F.col("defective_units_count")).alias("defective_units"),
        F.count_if(F.col("compliance_status_clean") == "No").alias("non_compliant_orders"),
        F.count_if(~delivered).alias("undelivered_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_if(F.col("risk_signal") == "high").alias("high_risk_orders"),
    )


def cross_source_overlap(recs: DataFrame) -> DataFrame:
    """Entities and records per exact combination of source feeds.

    The per-entity source set is bounded by the number of configured feeds.
    """
    per_entity = recs.groupBy(ID).agg(
        F.array_sort(F.collect_set("source_system")).alias("_sources"),
        F.count(F.lit(1)).alias("_records"),
    )
    return per_entity.groupBy(F.array_join("_sources", "+").alias("source_set")).agg(
        F.max(F.size("_sources")).cast("int").alias("source_count"),
        F.count(F.lit(1)).alias("entity_count"),
        F.sum("_records").cast("long").alias("record_count"),
    )


def top_suppliers_per_category(recs: DataFrame, k: int = 5) -> DataFrame:
    """Top k entities by spend within each category, ties by entity id.

    One pass over the records: spend and a partial survivor per (category,
    entity); the survivor of an entity is the least of its partial
    survivors (the survivorship order is a minimum), taken by a window over
    that small table. The per-category
    limit is applied partially before the shuffle (window group limit), so a
    category with very many entities ships only k candidates per task.
    """
    survivor = F.min(F.struct(survivorship_key().alias("k"), F.col("supplier_name_clean").alias("name")))
    cells = recs.groupBy("category_standardized", ID).agg(
        exact_sum(F.col("annual_spend_amount"), null_as_zero=False).alias("_spend"),
        survivor.alias("_survivor"))
    named = cells.withColumn("supplier_name", F.min("_survivor").over(Window.partitionBy(ID))["name"])
    spend = named.where(F.col("category_standardized").isNotNull()) \
        .withColumn("category_spend", F.coalesce(F.col("_spend"), F.lit(0.0)))
    w = Window.partitionBy("category_standardized").orderBy(F.col("category_spend").desc(), F.col(ID).asc())
    top = spend.withColumn("spend_rank", F.row_number().over(w)).where(F.col("spend_rank") <= k)
    return top.select(
        "category_standardized", F.col("spend_rank").cast("int").alias("spend_rank"), ID, "supplier_name",
        "category_spend")


def category_alias_gaps(recs: DataFrame, aliases: DataFrame | dict | None) -> DataFrame:
    """Raw category lookup values that no alias covers, with their frequency."""
    lookup = category_lookup_value(F.col("category"))
    base = recs.select(lookup.alias("lookup_value"), "category", "source_system") \
        .where(F.col("lookup_value").isNotNull())
    known = alias_table(recs.sparkSession, aliases).select(F.col("alias").alias("lookup_value"))
    base = base.join(known, "lookup_value", "left_anti")
    return base.groupBy("lookup_value").agg(
        F.first(title_case(F.col("lookup_value"))).alias("standardized_as"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("source_system").alias("source_count"),
        F.count_distinct("category").alias("spellings"),
    )


def suspicious_shared_contacts(recs: DataFrame, min_names: int = 3) -> DataFrame:
    """Contact-keyed entities whose records carry many different names.

    The key kind is tested after grouping (an entity has one key), so the
    optimizer is not asked to reason about a filter on the derived key.
    """
    agg = recs.groupBy(ID).agg(
        F.min("dedupe_key").alias("dedupe_key"),
        F.count_distinct("supplier_name_match_key").alias("distinct_names"),
        F.count(F.lit(1)).alias("record_count"),
        source_count().alias("source_count"),
    )
    return agg.where(is_contact_key(F.col("dedupe_key")) & (F.col("distinct_names") >= min_names)) \
        .select("dedupe_key", ID, "distinct_names", "record_count", "source_count")


def spend_by_currency(recs: DataFrame) -> DataFrame:
    return recs.groupBy(ID, "currency").agg(
        F.count(F.lit(1)).alias("records"),
        exact_sum(F.col("annual_spend_amount")).alias("spend"),
    )


def dedupe_key_kind_mix(recs: DataFrame) -> DataFrame:
    """Records, entities and multi-record entities per key kind and feed."""
    per = recs.groupBy(key_kind(F.col("dedupe_key")).alias("key_kind"), "source_system", ID) \
        .agg(F.count(F.lit(1)).alias("_records"))
    joined = per.withColumn("_entity_records", F.sum("_records").over(Window.partitionBy(ID)))
    return joined.groupBy("key_kind", "source_system").agg(
        F.sum("_records").cast("long").alias("records"),
        F.count(F.lit(1)).alias("entities"),
        F.count_if(F.col("_entity_records") > 1).alias("multi_record_entities"),
    )


def entity_source_lineage(recs: DataFrame) -> DataFrame:
    """Per entity and feed: records, files, first and last arrival, and
    whether the entity's survivor came from that feed.

    One pass: each (entity, feed) group also keeps its best record by
    survivorship order; the entity's survivor is the least of those, found
    by a window over the (entity, feed) table.
    """
    per = recs.groupBy(ID, "source_system").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("raw_file_name").alias("files"),
        F.min("ingestion_timestamp").alias("first_landed_at"),
        F.max("ingestion_timestamp").alias("last_landed_at"),
        F.min(survivorship_key()).alias("_best"),
    )
    entity_best = F.min("_best").over(Window.partitionBy(ID))
    return per.select(ID, "source_system", "record_count", "files", "first_landed_at", "last_landed_at",
                      (F.col("_best") == entity_best).alias("is_survivor_source"))


def late_order_arrivals(order_recs: DataFrame) -> DataFrame:
    """Per UTC arrival month: lines, dated lines, lines over 30 days late, and
    the largest and lower-median lateness in days."""
    lateness = F.datediff(utc_date(F.col("ingestion_timestamp")), F.col("order_date"))
    base = order_recs.select(utc_month(F.col("ingestion_timestamp")).alias("arrival_month"),
                             F.col("order_date"), lateness.alias("lateness"))
    return base.groupBy("arrival_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("order_date").alias("dated_lines"),
        F.count_if(F.col("lateness") > 30).alias("late_lines"),
        F.max("lateness").cast("int").alias("max_lateness_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lateness)").cast("int").alias("median_lateness_days"),
    )


def monthly_supplier_spend(order_recs: DataFrame) -> DataFrame:
    """Spend per entity and order month with the previous calendar month's spend.

    Months are numbered (year * 12 + month); the previous row of an entity
    counts only if its number is one less. The window runs over the monthly
    table, which holds at most one row per entity and calendar month.
    """
    month_no = F.year("order_date") * 12 + F.month("order_date") - 1
    monthly = order_recs.where(F.col("order_date").isNotNull()).groupBy(ID, month_no.alias("_month")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        exact_sum(F.col("annual_spend_amount")).alias("_spend"),
    )
    w = Window.partitionBy(ID).orderBy("_month")
    prev = F.when(F.lag("_month").over(w) == F.col("_month") - 1, F.lag("_spend").over(w)).otherwise(F.lit(0.0))
    order_month = F.format_string("%04d-%02d", F.floor(F.col("_month") / 12).cast("int"),
                                  (F.col("_month") % 12 + 1).cast("int"))
    return monthly.select(ID, order_month.alias("order_month"), "order_lines", "_spend", prev.alias("_prev")).select(
        ID, "order_month", "order_lines",
        F.col("_spend").alias("spend"),
        F.col("_prev").alias("prev_month_spend"),
        (F.col("_spend") - F.col("_prev")).alias("spend_change"),
    )


def approx_entities_by_state(recs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct entities per state."""
    return recs.groupBy("state_clean").agg(
        F.approx_count_distinct(ID, rsd=relative_error).cast("double").alias("approx_supplier_count"))


def approx_order_value_quantiles(order_recs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order-line value per category."""
    base = order_recs.where(F.col("category_standardized").isNotNull() & F.col("annual_spend_amount").isNotNull())
    agg = base.groupBy("category_standardized").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("annual_spend_amount", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("category_standardized", "lines", F.col("_q")[0].alias("p50_value"),
                      F.col("_q")[1].alias("p90_value"))


def completeness_matrix(recs: DataFrame) -> DataFrame:
    """Mean completeness and records of every state and category, NULL included: the cells of a heat map."""
    return recs.groupBy("state_clean", "category_standardized").agg(
        completeness_mean().alias("avg_completeness_score"), F.count(F.lit(1)).alias("record_count"))


def spend_concentration(spend: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Suppliers with any spend by rank, the share of all spend that goes to them and all before them, and their ABC class.

    A supplier is in class A as long as those before it have less than ``a_share``, then in B up to ``b_share``.
    An amount from 1e18 on counts as 1e18 in shares.
    """
    amount = F.least(F.col("total_annual_spend"), F.lit(1e18)).cast("decimal(38,10)")
    ranked = rank_all(spend.where("total_annual_spend > 0").select(ID, "total_annual_spend", amount.alias("amount")),
                      [F.col("total_annual_spend").desc(), F.col(ID)], "amount", rank_col="spend_rank")
    whole = F.col("amount_in_all").cast("double")
    before = (F.col("amount_to_here") - F.col("amount")).cast("double") / whole
    return ranked.select(
        ID, "total_annual_spend", "spend_rank", (F.col("amount_to_here").cast("double") / whole).alias("cumulative_share"),
        F.when((F.col("spend_rank") == 1) | (before < a_share), "A").when(before < b_share, "B").otherwise("C").alias("abc_class"))


CONFLICT_FIELDS = ["email_clean", "phone_digits", "state_clean", "category_standardized", "tax_id_clean"]


def survivor_field_conflicts(recs: DataFrame, fields: list[str] = CONFLICT_FIELDS) -> DataFrame:
    """How many records of each golden record disagree with its surviving value of a field, and on what most of them agree.

    Records are first counted by value, so a supplier of very many records is a short list of values before they are compared.
    NULL and blank values never disagree.
    """
    field = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    values = recs.select(ID, survivorship_key().alias("order"), field).groupBy(ID, "field", "value").agg(
        F.count(F.lit(1)).alias("records"), F.min("order").alias("order"))
    surviving = values.groupBy(ID, "field").agg(F.min(F.struct("order", "value"))["value"].alias("surviving_value"))
    given = is_filled(F.col("value"))
    differs = given & ~F.col("value").eqNullSafe(F.col("surviving_value"))
    return values.join(surviving, [ID, "field"]).groupBy(ID, "field").agg(
        F.first("surviving_value").alias("surviving_value"),
        F.coalesce(F.sum(F.when(given, F.col("records"))), F.lit(0)).alias("given_count"),
        F.coalesce(F.sum(F.when(differs, F.col("records"))), F.lit(0)).alias("conflict_count"),
        F.min(F.when(differs, F.struct((-F.col("records")).alias("often"), "value")))["value"].alias("leading_alternative"))


def run_health_trend(history: DataFrame) -> DataFrame:
    """Suppliers, completeness and the largest group after each month; ``history`` is ``marts.feature_history``.

    An entity counts from its first month on, and changes the mean in the months in which it gets records. So months are
    running totals of changes, and no month knows a later one.
    """
    own = Window.partitionBy(ID).orderBy("feature_month")
    mean = F.col("avg_completeness_score").cast("decimal(28,18)")
    months = history.select("feature_month", "new_records", "duplicate_record_count", F.lag(F.lit(1)).over(own).isNull().alias("is_new"),
                            (mean - F.coalesce(F.lag(mean).over(own), F.lit(0))).alias("change")) \
        .groupBy(F.col("feature_month").alias("batch_id")).agg(
            F.sum("new_records").alias("source_records"), F.count_if("is_new").alias("new_suppliers"),
            F.sum("change").alias("change"), F.max("duplicate_record_count").alias("largest"))
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)  # over one row a month
    suppliers = F.sum("new_suppliers").over(so_far)
    return months.select("batch_id", "source_records", "new_suppliers", suppliers.alias("mastered_suppliers"),
                         (F.sum("change").over(so_far).cast("double") / suppliers).alias("avg_completeness_score"),
                         F.max("largest").over(so_far).alias("max_duplicate_record_count"))


def entity_key_churn(vendors: DataFrame) -> DataFrame:
    """Vendors whose entity id differs from that in the snapshot before; ``vendors`` are keyed records with vendor_no and snapshot_date."""
    once = vendors.groupBy("vendor_no", "snapshot_date").agg(F.min(F.struct("dedupe_key", ID)).alias("now"))
    dates = once.select("snapshot_date").distinct()  # one row a snapshot
    dates = dates.select("snapshot_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("previous_snapshot_date"))
    own = Window.partitionBy("vendor_no").orderBy("snapshot_date")
    rows = once.withColumns({"before": F.lag("now").over(own), "seen": F.lag("snapshot_date").over(own)}).join(F.broadcast(dates), "snapshot_date")
    return rows.where((F.col("seen") == F.col("previous_snapshot_date")) & (F.col(f"before.{ID}") != F.col(f"now.{ID}"))).select(
        "vendor_no", "snapshot_date", "previous_snapshot_date", key_kind(F.col("before.dedupe_key")).alias("previous_key_kind"),
        key_kind(F.col("now.dedupe_key")).alias("key_kind"), F.col(f"before.{ID}").alias(f"previous_{ID}"), F.col(f"now.{ID}").alias(ID))
