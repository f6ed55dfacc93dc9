"""Named jobs over a folder of feed and configuration tables.

Each function takes a SparkSession and the folder holding the tables
(``<table>.parquet``) and returns a DataFrame. Jobs that store tables write
them under a fresh folder in the session's checkpoint root. Batch and run ids
have fixed defaults, so results are reproducible but for the time of a quality run.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema
from ..functions.timeutil import utc_month
from ..operators import analytics, components, marts, orders, reports
from ..operators.conform import map_to_canonical
from ..operators.leads import match_leads
from ..operators.profile import profile_columns
from ..operators.quality import failed_records, load_rules, run_quality_checks
from ..operators.resolve import entity_sizes, records, resolve, stored_to_resolve, with_keys
from ..operators.standardize import derive_columns
from ..sources.audit import mapping_audit
from ..sources.bronze import add_lineage
from ..sources.tables import LayerStore
from . import history
from .incremental import append_history, batch_record_counts, latest_per_key, upsert_current_state, upsert_master
from .inputs import Inputs, load_inputs, spread, table_path
from .pipeline import Pipeline, bronze_presence, export_extracts, silver_tables, store_deduplicated, store_silver
from .supplier_ids import keep_supplier_ids
from .workspace import scratch_path, stored

BATCH_ID = "batch-0001"
DQ_RUN_ID = "dq-batch-0001"


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return load_inputs(spark, data_dir)


def _silver(spark, data_dir) -> DataFrame:
    return _inputs(spark, data_dir).silver(BATCH_ID)


def _records(spark, data_dir) -> DataFrame:
    return records(_silver(spark, data_dir))


def _order_records(spark, data_dir) -> DataFrame:
    inp = _inputs(spark, data_dir)
    tx = [s.source_name for s in inp.specs if s.record_type == schema.TRANSACTION_RECORD_TYPE]
    return records(inp.only(tx).silver(BATCH_ID))


def _store(spark, label) -> LayerStore:
    return LayerStore(spark, scratch_path(spark, label))


def _resolved(spark, data_dir, *columns, **details) -> DataFrame:
    """Resolved records with only these further columns; each record is standardized once."""
    return resolve(stored_to_resolve(_records(spark, data_dir), *columns), **details)


def _checked_tables(spark, data_dir, *columns) -> tuple[dict, list]:
    """The silver tables with the columns that the quality rules name and these further ones, and the rules."""
    inp = _inputs(spark, data_dir)
    rules = load_rules(inp.quality_rules)
    return silver_tables(records(inp.silver(BATCH_ID)), rules, columns=columns), rules


def _quality(spark, data_dir) -> DataFrame:
    return run_quality_checks(spark, *_checked_tables(spark, data_dir), DQ_RUN_ID)


# --- standardization -------------------------------------------------------

def canonical_union(spark, data_dir):
    return _inputs(spark, data_dir).canonical()


def standardize_names(spark, data_dir):
    return _silver(spark, data_dir).select("source_system", "supplier_name", "supplier_name_clean",
                                           "supplier_name_normalized", "supplier_name_match_key")


def standardize_contacts(spark, data_dir):
    return _silver(spark, data_dir).select("source_system", "email", "phone", "email_clean", "email_is_valid",
                                           "phone_digits", "phone_is_valid")


def standardize_places(spark, data_dir):
    return _silver(spark, data_dir).select("source_system", "address", "city", "state", "country",
                                           "address_clean", "city_clean", "state_clean", "country_clean")


def standardize_codes(spark, data_dir):
    return _silver(spark, data_dir).select("source_system", "category", "naics_code", "tax_id",
                                           "category_standardized", "naics_code_clean", "tax_id_clean",
                                           "tax_id_is_valid")


def type_order_measures(spark, data_dir):
    return _records(spark, data_dir).select(
        "source_system", "po_id", "quantity_ordered", "unit_price_amount", "negotiated_price_amount",
        "defective_units_count", "annual_spend_amount", "activity_count", "order_date", "delivery_date",
        "last_activity_date", "delivery_days", "order_status_clean", "compliance_status_clean")


def order_risk_signal(spark, data_dir):
    return _records(spark, data_dir).select("source_system", "po_id", "supplied_risk_signal", "risk_signal")


def record_completeness(spark, data_dir):
    return _silver(spark, data_dir).select("source_system", "completeness_score")


def build_silver_standardized(spark, data_dir):
    return store_silver(_store(spark, "silver"), _inputs(spark, data_dir).by_supplier().silver(BATCH_ID))


# --- resolution --------------------------------------------------------------

def assign_dedupe_key(spark, data_dir):
    return _records(spark, data_dir).select("source_system", "record_hash", "dedupe_key", "master_supplier_id")


def duplicate_group_size(spark, data_dir):
    return entity_sizes(_records(spark, data_dir))


def survivorship_rank(spark, data_dir):
    return _resolved(spark, data_dir, "record_hash", "source_system").select(
        "master_supplier_id", "record_hash", "source_system", "completeness_score", "record_rank",
        "is_master_record")


def duplicate_scores(spark, data_dir):
    return _resolved(spark, data_dir, "record_hash", keep_details=True).select(
        "master_supplier_id", "record_hash", "supplier_name_normalized", "master_supplier_name_normalized",
        "name_similarity", "duplicate_score")


def build_silver_deduplicated(spark, data_dir):
    store = _store(spark, "silver")
    store_silver(store, _inputs(spark, data_dir).by_supplier().silver(BATCH_ID))
    return store_deduplicated(store)


# --- marts -------------------------------------------------------------------

def entity_summary(spark, data_dir):
    return marts.entity_summary(_records(spark, data_dir))


def survivor_records(spark, data_dir):
    return marts.survivor_records(_records(spark, data_dir))


def build_supplier_master(spark, data_dir):
    return _store(spark, "gold").write(marts.supplier_master(_records(spark, data_dir)), schema.GOLD_MASTER)


def build_spend_summary(spark, data_dir):
    return _store(spark, "gold").write(marts.spend_summary(_records(spark, data_dir)), schema.GOLD_SPEND)


def build_category_analytics(spark, data_dir):
    return _store(spark, "gold").write(marts.category_analytics(_records(spark, data_dir)), schema.GOLD_CATEGORY)


def build_ml_features(spark, data_dir):
    return _store(spark, "gold").write(marts.ml_features(_records(spark, data_dir)), schema.GOLD_FEATURES)


def feature_history(spark, data_dir):
    return marts.feature_history(_records(spark, data_dir), utc_month(F.col("ingestion_timestamp")))


def build_metrics_view(spark, data_dir):
    rollup = marts.entity_rollup(_records(spark, data_dir)).checkpoint(eager=True)
    store = _store(spark, "gold")
    master = store.write(marts.master_of(rollup), schema.GOLD_MASTER)
    spend = store.write(marts.spend_of(rollup), schema.GOLD_SPEND)
    features = store.write(marts.features_of(rollup), schema.GOLD_FEATURES)
    marts.metrics_view(master, spend, features, schema.METRICS_VIEW)
    return spark.table(schema.METRICS_VIEW)


# --- quality -----------------------------------------------------------------

def run_quality_suite(spark, data_dir):
    return _store(spark, "gold").write(_quality(spark, data_dir), schema.GOLD_QUALITY)


def dq_failed_records(spark, data_dir):
    return _store(spark, "quality").write(failed_records(*_checked_tables(spark, data_dir, "record_hash")), "dq_failed_records")


def rule_trend(spark, data_dir):
    return history.rule_trend(history.quality_runs(_inputs(spark, data_dir), scratch_path(spark, "quality-runs")))


def profile_stored_silver(spark, data_dir):
    return profile_columns(build_silver_standardized(spark, data_dir))


def feed_mapping_audit(spark, data_dir):
    inp = _inputs(spark, data_dir)
    return mapping_audit(inp.specs, inp.feeds)


# --- reports -----------------------------------------------------------------

def report_quality_overview(spark, data_dir):
    return reports.quality_overview(_quality(spark, data_dir))


def report_rule_results(spark, data_dir):
    return reports.rule_results(_quality(spark, data_dir))


def kpi_quality(spark, data_dir):
    return reports.kpi_quality(_quality(spark, data_dir))


def report_duplicate_suppliers(spark, data_dir):
    return reports.duplicate_suppliers(marts.supplier_master(_records(spark, data_dir)))


def report_supplier_distribution(spark, data_dir):
    return reports.supplier_distribution(marts.category_analytics(_records(spark, data_dir)))


def report_spend_by_supplier(spark, data_dir):
    return reports.spend_by_supplier(marts.entity_rollup(_records(spark, data_dir)))


def report_run_health(spark, data_dir):
    return reports.run_health(marts.supplier_master(_records(spark, data_dir)))


def report_earliest_orders(spark, data_dir):
    return reports.earliest_orders(_order_records(spark, data_dir))


def report_duplicate_members(spark, data_dir):
    return reports.duplicate_members(_resolved(spark, data_dir, *reports.DUPLICATE_MEMBER_RECORD_COLUMNS))


def report_master_directory(spark, data_dir):
    return reports.master_directory(marts.supplier_master(_records(spark, data_dir)))


def report_spend_currencies(spark, data_dir):
    return reports.spend_currencies(marts.entity_rollup(_records(spark, data_dir)))


def report_named_features(spark, data_dir):
    return reports.named_features(marts.entity_rollup(_records(spark, data_dir)))


def kpi_duplicates(spark, data_dir):
    return reports.kpi_duplicates(marts.supplier_master(_records(spark, data_dir)))


# --- analytics ---------------------------------------------------------------

def supplier_counts(spark, data_dir):
    return analytics.supplier_counts(_records(spark, data_dir))


def spend_by_category(spark, data_dir):
    return analytics.spend_by_category(_records(spark, data_dir))


def supplier_risk_signals(spark, data_dir):
    return analytics.supplier_risk_signals(_order_records(spark, data_dir))


def batch_source_counts(spark, data_dir):
    return _records(spark, data_dir).groupBy("batch_id", "source_system").agg(
        F.count(F.lit(1)).alias("record_count"))


def cross_source_overlap(spark, data_dir):
    return analytics.cross_source_overlap(_records(spark, data_dir))


def top_suppliers_per_category(spark, data_dir, k: int = 5):
    return analytics.top_suppliers_per_category(_records(spark, data_dir), k)


def category_alias_gaps(spark, data_dir):
    inp = _inputs(spark, data_dir)
    return analytics.category_alias_gaps(records(inp.silver(BATCH_ID)), inp.category_aliases)


def suspicious_shared_contacts(spark, data_dir, min_names: int = 3):
    return analytics.suspicious_shared_contacts(_records(spark, data_dir), min_names)


def spend_by_currency(spark, data_dir):
    return analytics.spend_by_currency(_records(spark, data_dir))


def dedupe_key_kind_mix(spark, data_dir):
    return analytics.dedupe_key_kind_mix(_records(spark, data_dir))


def entity_source_lineage(spark, data_dir):
    return analytics.entity_source_lineage(_records(spark, data_dir))


def late_order_arrivals(spark, data_dir):
    return analytics.late_order_arrivals(_order_records(spark, data_dir))


def monthly_supplier_spend(spark, data_dir):
    return analytics.monthly_supplier_spend(_order_records(spark, data_dir))


def spend_concentration(spark, data_dir):
    return analytics.spend_concentration(marts.spend_summary(_records(spark, data_dir)))


def survivor_field_conflicts(spark, data_dir):
    return analytics.survivor_field_conflicts(_records(spark, data_dir))


def match_event_leads(spark, data_dir):
    inp = _inputs(spark, data_dir)
    return match_leads(*[records(inp.only([feed]).silver(BATCH_ID)) for feed in ("event_roster", "erp_export")])


def run_health_trend(spark, data_dir):
    return analytics.run_health_trend(feature_history(spark, data_dir))


def resolution_accuracy(spark, data_dir):
    recs = _records(spark, data_dir).select(*components.ACCURACY_COLUMNS)
    return components.resolution_accuracy(stored(recs, "records"))


def entity_key_churn(spark, data_dir):
    spec = _inputs(spark, data_dir).spec("erp_export")
    snapshots = spark.read.parquet(table_path(data_dir, "vendor_snapshots"))
    canonical = map_to_canonical(add_lineage(snapshots, spec, BATCH_ID), spec, carry=("vendor_no", "snapshot_date"))
    return analytics.entity_key_churn(with_keys(derive_columns(canonical)))


# --- current orders ----------------------------------------------------------

def _feed_records(inp: Inputs, feed: str, change) -> DataFrame:
    """Records of one feed after ``change`` of its rows."""
    return records(replace(inp.only([feed]), feeds={feed: change(inp.feeds[feed])}).silver(BATCH_ID))


def _current_orders(inp: Inputs) -> DataFrame:
    return _feed_records(inp, "purchase_orders", lambda rows: latest_per_key(rows, "PO_ID", "landed_at"))


def spend_reconciliation(spark, data_dir):
    inp = _inputs(spark, data_dir)
    return orders.spend_reconciliation(_feed_records(inp, "erp_export", DataFrame.distinct), _current_orders(inp))


def negotiation_savings(spark, data_dir):
    return orders.negotiation_savings(_current_orders(_inputs(spark, data_dir)))


def small_business_spend(spark, data_dir):
    inp = _inputs(spark, data_dir)
    return orders.small_business_spend(records(inp.only(["gov_registry"]).silver(BATCH_ID)), _current_orders(inp))


def suspected_double_orders(spark, data_dir):
    return orders.suspected_double_orders(_current_orders(_inputs(spark, data_dir)))


def approx_entities_by_state(spark, data_dir):
    return analytics.approx_entities_by_state(_records(spark, data_dir))


def approx_order_value_quantiles(spark, data_dir):
    return analytics.approx_order_value_quantiles(_order_records(spark, data_dir))


# --- stored layers -----------------------------------------------------------

def _pipeline(spark, data_dir, label, batch_id: str = BATCH_ID) -> Pipeline:
    return Pipeline(_inputs(spark, data_dir), _store(spark, label), batch_id, f"dq-{batch_id}")


def land_bronze_feeds(spark, data_dir, batch_id: str = BATCH_ID):
    return _pipeline(spark, data_dir, "bronze", batch_id).land_bronze()


def bronze_presence_check(spark, data_dir):
    pipeline = _pipeline(spark, data_dir, "bronze")
    pipeline.land_bronze()
    return bronze_presence(pipeline.store, [s.source_name for s in pipeline.inputs.specs])


def run_full_refresh(spark, data_dir, batch_id: str = BATCH_ID):
    return _pipeline(spark, data_dir, "refresh", batch_id).run()


def table_census(spark, data_dir):
    pipeline = _pipeline(spark, data_dir, "refresh")
    pipeline.run()
    return pipeline.census()


def export_layer_extracts(spark, data_dir):
    pipeline = _pipeline(spark, data_dir, "refresh")
    pipeline.run()
    return export_extracts(pipeline, scratch_path(spark, "extracts"))


# --- incremental -------------------------------------------------------------

def upsert_order_current_state(spark, data_dir):
    feed = spread(spark.read.parquet(table_path(data_dir, "purchase_orders")))
    return upsert_current_state(spark, feed, scratch_path(spark, "orders-current"), batches_per_job=6)


def append_batch_history(spark, data_dir):
    return batch_record_counts(append_history(_inputs(spark, data_dir), scratch_path(spark, "history"), batches_per_job=12))


def upsert_supplier_master(spark, data_dir):
    master = upsert_master(_inputs(spark, data_dir), scratch_path(spark, "master-upsert"))
    return master.select("master_supplier_id", "supplier_name", "category_standardized", "state_clean",
                         "source_system", "source_record_count", "source_system_count", "duplicate_record_count",
                         "avg_completeness_score", "activity_count", "last_activity_date")


def stable_supplier_ids(spark, data_dir):
    return keep_supplier_ids(_inputs(spark, data_dir), scratch_path(spark, "supplier-ids"), batches_per_job=12)


def vendor_master_history(spark, data_dir):
    snapshots = spark.read.parquet(table_path(data_dir, "vendor_snapshots"))
    return history.VersionHistory(snapshots, scratch_path(spark, "vendor-history"), "vendor_no", "snapshot_date").update()


# --- streaming ---------------------------------------------------------------

def stream_order_arrivals(spark, data_dir):
    from ..streaming.feeds import stream_order_totals
    inp = _inputs(spark, data_dir)
    spec = inp.spec("purchase_orders")
    schema_ = inp.feeds["purchase_orders"].schema
    return stream_order_totals(spark, table_path(data_dir, "purchase_orders"), schema_, spec, inp.category_aliases,
                               [spec.source_name], scratch_path(spark, "order-stream"), BATCH_ID)


def stream_activity_latest(spark, data_dir):
    from ..streaming.feeds import stream_latest_activity
    inp = _inputs(spark, data_dir)
    spec = inp.spec("activity_extract")
    schema_ = inp.feeds["activity_extract"].schema
    return stream_latest_activity(spark, table_path(data_dir, "activity_extract"), schema_, spec, inp.category_aliases,
                                  scratch_path(spark, "activity-stream"), BATCH_ID)


# --- transitive resolution ---------------------------------------------------

def supplier_contact_components(spark, data_dir):
    return components.contact_components(_records(spark, data_dir))


# --- models ------------------------------------------------------------------

def high_risk_classifier(spark, data_dir):
    from ..operators.classifier import train_and_score
    root = scratch_path(spark, "risk-model")
    scores, auc = train_and_score(marts.ml_features(_records(spark, data_dir)), f"{root}/model")
    spark.createDataFrame([(float(auc),)], "holdout_auc double").write.mode("overwrite").parquet(f"{root}/metrics")
    return scores


def link_vendors_to_registry(spark, data_dir):
    """Also stores the precision and recall of the links of held-out vendors, next to the links."""
    from ..operators.registry_match import accuracy, link_vendors
    inp = _inputs(spark, data_dir)
    vendors, entries = [records(inp.only([feed]).silver(BATCH_ID)) for feed in ("erp_export", "gov_registry")]
    store = _store(spark, "registry-links")
    links = store.write(link_vendors(vendors, entries), "links", internal=("vendor_tax_id", "vendor_is_listed"))
    store.write(accuracy(store.read_whole("links")), "accuracy")
    return links


def fuzzy_name_pairs(spark, data_dir, threshold: float = 90.0):
    from ..operators.fuzzy import fuzzy_name_pairs as pairs
    return pairs(_records(spark, data_dir), threshold)


def completeness_matrix(spark, data_dir):
    return analytics.completeness_matrix(_records(spark, data_dir))
