"""Column names shared by every layer.

The canonical record has 26 nullable text columns. Their names and order are
part of the data contract with downstream consumers and with the record hash,
so they are stated here once.
"""

# The 26 canonical supplier columns, in canonical order.
CANONICAL_COLUMNS = [
    "supplier_name", "email", "phone", "address", "city", "state", "country",
    "category", "naics_code", "tax_id", "annual_spend", "currency", "event_name",
    "small_business_flag", "activity_count", "last_activity_date", "risk_signal",
    "po_id", "order_date", "delivery_date", "order_status", "quantity",
    "unit_price", "negotiated_price", "defective_units", "compliance_status",
]

# Lineage columns added when a feed is landed as a bronze table.
LINEAGE_COLUMNS = [
    "source_system", "ingestion_timestamp", "batch_id", "raw_file_name", "source_priority",
]

# Columns derived by standardization, in the order they are stored.
DERIVED_COLUMNS = [
    "supplier_name_clean", "supplier_name_normalized", "supplier_name_match_key",
    "email_clean", "email_is_valid", "phone_digits", "phone_is_valid",
    "address_clean", "city_clean", "state_clean", "country_clean",
    "category_standardized", "naics_code_clean", "tax_id_clean", "tax_id_is_valid",
    "quantity_ordered", "unit_price_amount", "negotiated_price_amount",
    "annual_spend_amount", "delivery_days", "defective_units_count",
    "compliance_status_clean", "order_status_clean", "completeness_score",
]

# The 55 columns of the standardized silver table.
SILVER_STANDARDIZED_COLUMNS = CANONICAL_COLUMNS + LINEAGE_COLUMNS + DERIVED_COLUMNS

# Mastering labels appended by entity resolution.
RESOLUTION_COLUMNS = [
    "dedupe_key", "master_supplier_id", "duplicate_record_count",
    "record_rank", "is_master_record", "duplicate_score",
]

# The 61 columns of the deduplicated silver table.
SILVER_DEDUPLICATED_COLUMNS = SILVER_STANDARDIZED_COLUMNS + RESOLUTION_COLUMNS

# Canonical columns whose stored text is typed when silver is read.
TYPED_IN_PLACE = ["activity_count", "last_activity_date", "order_date", "delivery_date", "risk_signal"]

# Record types a feed can declare.
RECORD_TYPES = ("supplier_profile", "supplier_activity", "procurement_transaction")
TRANSACTION_RECORD_TYPE = "procurement_transaction"

# Feed file formats that can be landed.
FEED_FORMATS = ("csv", "json")

# Names of the stored layer tables.
SILVER_STANDARDIZED = "silver_supplier_standardized"
SILVER_DEDUPLICATED = "silver_supplier_deduplicated"
GOLD_MASTER = "gold_supplier_master"
GOLD_QUALITY = "gold_supplier_quality_metrics"
GOLD_SPEND = "gold_supplier_spend_summary"
GOLD_CATEGORY = "gold_supplier_category_analytics"
GOLD_FEATURES = "gold_ml_supplier_features"
GOLD_TABLES = [GOLD_MASTER, GOLD_QUALITY, GOLD_SPEND, GOLD_CATEGORY, GOLD_FEATURES]
METRICS_VIEW = "gold_supplier_metrics"
