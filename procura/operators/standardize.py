"""Standardization of canonical records into the silver record.

The stored silver record keeps the 26 canonical columns as received, next to
the lineage and 24 derived columns. Keeping the received text makes the record
content hash, and so every entity id, reproducible from the stored table;
``typed`` gives the typed reading of the five canonical columns that have one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codes, contacts, measures, names, places
from ..functions.risk import risk_signal
from ..functions.text import half_up_ratio, is_filled
from ..schema import SILVER_STANDARDIZED_COLUMNS, TRANSACTION_RECORD_TYPE
from ..sources.feeds import FeedSpec

# Fields whose presence scores a transaction record, and every other record.
TRANSACTION_FIELDS = ["supplier_name_clean", "category_standardized", "order_date_typed",
                      "annual_spend_amount", "order_status_clean"]
PROFILE_FIELDS = ["supplier_name_clean", "email_clean", "phone_digits", "city_clean", "state_clean",
                  "country_clean", "category_standardized", "naics_code_clean"]


def alias_table(spark: SparkSession, category_aliases: DataFrame | dict | None) -> DataFrame:
    """(alias, display_name), one row per alias: the first display name of a repeated one."""
    if category_aliases is None or isinstance(category_aliases, dict):
        category_aliases = spark.createDataFrame(list((category_aliases or {}).items()), "alias string, display_name string")
    return category_aliases.where(F.col("alias").isNotNull()).groupBy("alias").agg(F.min("display_name").alias("display_name"))


def transaction_sources(specs: list[FeedSpec]) -> list[str]:
    return [s.source_name for s in specs if s.record_type == TRANSACTION_RECORD_TYPE]


def _with_category(df: DataFrame, aliases: DataFrame | dict | None) -> DataFrame:
    table = alias_table(df.sparkSession, aliases).toDF("_alias", "_display")
    joined = df.join(table, codes.category_lookup_value(F.col("category")) == F.col("_alias"), "left")
    return joined.withColumn("category_standardized", F.coalesce("_display", codes.category_title(F.col("category")))).drop("_alias", "_display")


def order_values() -> dict:
    """The derived columns that follow from received order texts alone."""
    c = F.col
    return {
        "quantity_ordered": measures.to_number(c("quantity")),
        "unit_price_amount": measures.to_number(c("unit_price")),
        "negotiated_price_amount": measures.to_number(c("negotiated_price")),
        "defective_units_count": measures.to_number(c("defective_units")),
        "compliance_status_clean": measures.status_clean(c("compliance_status")),
        "order_status_clean": measures.status_clean(c("order_status")),
    }


def checked_values() -> dict:
    """The derived columns that follow from cleaned names, contacts and tax ids."""
    c = F.col
    return {
        "supplier_name_match_key": names.match_key(c("supplier_name_normalized")),
        "email_is_valid": contacts.email_is_valid(c("email_clean")),
        "phone_is_valid": contacts.phone_is_valid(c("phone_digits")),
        "tax_id_is_valid": codes.tax_id_is_valid(c("tax_id_clean")),
    }


def spend_value() -> Column:
    """The spend that a record states, or that follows from its order values."""
    c = F.col
    return measures.spend_amount(measures.to_number(c("annual_spend")), c("quantity_ordered"), c("negotiated_price_amount"), c("unit_price_amount"))


def derive_columns(canonical: DataFrame, aliases=None, transaction_feeds: list[str] = ()) -> DataFrame:
    """Add the 24 derived columns (plus a typed order date used for scoring).

    Projections, and one join with the category aliases.
    """
    c = F.col
    df = canonical.withColumns({
        "supplier_name_clean": names.display_name(c("supplier_name")),
        "supplier_name_normalized": names.normalized_name(c("supplier_name")),
        "email_clean": contacts.email_clean(c("email")),
        "phone_digits": contacts.phone_digits(c("phone")),
        "address_clean": places.address_clean(c("address")),
        "city_clean": places.city_clean(c("city")),
        "state_clean": places.state_clean(c("state")),
        "country_clean": places.country_clean(c("country")),
        "naics_code_clean": codes.naics_clean(c("naics_code")),
        "tax_id_clean": codes.tax_id_clean(c("tax_id")),
        "order_date_typed": measures.to_iso_date(c("order_date")),
        "delivery_date_typed": measures.to_iso_date(c("delivery_date")),
        **order_values(),
    })
    df = _with_category(df, aliases)
    df = df.withColumns({
        **checked_values(),
        "annual_spend_amount": spend_value(),
        "delivery_days": measures.delivery_days(c("order_date_typed"), c("delivery_date_typed")),
    })
    is_tx = c("source_system").isin(*transaction_feeds) if transaction_feeds else F.lit(False)
    tx_filled = sum(is_filled(c(f)).cast("int") for f in TRANSACTION_FIELDS)
    pr_filled = sum(is_filled(c(f)).cast("int") for f in PROFILE_FIELDS)
    return df.withColumn(
        "completeness_score",
        F.when(is_tx, half_up_ratio(tx_filled, F.lit(len(TRANSACTION_FIELDS)), 4))
        .otherwise(half_up_ratio(pr_filled, F.lit(len(PROFILE_FIELDS)), 4)),
    )


def standardize(canonical: DataFrame, aliases=None, transaction_feeds: list[str] = ()) -> DataFrame:
    """The 55-column silver record: canonical text, lineage, derived columns."""
    if "batch_id" not in canonical.columns:
        canonical = canonical.withColumn("batch_id", F.lit(None).cast("string"))
    derived = derive_columns(canonical, aliases, list(transaction_feeds))
    return derived.select(*SILVER_STANDARDIZED_COLUMNS)


def typed(silver: DataFrame) -> DataFrame:
    """Silver with the typed reading of its five typed canonical columns:
    activity_count as int, the three dates as dates and risk_signal derived.
    The received risk signal stays available as supplied_risk_signal."""
    c = F.col
    out = silver.withColumns({
        "supplied_risk_signal": c("risk_signal"),
        "activity_count": measures.to_integer(c("activity_count")),
        "last_activity_date": measures.to_iso_date(c("last_activity_date")),
        "order_date": measures.to_iso_date(c("order_date")),
        "delivery_date": measures.to_iso_date(c("delivery_date")),
        "risk_signal": risk_signal(c("risk_signal"), c("compliance_status_clean"), c("defective_units_count"),
                                   c("order_status_clean"), c("po_id")),
    })
    return out

