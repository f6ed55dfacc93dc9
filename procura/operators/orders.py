"""Reports over current purchase orders: each order once, in its latest version.

``orders`` are keyed records (``resolve.records``) of the current version of every order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .marts import exact_sum

KEY = "supplier_name_match_key"


def _order_year() -> Column:
    return F.year("order_date").alias("order_year")


def spend_reconciliation(vendors: DataFrame, orders: DataFrame) -> DataFrame:
    """The spend that vendor records state beside what was ordered, by supplier name and year.

    A supplier without orders has one row without a year. Suppliers without a name are left out.
    """
    stated = vendors.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("vendor_records"), exact_sum(F.col("annual_spend_amount"), null_as_zero=False).alias("stated_spend"))
    ordered = orders.where(F.col(KEY).isNotNull()).groupBy(KEY, _order_year()).agg(
        F.count(F.lit(1)).alias("order_count"), exact_sum(F.col("annual_spend_amount")).alias("order_spend"))
    zero = F.lit(0).cast("long")
    spend = F.coalesce("order_spend", F.lit(0.0))
    return stated.join(ordered, KEY, "full").select(
        KEY, "order_year", F.coalesce("vendor_records", zero).alias("vendor_records"), "stated_spend",
        F.coalesce("order_count", zero).alias("order_count"), spend.alias("order_spend"), (spend - F.col("stated_spend")).alias("spend_gap"))


def negotiation_savings(orders: DataFrame) -> DataFrame:
    """What negotiated prices save against list prices, by category and quarter; orders without a date, quantity or list price are left out."""
    quantity, price = F.col("quantity_ordered"), F.col("unit_price_amount")
    paid = F.coalesce("negotiated_price_amount", price)
    quarter = F.concat(F.year("order_date").cast("string"), F.lit("-Q"), F.quarter("order_date").cast("string"))
    priced = orders.where(F.col("order_date").isNotNull() & quantity.isNotNull() & price.isNotNull())
    return priced.groupBy("category_standardized", quarter.alias("order_quarter")).agg(
        F.count(F.lit(1)).alias("order_count"), F.count_if(paid < price).alias("negotiated_orders"),
        exact_sum(quantity * price).alias("list_value"), exact_sum(quantity * (price - paid)).alias("savings"),
    ).withColumn("savings_rate", F.when(F.col("list_value") != 0, F.col("savings") / F.col("list_value")))


def small_business_spend(registry: DataFrame, orders: DataFrame) -> DataFrame:
    """How much of the order spend goes to registered small businesses, by year and category.

    The latest registry record that says yes or no decides for a name; of equally late ones, yes. Orders are added up by name before they are
    compared with the registry.
    """
    flag = F.lower(F.trim("small_business_flag"))
    small = F.when(flag.isin("y", "yes"), True).when(flag.isin("n", "no"), False)
    registered = registry.where(F.col(KEY).isNotNull() & small.isNotNull()).groupBy(KEY).agg(F.max(F.struct("ingestion_timestamp", small.alias("small")))["small"].alias("small"))
    spend = orders.groupBy(KEY, _order_year(), "category_standardized").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("annual_spend_amount")).alias("spend"))
    total = F.col("total_spend")
    return spend.join(registered, KEY, "left").groupBy("order_year", "category_standardized").agg(
        F.sum("orders").alias("order_count"), exact_sum(F.col("spend")).alias("total_spend"),
        exact_sum(F.when(F.col("small"), F.col("spend"))).alias("small_business_spend"),
        exact_sum(F.when(F.col("small").isNull(), F.col("spend"))).alias("unclassified_spend"),
    ).withColumn("small_business_share", F.when(total != 0, F.col("small_business_spend") / total))


def suspected_double_orders(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Sets of orders of one supplier with the same value, each at most ``window_days`` after the one before.

    Cancelled orders and those without a supplier, date or positive value are left out. Values are compared as decimals
    with six places in quantity and price.
    """
    quantity, price = (c.try_cast("decimal(19,6)") for c in (F.col("quantity_ordered"), F.coalesce("negotiated_price_amount", "unit_price_amount")))
    cancelled = F.coalesce(F.col("order_status_clean") == "Cancelled", F.lit(False))
    valued = orders.where(~cancelled & F.col(KEY).isNotNull() & F.col("order_date").isNotNull()) \
        .select("po_id", KEY, "order_date", (quantity * price).alias("value")).where("value > 0")
    by_date = Window.partitionBy(KEY, "value").orderBy("order_date", "po_id")
    late = F.coalesce(F.datediff("order_date", F.lag("order_date").over(by_date)) > window_days, F.lit(True))
    sets = valued.withColumn("late", late.cast("int")).withColumn("set", F.sum("late").over(by_date))
    return sets.groupBy(KEY, "value", "set").agg(
        F.min(F.struct("order_date", "po_id"))["po_id"].alias("first_po_id"), F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
    ).where("order_count > 1").select(
        "first_po_id", KEY, F.col("value").cast("double").alias("order_value"), "order_count", "first_order_date", "last_order_date",
        (F.col("value").cast("double") * (F.col("order_count") - 1)).alias("excess_value"))
