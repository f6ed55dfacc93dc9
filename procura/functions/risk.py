"""Risk signal of a record: supplied, or derived from order facts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defect count at and above which an order is high risk.
HIGH_RISK_DEFECTS = 100


def risk_signal(supplied: Column, compliance_clean: Column, defects: Column,
                order_status_clean: Column, po_id: Column) -> Column:
    """A supplied signal wins (trimmed, lower-cased, even if blank). Otherwise
    high for non-compliance or many defects, medium for any defect or an
    undelivered order, low for any other order, NULL for non-orders. A test on
    a NULL value is not met and falls through."""
    derived = (
        F.when((compliance_clean == "No") | (defects >= HIGH_RISK_DEFECTS), F.lit("high"))
        .when((defects > 0) | (order_status_clean != "Delivered"), F.lit("medium"))
        .when(po_id.isNotNull(), F.lit("low"))
    )
    return F.when(supplied.isNotNull(), F.lower(F.trim(supplied))).otherwise(derived)
