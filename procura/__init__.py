"""Supplier mastering and procurement analytics on Apache Spark.

Raw supplier and purchase-order feeds are mapped to one canonical record,
standardized, resolved into supplier entities, checked against declarative
data-quality rules and served as marts and reports. Every step is a lazy
DataFrame transformation built from Spark's built-in expressions; the caller
owns the SparkSession.
"""

__version__ = "0.1.0"
