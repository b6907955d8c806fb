"""Event ingestion, KPIs and data quality checks for an online shop, built on PySpark."""

__version__ = "0.1.0"
