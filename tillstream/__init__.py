"""E-commerce event analytics on Spark: builds tables, reports and alerts from broker records."""

__version__ = "0.2.0"
