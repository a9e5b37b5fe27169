"""Spark order analytics, table updates, data quality checks and ingestion for an online shop."""

__version__ = "0.2.0"
