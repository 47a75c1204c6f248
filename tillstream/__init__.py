"""Streaming ETL and analytics for card transactions, built on PySpark."""

__version__ = "0.1.0"
