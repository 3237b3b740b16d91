"""Warehouse loads, incremental marts and reports for a handmade-goods marketplace, on PySpark."""

__version__ = "0.1.0"
