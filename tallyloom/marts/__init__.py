"""Materialized monthly reports, refreshed incrementally from warehouse changes."""
