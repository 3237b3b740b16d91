"""Data skipping for selective lookups on tables clustered by ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A longer IN list would match most row groups in most files, so data skipping would not help.
MAX_LISTED_IDS = 2_000


def build_data_skipping_filter(df: DataFrame, id_column: str) -> Column:
    """Build a pushdown predicate matching at least the IDs in `df`. It does not replace a join."""
    ids_df = df.select(id_column).dropna().distinct()
    ids = [str(id_value) for (id_value,) in ids_df.limit(MAX_LISTED_IDS + 1).collect()]
    if not ids or len(ids) > MAX_LISTED_IDS:
        return F.lit(bool(ids))
    return F.expr(f"{id_column} IN ({', '.join(ids)})")
