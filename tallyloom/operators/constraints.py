"""Uniqueness checks. Parquet does not enforce constraints, so jobs validate before publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import all_not_null


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of the target table; nothing is published."""


def require_unique(df: DataFrame, key: Sequence[str], dataset_name: str) -> None:
    """Raise `ConstraintViolation` on duplicate keys, ignoring keys that contain a null.

    The error message reports only counts, as keys may contain personal data.
    """
    key_counts = df.filter(all_not_null(key)).groupBy(*key).count()
    if duplicate_count := key_counts.filter(F.col("count") > 1).count():
        raise ConstraintViolation(
            f"{dataset_name}: {duplicate_count} values of ({', '.join(key)}) are repeated"
        )
