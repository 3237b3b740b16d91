"""Helpers for building expressions over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Return aggregates that total partial sums or counts, preserving column names."""
    return [F.sum(name).alias(name) for name in names]


def fill_nulls_with_zero(*names: str) -> list[Column]:
    """Replace nulls with 0 in the given numeric columns."""
    return [F.zeroifnull(name).alias(name) for name in names]


def all_not_null(names: Iterable[str]) -> Column:
    """Return true if all the columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def null_column_names(names: Iterable[str]) -> Column:
    """Return the comma-separated names of null columns, or an empty string if there are none."""
    return concat_matching_labels({name: F.isnull(name) for name in names})


def fingerprint_columns(names: Sequence[str]) -> Column:
    """Hash the columns to 128 bits so that keys can be counted without shuffling full strings.

    The probability of any collision among a trillion distinct keys is about 1e-15.
    """
    # xxhash64 skips nulls, so add null indicators to encode their positions.
    hash_inputs = [*map(F.col, names), *map(F.isnull, names)]
    return F.struct(
        *(F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    )


def sha256_columns(names: Iterable[str]) -> Column:
    """Return a one-way, 32-byte SHA-256 digest of the column names and values."""
    return F.unhex(
        F.sha2(F.to_json(F.struct(*names), {"ignoreNullFields": "true"}), 256)
    )


def stack_rows(names: Sequence[str], rows: Sequence[Sequence[Column | str]]) -> Column:
    """Expand each input row into the given `rows`, with output columns `names`, in a single scan."""
    return F.stack(F.lit(len(rows)), *chain.from_iterable(rows)).alias(*names)
