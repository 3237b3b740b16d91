"""Skew-tolerant lookup joins, where one hot key may account for a third of the large side.

Spark broadcasts a lookup table if it is small enough. Otherwise, adaptive query execution (AQE)
splits skewed join partitions, but only if the join has its own shuffles. That is not the case when
the lookup table was just grouped by the join key or the next step groups by it, both of which are
typical in a warehouse. These joins match on a value derived from the key, which no adjacent step
is partitioned by, so a hot key can always be split and the next aggregation still performs partial
aggregation before its shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.sizing import estimate_num_partitions

# A broadcast table of this many short keys, such as ids, takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def join_on_key(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `key`. The hash only affects partitioning; the key columns must also match.

    Storing the hash as a column would add eight incompressible bytes to every shuffled row.
    """
    key_aliases = {name: f"_routed_{name}" for name in key}
    hash_condition = F.xxhash64(*key) == F.xxhash64(*key_aliases.values())
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in key_aliases.items()
    ]
    rows = rows.select(*key, *(name for name in rows.columns if name not in key))
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), [hash_condition, *key_conditions], how
    )
    return joined.drop(*key_aliases.values())


def join_on_id(
    rows: DataFrame, table: DataFrame, id_column: str, how: str = "inner"
) -> DataFrame:
    """Join on a single bigint id.

    Matches on the bitwise complement, which is one-to-one and keeps Spark's bigint key fast path.
    """
    join_condition = F.bitwise_not(id_column) == F.bitwise_not("_lookup_id")
    lookup_df = table.withColumnRenamed(id_column, "_lookup_id")
    return rows.join(lookup_df, join_condition, how).drop("_lookup_id")


def salted_join_on_id(
    rows: DataFrame,
    table: DataFrame,
    id_column: str,
    ids: DataFrame,
    salt_by: str,
    how: str,
) -> DataFrame:
    """Like `join_on_id`, but salted to bound task size for wide rows with a small shuffle size.

    `ids` holds the id of each row and is cheap to count. Rows of an id too frequent for one task
    are salted by a hash of `salt_by`, and the matching `table` row is replicated for each salt.
    """
    row_count = ids.count()
    num_partitions = estimate_num_partitions(row_count)
    key = [id_column, "_lane"]
    required_salts = F.ceil(F.count("*") / max(row_count, 1) * num_partitions).alias(
        "_lanes"
    )
    hot_keys = broadcast_if_small(
        ids.groupBy(id_column).agg(required_salts).filter(F.col("_lanes") > 1),
        num_partitions,
    )
    num_salts = F.coalesce("_lanes", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = join_on_id(df, hot_keys, id_column, "left").withColumn("_lane", salt)
        return salted.drop("_lanes").repartition(num_partitions, *key)

    salted_rows = salt_and_repartition(rows, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_table = salt_and_repartition(
        table, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_table, key, how).drop("_lane")


def fits_broadcast(row_count: int) -> bool:
    """Return whether `row_count` short keys are safe to broadcast."""
    return row_count <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` short keys fit; otherwise fall back to a shuffle join."""
    return F.broadcast(keys) if fits_broadcast(row_count) else keys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
