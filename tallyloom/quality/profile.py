"""Approximate profiling of large tables using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.sketches import distinct_sketch
from tallyloom.operators.joins import union_all


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, blank and approximate distinct counts and max length per table and column.

    Each table is read once.
    """
    dtypes = {dtype for df in tables.values() for dtype in df.dtypes}
    stat_exprs = {dtype: _column_stats(*dtype) for dtype in dtypes}

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        stats_df = df.agg(
            F.array([stat_exprs[dtype] for dtype in df.dtypes]).alias("columns")
        )
        return stats_df.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return union_all(profile_table(name, df) for name, df in tables.items())


def find_frequent_keys(df: DataFrame, columns: list[str], share: float) -> DataFrame:
    """Return the ids that occur in at least `share` of the rows, for each of the bigint `columns`.

    A frequent-items sketch yields at most 2 / `share` candidates per column, few enough to
    broadcast, with no false negatives. A second pass computes exact counts for those candidates.
    Neither pass shuffles the long tail of rare ids.
    """
    candidates_df = (
        df.stat.freqItems(columns, support=share / 2)
        .toDF(*columns)
        .unpivot([], columns, "column_name", "ids")
        .select("column_name", F.explode("ids").alias("id"))
        .withColumn("key_id", F.col("id"))
    )
    # Non-candidate ids are grouped under null, so each column's counts sum to the total row count.
    counts_df = (
        df.unpivot([], columns, "column_name", "id")
        .join(F.broadcast(candidates_df), ["column_name", "id"], "left")
        .groupBy("column_name", "key_id")
        .agg(F.count("*").alias("estimated_orders"))
    )
    total = F.sum("estimated_orders").over(Window.partitionBy("column_name"))
    is_frequent = F.col("estimated_orders") / F.col("total_orders") >= share
    return counts_df.withColumn("total_orders", total).filter(
        F.isnotnull("key_id") & is_frequent
    )


def _column_stats(name: str, data_type: str) -> Column:
    blank_count, max_length = F.lit(None), F.lit(None)
    if data_type == "string":
        blank_count = F.count_if(F.trim(name) == "")
        max_length = F.max(F.char_length(name))
    # Hash first so that one sketch type also handles dates, decimals and empty strings.
    sketch = distinct_sketch(F.when(F.isnotnull(name), F.xxhash64(name)))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(name)).alias("null_count"),
        blank_count.cast("bigint").alias("blank_count"),
        max_length.cast("int").alias("max_length"),
        F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
    )
