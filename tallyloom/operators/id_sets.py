"""Filter rows by a large set of ids without shuffling the rows.

Surrogate ids are dense, so a list that is too large to broadcast usually fits as a bitmap, which
has no false positives. Ids too sparse for a bitmap fall back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import fits_broadcast, join_on_key, join_on_id

# A bitmap block covers 512 ids in eight 64-bit words and uses as much memory as two short keys.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 2


def build_id_set(ids: DataFrame, id_column: str, row_count: int) -> DataFrame:
    """Return the cheapest representation of at most `row_count` ids for membership tests.

    Any additional columns in `ids`, such as a month, become part of the join key.
    """
    if fits_broadcast(row_count):
        return F.broadcast(ids)
    block_index, word_index, bit_mask = _bitmap_position(id_column)
    words = [
        F.bit_or(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(_WORDS_PER_BLOCK)
    ]
    extra_columns = ids.drop(id_column).columns
    bitmap = ids.groupBy(*extra_columns, block_index.alias("_block")).agg(
        F.array(*words).alias("_words")
    )
    return (
        F.broadcast(bitmap) if fits_broadcast(bitmap.count() * _KEYS_PER_BLOCK) else ids
    )


def with_membership_flag(
    df: DataFrame, ids: DataFrame, id_column: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true for rows in `ids` (a `build_id_set` result or plain ids)."""
    if "_words" in ids.columns:
        block_index, word_index, bit_mask = _bitmap_position(id_column)
        joined = _join_id_set(
            df.withColumn("_block", block_index), ids, "_block", "left"
        )
        is_member = F.col("_words")[word_index].bitwiseAND(bit_mask) != 0
    else:
        joined = _join_id_set(
            df, ids.distinct().withColumn("_listed", F.lit(True)), id_column, "left"
        )
        is_member = F.col("_listed")
    return joined.select(*df.columns, is_member.eqNullSafe(True).alias(flag_column))


def filter_by_ids(df: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Return the rows that are in `ids` (a `build_id_set` result or plain ids)."""
    if "_words" in ids.columns:
        return (
            with_membership_flag(df, ids, id_column, "_found")
            .filter(F.col("_found"))
            .drop("_found")
        )
    return _join_id_set(df, ids, id_column, "left_semi").select(*df.columns)


def exclude_ids(df: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Return the rows that are not in `ids` (a `build_id_set` result or plain ids)."""
    if "_words" in ids.columns:
        return (
            with_membership_flag(df, ids, id_column, "_found")
            .filter(~F.col("_found"))
            .drop("_found")
        )
    return _join_id_set(df, ids, id_column, "left_anti").select(*df.columns)


def _bitmap_position(id_column: str) -> tuple[Column, Column, Column]:
    """Return an id's block index, word index within the block, and bit mask within the word."""
    word_index = F.shiftright(id_column, 6).bitwiseAND(_WORDS_PER_BLOCK - 1).cast("int")
    return (
        F.shiftright(id_column, 9),
        word_index,
        F.expr(f"shiftleft(1L, int({id_column} & 63))"),
    )


def _join_id_set(df: DataFrame, ids: DataFrame, id_column: str, how: str) -> DataFrame:
    join_key = ids.drop("_words", "_listed").columns
    return (
        join_on_id(df, ids, id_column, how)
        if join_key == [id_column]
        else join_on_key(df, ids, join_key, how)
    )
