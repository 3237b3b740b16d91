"""Sequence packing: concatenate documents and split them into fixed-length training sequences.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums
over the partition totals convert these to global offsets, and the second pass splits documents at
multiples of the sequence length. Tokens are never shuffled, and only the last sequence can be
short. The first pass is materialized, so a retried task produces the same pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.text_encoder import build_text_encoder
from tallyloom.llm.tokens import TOKEN_ID_BYTES, broadcast_tokenizer, pack_ids
from tallyloom.llm.workers import map_batches, slice_by_bytes, to_utf8_bytes
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.storage.scratch import materialize_observed

SEQUENCE_LENGTH = 2048


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append `separator_id`, and split it at sequence boundaries.

    Returns one row per piece. `doc_id`, `doc_tokens`, `start` and `length` locate the piece in its
    document, `sequence_id` and `offset` locate it in the output, and `ids` holds its token ids.
    Documents are packed in input partition and row order, so shuffle or sort them first if the
    order matters.

    Null or empty text produces only the separator, and long text spans as many sequences as needed.
    Every row is packed, including duplicates and rows with a null id. Empty input returns no pieces,
    and other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    encoded = map_batches(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            to_utf8_bytes("text").alias("text"),
        ),
        partial(_encode_partition, tokenizer=tokenizer, separator_id=separator_id),
        "doc_id bigint, ids binary, doc_tokens bigint, place bigint",
    )
    encoded, metrics = materialize_observed(
        encoded.withColumn("part", F.spark_partition_id()), {"last_part": F.max("part")}
    )
    partition_offsets = broadcast_if_small(
        _compute_partition_offsets(encoded), (metrics["last_part"] or 0) + 1
    )
    with_offsets = encoded.join(partition_offsets, "part").withColumn(
        "place", F.col("place") + F.col("earlier")
    )
    return with_offsets.select(
        "doc_id", "doc_tokens", F.inline(_pieces(sequence_length))
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its `n_tokens`, `ids` and document `boundaries`.

    A short sequence is padded to full length unless its length is a power of two.
    """
    boundary_columns = ("offset", "length", "doc_id", "start")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*boundary_columns, "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            ids, (padded_length * TOKEN_ID_BYTES).cast("int"), F.lit(pack_ids([pad_id]))
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _compute_partition_offsets(encoded: DataFrame) -> DataFrame:
    """Compute each partition's token offset (`earlier`). The window has one row per partition."""
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    running_total = F.sum("total").over(Window.orderBy("part"))
    return totals.select("part", (running_total - F.col("total")).alias("earlier"))


def _pieces(sequence_length: int) -> Column:
    doc_start = F.col("place")
    doc_end = F.col("place") + F.col("doc_tokens")

    def build_piece(ids: Column, sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        piece_start = F.greatest(doc_start, sequence_start)
        start = piece_start - doc_start
        length = F.least(doc_end, sequence_start + sequence_length) - piece_start
        byte_range = (start * TOKEN_ID_BYTES + 1).cast("int"), (
            length * TOKEN_ID_BYTES
        ).cast("int")
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (piece_start - sequence_start).alias("offset"),
            F.substring(ids, *byte_range).alias("ids"),
        )

    sequence_id_bounds = (
        F.call_function("div", offset, F.lit(sequence_length))
        for offset in (doc_start, doc_end - 1)
    )
    sequence_ids = F.sequence(*sequence_id_bounds)
    # Bind to a lambda variable so a long document's ids are copied from the row once, not per piece.
    return F.transform(
        F.array("ids"), lambda ids: F.transform(sequence_ids, partial(build_piece, ids))
    )[0]


def _encode_partition(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast[str], separator_id: int
) -> Iterator[pa.RecordBatch]:
    encode = build_text_encoder(tokenizer.value)
    separator = pack_ids([separator_id])
    offset = 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            ids = [
                encode(text) + separator
                for text in batch["text"][row_slice].to_pylist()
            ]
            token_counts = np.fromiter(map(len, ids), np.int64) // TOKEN_ID_BYTES
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "ids": pa.array(ids, pa.binary()),
                    "doc_tokens": token_counts,
                    "place": offset + np.cumsum(token_counts) - token_counts,
                }
            )
            offset += token_counts.sum()
