"""Near-duplicate text detection using SimHash fingerprints and sharded BK-trees.

Querying every tree with every fingerprint would take quadratic time, so `bit_buckets` first groups
fingerprints so that every pair of neighbours shares a bucket. Each bucket is split into a few
bounded-size shards with one tree each, and a fingerprint is looked up only in the trees of its own
buckets. The search is exact: it finds every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.bit_buckets import find_candidate_buckets
from tallyloom.llm.bk_tree import BKTree, build_parent_indices
from tallyloom.llm.components import connected_components, contract_edges
from tallyloom.llm.workers import array_udf, map_batches, text_udf, to_utf8_bytes
from tallyloom.operators.joins import broadcast_if_small, join_on_id
from tallyloom.storage.scratch import materialize, materialize_observed, scratch_folder

SHARD_SIZE = 1024
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000
_LINK_BATCH_SIZE = 100_000


def simhash(text_column: str = "text", shingle_words: int = 3) -> Column:
    """Compute a text's bigint fingerprint as the strict bitwise majority of its shingles' XXH64.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are weighted by frequency.
    A text with too few words forms a single shingle, and null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return text_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "bigint"
    )(to_utf8_bytes(text_column))


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Cluster documents transitively where fingerprints differ in at most `max_distance` bits.

    Returns one row per input row: `doc_id`, `fingerprint` and `component_id`, the smallest id in
    its component. Texts are never truncated. Null and blank texts have fingerprint 0 and are matched
    like any others. Duplicate rows are preserved, and `component_id` is null only if all ids in the
    component are null. Empty input returns no rows, and other columns are ignored.
    """
    return _assign_components(docs, shingle_words, max_distance, shard_size).drop(
        "component"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep one row per component of `simhash_components`, with all its columns.

    The row with the smallest id is kept, with nulls last and ties broken by the smallest text.
    Exact duplicates therefore reduce to one row, as do all null and blank texts. Text is shuffled
    only if there are too many ids to remove for a broadcast join.
    """
    clustered = materialize(
        _assign_components(docs, shingle_words, max_distance, shard_size)
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    id_stats = clustered.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or(is_canonical).alias("leads")
    )
    duplicate_ids, observed = materialize_observed(
        id_stats.filter("rows > 1 OR NOT leads"),
        {"ids": F.count("*"), "shared": F.count_if("leads")},
    )
    same_id = docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids, observed["ids"]), same_id, "left_anti"
    )
    if not observed["shared"]:
        return unique_docs

    # An id shared by several rows does not identify the row to keep, so disambiguate by text.
    shared_ids = broadcast_if_small(duplicate_ids.filter("leads"), observed["shared"])
    candidates = docs.join(shared_ids, same_id, "left_semi").select(
        F.struct("*").alias("row"), simhash("text", shingle_words).alias("own")
    )
    canonical_keys = clustered.filter(is_canonical).distinct()
    join_condition = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.expr(
        "own = fingerprint"
    )
    first_by_text = F.min_by("row", to_utf8_bytes("row.text")).alias("row")
    deduplicated = (
        candidates.join(canonical_keys, join_condition)
        .groupBy("component")
        .agg(first_by_text)
    )
    return unique_docs.union(deduplicated.select("row.*"))


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return each `fingerprint` that has a neighbour within `max_distance`, with its `component`.

    A component is identified by its smallest fingerprint.
    """
    if not 0 <= max_distance <= 14:
        raise ValueError("max_distance must lie between 0 and 14 bits")
    with scratch_folder(fingerprints.sparkSession) as scratch:
        trees, observed = materialize_observed(
            _build_shard_trees(
                find_candidate_buckets(fingerprints, max_distance, shard_size, scratch),
                shard_size,
            ),
            {"nodes": F.zeroifnull(F.sum(F.size("members")))},
            scratch,
        )
        # Edges are undirected, so each shard queries only its own tree and those of later shards.
        target_shard = F.explode(F.sequence("shard", F.col("shards") - 1)).alias(
            "shard"
        )
        queries = trees.select(
            "bucket", target_shard, F.col("members").alias("queries")
        )
        searches = queries.join(
            broadcast_if_small(trees, observed["nodes"]), ["bucket", "shard"]
        )
        search = partial(_search_trees, radius=max_distance)
        edges = map_batches(
            searches.select("queries", "members", "parents"),
            search,
            "a bigint, b bigint",
        )
        return connected_components(edges).toDF("fingerprint", "component")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    components = fingerprint_components(fingerprints, max_distance, shard_size)
    members = join_on_id(fingerprints, components, "fingerprint", "left")
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_on_id(members, component_ids, "component")


def _build_shard_trees(entries: DataFrame, shard_size: int) -> DataFrame:
    """Build one BK-tree per `bucket` and `shard`, stored as `members` and `parents` arrays."""
    return (
        entries.withColumn("shards", F.ceil(F.col("size") / shard_size))
        .groupBy(
            "bucket",
            "shards",
            F.pmod(F.xxhash64("fingerprint"), "shards").alias("shard"),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .withColumn("parents", array_udf(_build_parent_arrays, "array<int>")("members"))
    )


def _build_parent_arrays(shards: pa.Array) -> pa.Array:
    return pa.array(
        [build_parent_indices(members.as_py()) for members in shards],
        pa.list_(pa.int32()),
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of edges, contracted to one per fingerprint while preserving connectivity."""
    edges = (edge for batch in batches for edge in _iter_neighbour_pairs(batch, radius))
    while len(
        edge_batch := np.fromiter(islice(edges, _LINK_BATCH_SIZE), (np.int64, 2))
    ):
        yield pa.record_batch(
            list(contract_edges(edge_batch[:, 0], edge_batch[:, 1])), ["a", "b"]
        )


def _iter_neighbour_pairs(
    batch: pa.RecordBatch, radius: int
) -> Iterator[tuple[int, int]]:
    for queries, members, parents in zip(*batch.columns):
        tree = BKTree(members.as_py(), parents.as_py())
        for query in queries.as_py():
            yield from (
                (query, neighbour)
                for neighbour in tree.within(query, radius)
                if neighbour != query
            )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
