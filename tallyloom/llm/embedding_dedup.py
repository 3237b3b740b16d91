"""Embedding deduplication using random-hyperplane LSH, cosine similarity and connected components.

Exact duplicates are collapsed first. The remaining vectors are hashed into several tables by the
signs of their random projections (Charikar, 2002) and compared only within a bucket. Buckets are
prefiltered on 32-byte sketches of additional sign bits, so full vectors are shuffled only for
likely matches. Oversized buckets are split into blocks, and each pair of blocks (a tile) can run
in its own task. A tile emits a link count and a component root per vector, never the pairs.

The densest buckets also provide the centres for `cliques`. Links within a clique are counted
without pairwise comparison, so a cluster of near-duplicates takes time linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import fingerprint_columns
from tallyloom.llm.cliques import FRINGE, assign_clique, find_dense_bucket_centres
from tallyloom.llm.components import connected_components, find_component_roots
from tallyloom.llm.sign_hashing import SKETCH_BITS, SignHashing
from tallyloom.llm.vectors import to_scaled_matrix, group_by_length
from tallyloom.llm.workers import array_udf, map_batches
from tallyloom.operators.joins import broadcast_if_small, join_on_key, join_on_id
from tallyloom.storage.scratch import materialize, materialize_observed, scratch_folder

_BUCKET_KEYS = ["scope", "width", "table", "key"]


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    recall: float = 0.999,
    block_size: int = 1024,
) -> DataFrame:
    """Cluster rows (`vec_id`, `embedding`) by linking pairs with cosine similarity >= `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (number of other rows linked directly),
    `component_id` (smallest id in the component) and `kept` (whether the row has that id).
    Similarity is computed in double precision, and pairs below the threshold are never linked. A
    pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. If `within` is set, only rows with equal values in that column are compared.

    A row has no links if its id or `within` value is null, or if its vector is null, empty, zero
    or has a null or non-finite element. Vectors of different lengths are never linked. Duplicate
    rows link to each other. Empty input gives empty output, and other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        (F.col(within) if within else F.lit(0)).alias("scope"),
        F.col("embedding").alias("vector"),
    )
    is_valid = (
        F.isnotnull("vec_id") & F.isnotnull("scope") & _is_finite_nonzero("vector")
    )
    content_hash = fingerprint_columns(["scope", "vector"])
    hashing = SignHashing.for_recall(rows.count(), threshold, recall)
    signature_udf = array_udf(
        partial(_compute_signatures, hashing),
        "struct<keys: array<bigint>, sketch: binary>",
    )
    distinct_vectors = (
        rows.filter(is_valid)
        .groupBy(content_hash.alias("content"), "scope", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "signs": signature_udf("vector")}
        )
        .withColumn("width", F.size("vector"))
    )
    with scratch_folder(vectors.sparkSession) as scratch_dir:
        distinct_vectors = materialize(distinct_vectors, scratch_dir)
        clique_nodes, node_count = _find_nodes_near_centres(
            distinct_vectors, block_size, threshold, scratch_dir
        )
        cliques = broadcast_if_small(clique_nodes.select("node", "clique"), node_count)
        layouts = _plan_bucket_layouts(
            distinct_vectors, clique_nodes, block_size, scratch_dir
        )
        tiles = _build_tiles(
            distinct_vectors.join(cliques, "node", "left"), layouts, hashing
        )
        verify = partial(_verify_tiles, hashing=hashing, threshold=threshold)
        verified_links = map_batches(
            tiles, verify, "node bigint, root bigint, links bigint"
        )
        all_links = materialize(
            verified_links.union(_count_clique_links(clique_nodes)), scratch_dir
        )
        components = materialize(_resolve_components(distinct_vectors, all_links))

    # Key invalid rows by their id so that they do not skew the join into a single task.
    join_key = F.when(is_valid, content_hash).otherwise(fingerprint_columns(["vec_id"]))
    joined = join_on_key(
        rows.select("vec_id", join_key.alias("content")),
        components,
        ["content"],
        "left",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists(vector_col, lambda x: x != 0)


def _find_nodes_near_centres(
    vectors: DataFrame, dense_bucket_size: int, threshold: float, scratch_dir: str
) -> tuple[DataFrame, int]:
    """Return the nodes in a `clique` or on its fringe, without their vectors, and their count."""
    first_table = vectors.select(F.col("signs.keys")[0].alias("key"), "vector")
    clique = assign_clique(
        "vector",
        find_dense_bucket_centres(first_table, dense_bucket_size, threshold),
        threshold,
    )
    assignments = vectors.select(
        "node", "scope", "width", "copies", "signs", clique.alias("clique")
    )
    clique_nodes = assignments.filter(F.isnotnull("clique"))
    clique_nodes, metrics = materialize_observed(
        clique_nodes, {"n": F.count("*")}, scratch_dir
    )
    return clique_nodes, metrics["n"]


def _count_clique_links(clique_nodes: DataFrame) -> DataFrame:
    """Return each member's clique `root`, with the other members' total row count as `links`."""
    members = clique_nodes.filter(F.col("clique") != FRINGE)
    totals = members.groupBy("scope", "clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    link_count = (F.col("rows") - F.col("copies")).alias("links")
    return join_on_key(members, totals, ["scope", "clique"]).select(
        "node", "root", link_count
    )


def _plan_bucket_layouts(
    vectors: DataFrame, clique_nodes: DataFrame, block_size: int, scratch_dir: str
) -> DataFrame:
    """Compute block counts for buckets that do not use the default single-block layout.

    A bucket's `core` is its largest clique, if any. The core is split into `core_blocks`, which are
    never compared with each other, and the remaining nodes into `outer_blocks`. The core gets no
    blocks if no other node in the bucket is close enough to link to it.
    """
    bucket_sizes = _explode_hash_keys(vectors).groupBy(*_BUCKET_KEYS).count()
    clique_sizes = (
        _explode_hash_keys(clique_nodes)
        .groupBy(*_BUCKET_KEYS, "clique")
        .agg(F.count("*").alias("size"))
    )
    cores = clique_sizes.groupBy(*_BUCKET_KEYS).agg(
        F.max(F.when(F.col("clique") != FRINGE, F.struct("size", "clique"))).alias(
            "core"
        ),
        F.sum("size").alias("central"),
    )
    core_size = F.zeroifnull("core.size")
    is_core_isolated = core_size.eqNullSafe(F.col("central"))
    layouts = (
        bucket_sizes.join(cores, _BUCKET_KEYS, "left")
        .filter(is_core_isolated | (F.col("count") > block_size))
        .select(
            *_BUCKET_KEYS,
            F.col("core.clique").alias("core"),
            F.when(is_core_isolated, 0)
            .otherwise(F.ceil(core_size / block_size))
            .alias("core_blocks"),
            F.ceil((F.col("count") - core_size) / block_size).alias("outer_blocks"),
        )
    )
    layouts, metrics = materialize_observed(layouts, {"n": F.count("*")}, scratch_dir)
    return broadcast_if_small(layouts, metrics["n"])


def _build_tiles(
    vectors: DataFrame, layouts: DataFrame, hashing: SignHashing
) -> DataFrame:
    """Return one row per tile: `table`, `across` (whether it spans two blocks) and `members`."""
    candidates = vectors.join(
        _find_candidate_nodes(_assign_blocks(vectors, layouts), hashing), "node"
    )
    block = F.col("block")
    other_block = F.col("other")
    clique = F.coalesce("clique", F.lit(FRINGE)).alias("clique")
    member = F.struct(
        "node", "copies", clique, "vector", (block <= other_block).alias("is_left")
    )
    return (
        _assign_blocks(candidates, layouts)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .groupBy(
            *_BUCKET_KEYS,
            F.least(block, other_block).alias("left"),
            F.greatest(block, other_block).alias("right"),
        )
        .agg(F.collect_list(member).alias("members"))
        .filter(F.size("members") > 1)
        .select("table", (F.col("left") != F.col("right")).alias("across"), "members")
    )


def _assign_blocks(vectors: DataFrame, layouts: DataFrame) -> DataFrame:
    """Hash each bucket entry to a `block`, one of the bucket's `blocks`.

    The entry must be compared against the bucket's first `partners` blocks.
    """
    outer_blocks = F.coalesce("outer_blocks", F.lit(1))
    core_blocks = F.zeroifnull("core_blocks")
    in_core = F.coalesce(F.col("clique") == F.col("core"), F.lit(False))
    node_hash = F.xxhash64("node")
    block = F.when(in_core, outer_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    partner_blocks = F.when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks)
    return (
        join_on_key(_explode_hash_keys(vectors), layouts, _BUCKET_KEYS, "left")
        .filter(~in_core | (core_blocks > 0))
        .withColumns(
            {
                "block": block,
                "blocks": outer_blocks + core_blocks,
                "partners": partner_blocks,
            }
        )
    )


def _explode_hash_keys(vectors: DataFrame) -> DataFrame:
    return vectors.select("*", F.posexplode("signs.keys").alias("table", "key"))


def _find_candidate_nodes(entries: DataFrame, hashing: SignHashing) -> DataFrame:
    """Return each `node` whose bucket contains a similar sketch or is too large to prefilter."""

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            sketch_bytes = b"".join(members.field("sketch").to_pylist())
            sketches = np.frombuffer(sketch_bytes, np.int64).reshape(len(members), -1)
            masks = [
                hashing.has_partner(sketches[bucket])
                for bucket in _iter_list_slices(batch["members"])
            ]
            yield pa.record_batch({"node": members.field("node")}).filter(
                np.concatenate(masks)
            )

    buckets = (
        entries.filter("blocks = 1")
        .groupBy(F.xxhash64(*_BUCKET_KEYS))
        .agg(F.collect_list(F.struct("node", "signs.sketch")).alias("members"))
        .filter(F.size("members") > 1)
    )
    candidates = map_batches(buckets.select("members"), filter_by_sketch, "node bigint")
    return candidates.union(entries.filter("blocks > 1").select("node")).distinct()


def _resolve_components(vectors: DataFrame, links: DataFrame) -> DataFrame:
    """Return the `n_links` and `component_id` shared by all rows with each `content` hash."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("node", "root").toDF("a", "b"))
    nodes = join_on_id(vectors.drop("scope", "vector"), components, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    component_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_on_id(
        join_on_id(nodes, link_counts, "node", "left"), component_ids, "component"
    ).select(
        "content",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )


def _compute_signatures(hashing: SignHashing, vectors: pa.ListArray) -> pa.Array:
    keys = np.empty((len(vectors), hashing.tables), np.int64)
    sketches = np.empty((len(vectors), SKETCH_BITS // 64), np.int64)
    for indices, matrix in group_by_length(vectors):
        keys[indices], sketches[indices] = hashing.keys(matrix), hashing.sketches(
            matrix
        )
    fields = pa.array(list(keys)), pa.array(
        map(np.ndarray.tobytes, sketches), pa.binary()
    )
    return pa.StructArray.from_arrays(fields, ["keys", "sketch"])


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], hashing: SignHashing, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each tile, yield every linked node's local `root` and matching row count (`links`)."""
    for batch in batches:
        members = batch["members"].flatten()
        nodes, copies, cliques, is_left = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("node", "copies", "clique", "is_left")
        )
        tables = batch["table"].to_pylist()
        cross_block_flags = batch["across"].to_pylist()
        roots = nodes.copy()
        link_counts = np.zeros(len(nodes), np.int64)
        for tile, table_index, is_cross_block in zip(
            _iter_list_slices(batch["members"]), tables, cross_block_flags
        ):
            vectors = to_scaled_matrix(members.field("vector")[tile])
            src, dst = _find_similar_pairs(
                vectors, is_left[tile] if is_cross_block else None, threshold
            )
            src, dst = _exclude_intra_clique_pairs(cliques[tile], src, dst)
            if len(src):
                src, dst = _deduplicate_pairs_across_tables(
                    table_index, hashing.keys(vectors), src, dst
                )
                np.add.at(link_counts[tile], src, copies[tile][dst])
                np.add.at(link_counts[tile], dst, copies[tile][src])
                roots[tile] = nodes[tile][find_component_roots(len(vectors), src, dst)]
        yield pa.record_batch(
            {"node": nodes, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _find_similar_pairs(
    vectors: np.ndarray, is_left: np.ndarray | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique index pairs with cosine similarity >= `threshold`.

    If `is_left` is given, only pairs between the left and right blocks are considered.
    """
    if is_left is None:
        left = right = np.arange(len(vectors))
    else:
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(~is_left)
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    src, dst = np.nonzero(np.triu(is_similar, 1) if is_left is None else is_similar)
    return left[src], right[dst]


def _exclude_intra_clique_pairs(
    cliques: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs within the same clique, whose links are counted separately."""
    keep_mask = (cliques[src] != cliques[dst]) | (cliques[src] == FRINGE)
    return src[keep_mask], dst[keep_mask]


def _deduplicate_pairs_across_tables(
    table_index: int, keys: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collide in an earlier hash table, so that each link is counted once."""
    for table_keys in keys.T[:table_index]:
        keep_mask = table_keys[src] != table_keys[dst]
        src, dst = src[keep_mask], dst[keep_mask]
    return src, dst


def _iter_list_slices(lists: pa.ListArray) -> Iterator[slice]:
    """Return each list's slice of the flattened array."""
    end_offsets = np.cumsum(lists.value_lengths().to_numpy()).tolist()
    return (slice(start, end) for start, end in pairwise([0, *end_offsets]))
