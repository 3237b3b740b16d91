"""Test SimHash and BK-tree search against a reference implementation and all-pairs comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm.bit_buckets import refine_mask, find_candidate_buckets
from tallyloom.llm.bk_tree import BKTree, build_parent_indices, hamming_distance
from tallyloom.llm.queries import simhash_near_duplicates
from tallyloom.llm.simhash import drop_near_duplicates, fingerprint_components
from tests.llm.corpus import (
    edge_case_document_rows,
    make_documents,
    sort_nulls_first,
    generate_text,
)
from tests.llm.graphs import reference_connected_components
from tests.support.running import values


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if hamming_distance(a, b) <= radius
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {value for _, value in doc_fingerprints}
    components = reference_connected_components(
        distinct_fingerprints, pairs_within_radius(distinct_fingerprints, 2)
    )
    min_doc_ids = {
        components[value]: doc_id
        for doc_id, value in sort_nulls_first(doc_fingerprints)[::-1]
        if doc_id is not None
    }
    return sort_nulls_first(
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in doc_fingerprints
    )


@given(
    st.lists(st.integers(-300, 300), min_size=1, unique=True), st.integers(-300, 300)
)
def test_bk_tree_radius_search_matches_brute_force(fingerprints, query):
    tree = BKTree(fingerprints, build_parent_indices(fingerprints))
    for radius in range(4):
        expected = [
            value for value in fingerprints if hamming_distance(value, query) <= radius
        ]
        assert sorted(tree.within(query, radius)) == sorted(expected)


@pytest.mark.parametrize("radius, broadcast_limit", [(0, 10**6), (2, 10**6), (3, 0)])
def test_small_shards_preserve_connected_components(
    spark, monkeypatch, radius, broadcast_limit
):
    monkeypatch.setattr("tallyloom.operators.joins.MAX_BROADCAST_KEYS", broadcast_limit)
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    for i in range(400):
        base_fingerprint = fingerprints[0] if i % 2 else rng.choice(fingerprints)
        fingerprints.append(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )

    components_df = fingerprint_components(fingerprints_df, radius, shard_size=8)

    edges = pairs_within_radius(fingerprints, radius)
    nodes = {value for edge in edges for value in edge}
    assert values(components_df) == sorted(
        reference_connected_components(nodes, edges).items()
    )


@given(st.sets(st.integers(0, 63), max_size=3))
def test_each_refinement_has_a_mask_excluding_all_differing_bits(differing_bits):
    mask = 0
    for _ in range(4):
        refined_masks = refine_mask(mask, radius=3)
        assert all(
            candidate != mask and candidate & mask == mask
            for candidate in refined_masks
        )
        mask, *_ = (
            candidate
            for candidate in refined_masks
            if not any(candidate >> bit & 1 for bit in differing_bits)
        )


def test_skewed_fingerprints_split_into_bounded_buckets_without_losing_pairs(
    spark, tmp_path
):
    fingerprints = [-value for value in random.Random(3).sample(range(1 << 16), 600)]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints * 2], "fingerprint long"
    )

    buckets_df = find_candidate_buckets(
        fingerprints_df, radius=2, shard_size=8, scratch=str(tmp_path)
    )

    buckets = defaultdict(list)
    for bucket, size, value in values(buckets_df, "bucket", "size", "fingerprint"):
        buckets[bucket, size].append(value)
    assert all(
        len(set(members)) == size <= 48 for (_, size), members in buckets.items()
    )
    matched_pairs = {
        frozenset(pair)
        for members in buckets.values()
        for pair in pairs_within_radius(members, 2)
    }
    assert matched_pairs == set(map(frozenset, pairs_within_radius(fingerprints, 2)))


def test_edge_case_groups_match_reference(spark, awkward_dir):
    assert values(simhash_near_duplicates(spark, awkward_dir)) == expected_groups(
        edge_case_document_rows()
    )


def test_sample_groups_match_reference(spark, sample_dir):
    rows = values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert values(simhash_near_duplicates(spark, sample_dir)) == expected_groups(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    long_text = generate_text(1, words=5000)
    expected_rows = [
        (None, generate_text(5)),
        (1, long_text),
        (3, generate_text(2)),
        (3, generate_text(3)),
        (4, None),
        (6, generate_text(4)),
    ]
    duplicate_rows = [
        (2, long_text + " More."),
        (3, generate_text(2)),
        (5, " "),
        (6, long_text),
        (None, long_text),
        (None, generate_text(5)),
    ]
    docs = make_documents(spark, duplicate_rows + expected_rows)

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "text", "row") == sort_nulls_first(
        (*row, "extra") for row in expected_rows
    )


def test_empty_table_returns_no_rows(spark, empty_dir):
    assert simhash_near_duplicates(spark, empty_dir).collect() == []
