"""Test that jump consistent hashing balances shards and minimizes key reassignment."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tallyloom.llm.queries import document_shards
from tallyloom.llm.sharding import jump_hash, build_shard_index, write_shards
from tests.llm.corpus import make_documents, sort_nulls_first
from tests.support.running import values

KEYS = np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)


def reference_jump_hash(key, shard_count):
    shard, next_shard = -1, 0
    while next_shard < shard_count:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shard_count", [1, 40, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shard_count):
    keys = [0, 2**64 - 1, *KEYS[:500].tolist()]
    actual = jump_hash(np.array(keys, np.uint64), shard_count)
    assert actual.tolist() == [reference_jump_hash(key, shard_count) for key in keys]


def test_adding_shards_moves_proportional_share_of_keys_to_new_shards_only():
    before = jump_hash(KEYS, 40)
    after = jump_hash(KEYS, 50)
    assert np.bincount(before) == pytest.approx(len(KEYS) / 40, rel=0.1)
    assert (after[before != after] >= 40).all()
    assert (before != after).mean() == pytest.approx(10 / 50, abs=0.01)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_rows_are_sharded_by_key_with_contiguous_slots(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for doc_id, text in values(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text"
    ):
        key = 42 if doc_id is None else xxhash.xxh64_intdigest(b"%d" % doc_id, 42)
        content = (text or "").encode()
        shards = (reference_jump_hash(key, 40), reference_jump_hash(key, 41))
        expected.append(
            (doc_id, len(content) + 16, zlib.crc32(content), "key", *shards)
        )

    index_df = document_shards(spark, folder)
    slots_by_shard = defaultdict(list)

    assert values(index_df.drop("slot")) == sort_nulls_first(expected)
    for shard, slot in values(index_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_written_shards_contain_full_rows_in_index_order(spark, tmp_path):
    docs = make_documents(spark, [(n * 37 % 101, f"text {n}") for n in range(101)])
    write_shards(docs, f"{tmp_path}/shards", 3)

    written_entries = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.read_table(file)["document"].to_pylist()
        ]
        assert list(rows[0]) == docs.columns
        written_entries += [
            (shard, slot, row["doc_id"]) for slot, row in enumerate(rows)
        ]
    assert written_entries == values(
        build_shard_index(docs, 3), "shard", "slot", "doc_id"
    )
