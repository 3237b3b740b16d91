"""Test table writes, commits and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloom.operators.constraints import ConstraintViolation
from tallyloom.schemas import Table
from tallyloom.sources.tables import SchemaMismatch
from tallyloom.storage.commits import ConcurrentCommit
from tallyloom.storage.layer import Layer
from tallyloom.storage.scratch import (
    materialize_observed,
    scratch_folder,
    get_checkpoint_dir,
)
from tests.support.running import values

COLUMNS = {"id": "bigint", "report_period": "string"}
MONTHLY_TABLE = Table("monthly", COLUMNS, "id", required=tuple(COLUMNS), monthly=True)
UNPARTITIONED_TABLE = Table("plain", COLUMNS, "id")


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path))


def reopen_layer(layer):
    return Layer(layer.spark, layer.root)


def rows(spark, *ids):
    """Build a DataFrame of the given IDs, using the tens digit as the month (31 is in March)."""
    period_expr = "'2024-0' || (id div 10) AS report_period"
    return (
        spark.range(0, 100, 1, 1)
        .filter(f"id IN {(*ids, -1, -1)}")
        .selectExpr("id", period_expr)
    )


def test_commits_are_atomic_for_readers(spark, layer):
    layer.overwrite(UNPARTITIONED_TABLE, rows(spark, 11))
    layer.commit()
    snapshot_df = reopen_layer(layer).read(UNPARTITIONED_TABLE)
    layer.overwrite(UNPARTITIONED_TABLE, rows(spark, 12))
    layer.overwrite(MONTHLY_TABLE, rows(spark, 13))
    assert values(reopen_layer(layer).read(UNPARTITIONED_TABLE), "id") == [(11,)]
    assert not reopen_layer(layer).exists(MONTHLY_TABLE)

    layer.commit()

    assert values(reopen_layer(layer).read(UNPARTITIONED_TABLE), "id") == [(12,)]
    assert reopen_layer(layer).exists(MONTHLY_TABLE)
    assert values(snapshot_df, "id") == [(11,)]


def test_partition_overwrite_preserves_files_of_other_months(spark, layer):
    layer.overwrite(MONTHLY_TABLE, rows(spark, 11, 21, 39))
    layer.commit()
    january_dir, *other_dirs = layer.folders(MONTHLY_TABLE)

    layer.overwrite(MONTHLY_TABLE, rows(spark, 22), months=["2024-02", "2024-03"])
    layer.commit()

    assert values(layer.read(MONTHLY_TABLE)) == [(11, "2024-01"), (22, "2024-02")]
    assert layer.folders(MONTHLY_TABLE, ["2024-01"]) == [january_dir]
    assert pq.read_table(january_dir, columns=["id"]).to_pydict() == {"id": [11]}
    assert reopen_layer(layer).last_id(MONTHLY_TABLE) == 39
    assert layer.superseded_folders() == other_dirs
    assert layer.superseded_folders(keep_commits=2) == []
    assert all(Path(path).exists() for path in other_dirs)


def test_append_split_routes_null_condition_to_second_table(spark, layer):
    condition = F.expr("nullif(id, 21) < 30")
    write_result = layer.append_split(
        rows(spark, 11, 21, 31), condition, MONTHLY_TABLE, UNPARTITIONED_TABLE
    )
    assert write_result.row_counts == {MONTHLY_TABLE: 1, UNPARTITIONED_TABLE: 2}
    assert values(layer.read(UNPARTITIONED_TABLE)) == [(21, "2024-02"), (31, "2024-03")]


def test_clustered_table_files_are_sorted(spark, layer):
    clustered_table = Table("clustered", COLUMNS, clustered_by="id")
    descending_df = rows(spark, 11, 12, 13, 31).selectExpr(
        "100 - id AS id", "report_period"
    )
    layer.append_split(
        descending_df, F.expr("id > 70"), clustered_table, UNPARTITIONED_TABLE
    )
    assert pq.read_table(*layer.folders(clustered_table))["id"].to_pylist() == [
        87,
        88,
        89,
    ]


def test_empty_write_creates_empty_table(spark, layer):
    layer.overwrite(MONTHLY_TABLE, rows(spark))
    assert layer.is_empty(MONTHLY_TABLE)
    assert layer.read(MONTHLY_TABLE).dtypes == list(COLUMNS.items())


def test_append_rejects_constraint_violations_and_schema_mismatches(spark, layer):
    with pytest.raises(ConstraintViolation):
        layer.append(
            MONTHLY_TABLE,
            rows(spark, 11).selectExpr("bigint(NULL) AS id", "report_period"),
        )
    with pytest.raises(
        SchemaMismatch, match="id is int, not bigint; report_period is missing"
    ):
        layer.append(MONTHLY_TABLE, rows(spark, 11).selectExpr("int(id) AS id"))
    assert not layer.holds(MONTHLY_TABLE)


def test_concurrent_commit_is_rejected(layer):
    concurrent_writer = reopen_layer(layer)
    layer.commit()
    with pytest.raises(ConcurrentCommit):
        concurrent_writer.commit()


def test_reopened_layer_loads_latest_version(layer):
    for version in range(10):
        assert reopen_layer(layer).version == version
        layer.commit()


def test_appends_over_limit_are_compacted_into_one_directory(spark, layer, monkeypatch):
    monkeypatch.setattr("tallyloom.storage.layer.MAX_APPENDS", 2)
    for row_id in (11, 12, 13):
        write_result = layer.append(UNPARTITIONED_TABLE, rows(spark, row_id))
    assert len(layer.folders(UNPARTITIONED_TABLE)) == 1
    assert values(layer.read(UNPARTITIONED_TABLE), "id") == [(11,), (12,), (13,)]
    assert values(write_result.read(), "id") == [(13,)]


def test_compaction_of_small_appends_skips_large_directory(spark, layer, monkeypatch):
    monkeypatch.setattr("tallyloom.storage.layer.MAX_APPENDS", 3)
    layer.append(
        UNPARTITIONED_TABLE,
        spark.range(100, 50_000).selectExpr("id", "'2024-01' AS report_period"),
    )
    (large_dir,) = layer.folders(UNPARTITIONED_TABLE)
    for row_id in range(11, 19):
        layer.append(UNPARTITIONED_TABLE, rows(spark, row_id))
    assert (
        large_dir in layer.folders(UNPARTITIONED_TABLE)
        and len(layer.folders(UNPARTITIONED_TABLE)) <= 3
    )
    assert layer.read(UNPARTITIONED_TABLE).count() == 49_908


def test_reads_return_latest_patch_before_and_after_compaction(spark, layer):
    table = Table(
        "noted", COLUMNS | {"note": "string"}, "id", tuple(COLUMNS), monthly=True
    )

    def make_df_with_note(note, *ids):
        return rows(spark, *ids).withColumn("note", F.lit(note))

    layer.overwrite(table, make_df_with_note("base", 11, 21, 22, 31))
    base_dirs = layer.folders(table)
    layer.patch(
        table, make_df_with_note("first", 21, 31, 41), deleted=F.expr("id = 21")
    )
    layer.patch(table, make_df_with_note("second", 21, 31), deleted=F.expr("id = 31"))
    layer.publish({"patched.rows": table})
    layer.commit()
    expected = [(11, "base"), (21, "second"), (22, "base"), (41, "first")]

    assert (layer.folders(table), layer.last_id(table)) == (base_dirs, 41)
    assert values(reopen_layer(layer).read(table), "id", "note") == expected
    assert values(spark.table("patched.rows"), "id", "note") == expected
    assert values(layer.read(table, ["2024-02"]), "id", "note") == expected[1:3]

    assert layer.fold_patches(table) == 5

    assert values(layer.read(table), "id", "note") == expected
    assert (layer.folders(table, ["2024-01"]), layer.patch_rows(table)) == (
        base_dirs[:1],
        0,
    )


def test_discard_unused_only_deletes_directories_written_by_same_instance(spark, layer):
    layer.overwrite(UNPARTITIONED_TABLE, rows(spark, 11))
    layer.commit()
    reopened_layer, written_dirs = reopen_layer(layer), []
    for row_id in (12, 13):
        reopened_layer.overwrite(UNPARTITIONED_TABLE, rows(spark, row_id))
        reopened_layer.commit()
        written_dirs += reopened_layer.folders(UNPARTITIONED_TABLE)

    assert reopened_layer.discard_unused() == layer.folders(UNPARTITIONED_TABLE)
    assert [Path(path).exists() for path in written_dirs] == [False, True]


def test_scratch_folder_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch_folder(spark) as scratch_dir:
        df, metrics = materialize_observed(
            rows(spark, 11, 12), {"total": F.sum("id")}, scratch_dir
        )
        assert Path(scratch_dir).parent == checkpoint_dir
        assert (df.count(), metrics) == (2, {"total": 23})
    assert set(checkpoint_dir.iterdir()) == existing_paths


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
