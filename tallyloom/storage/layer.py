"""Atomic commits for Parquet tables, so that readers never see a partial write.

Spark only ever writes to new folders. A small versioned JSON manifest then lists the folders that
make up each table, and creating that manifest is the commit::

    <root>/_commits/0000000007.json
    <root>/data/write=w3f9.../dataset=d_customer/month=all/part-*.parquet
    <root>/data/write=wa01.../dataset=f_order/month=2024-11/part-*.parquet

A job that fails before it commits has no visible effect. A monthly table reuses the folders of
untouched partitions, and a job that changes only a few rows can `patch` them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.schemas import Table, to_ddl
from tallyloom.sources.tables import (
    empty_table,
    read_table,
    require_columns,
    table_path,
)
from tallyloom.storage.commits import Commits
from tallyloom.storage.files import Files
from tallyloom.storage.months import (
    WHOLE_TABLE,
    repartition_by_month,
    in_months,
    month_partition,
)
from tallyloom.storage.patches import patch_table, apply_patches, apply_patches_sql
from tallyloom.storage.views import files_sql, replace_view
from tallyloom.storage.writer import partition_folder, write_tables

# Small folders are compacted once a month partition has more folders than this.
MAX_APPENDS = 64


@dataclass(frozen=True)
class WriteResult:
    """The result of one write. `read` returns only the written rows, with all stored columns."""

    row_counts: dict[Table, int]
    metrics: dict
    read: Callable[[], DataFrame]


class Layer:
    """A set of tables under one root, such as the warehouse or the marts, as of its last commit.

    Writes are visible through this instance immediately, and to other readers atomically on
    `commit`. A table that was never written here is read from `<initial>/<name>.parquet`, which
    is never modified; `initial` defaults to the root, so a folder of plain Parquet tables is also
    a valid layer. Only one job at a time may write to a layer, with one thread per table.
    """

    def __init__(self, spark: SparkSession, root: str, initial: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark, self.root)
        self._commits = Commits(self._files, self.root)
        self.version = self._commits.latest_version()
        self._manifest = self._commits.read(self.version)
        self._manifest.initial = initial or self._manifest.initial
        self._frames: dict[tuple[str, ...], DataFrame] = {}

    @property
    def initial(self) -> str:
        """The folder containing the layer's initial tables."""
        return self._manifest.initial or self.root

    @property
    def properties(self) -> dict:
        """Job metadata, such as progress markers, committed atomically with the tables."""
        return self._manifest.properties

    @property
    def tables(self) -> list[Table]:
        """All tables written to this layer."""
        return list(self._manifest.definitions.values())

    def holds(self, table: Table) -> bool:
        """Return whether the table was written to this layer, ignoring the initial folder."""
        return table.name in self._manifest.definitions

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in the layer or in its initial folder."""
        path = table_path(self.initial, table)
        return self.holds(table) or Files(self.spark, path).exists(path)

    def is_empty(self, table: Table) -> bool:
        """Return whether the table is in the manifest and has no rows. Reads no data."""
        return (
            self.holds(table) and not self.folders(table) and not self.patch_rows(table)
        )

    def patch_rows(self, table: Table) -> int:
        """Return the number of rows patched since the last full overwrite or `fold_patches`."""
        return self._manifest.patch_rows.get(table.name, 0)

    def definition(self, table: Table) -> Table:
        """Return the table's stored schema and constraints."""
        return self._manifest.definitions[table.name]

    def folders(self, table: Table, months: Collection[str] | None = None) -> list[str]:
        """List the table's Parquet folders, excluding patches, optionally for only `months`."""
        return [
            self._path(folder)
            for month, folders in sorted(self._manifest.folders[table.name].items())
            if months is None or month in months
            for folder in folders
        ]

    def read(self, table: Table, months: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or only the given YYYY-MM partitions of a monthly table.

        Later writes do not affect the returned DataFrame, so it can safely be used as their input.
        """
        if not self.holds(table):
            initial_df = read_table(self.spark, self.initial, table)
            return (
                initial_df
                if months is None
                else initial_df.filter(in_months(table, months))
            )
        require_columns(self.definition(table).columns, table, self.root)
        base_df = self._read_folders(table, self.folders(table, months))
        if not self.patch_rows(table):
            return base_df
        patches_df = self.read(patch_table(table))
        if months is not None:
            patches_df = patches_df.filter(in_months(table, months))
        return apply_patches(table, base_df, patches_df, self.patch_rows(table))

    def last_id(self, table: Table) -> int:
        """Return the highest id ever written or reserved, used to prevent id reuse."""
        return self._manifest.last_ids.get(table.name, 0)

    def reserve_ids(self, table: Table, max_id: int | None) -> None:
        """Mark ids up to and including `max_id` as used."""
        self._manifest.last_ids[table.name] = max(self.last_id(table), max_id or 0)

    def create(self, table: Table) -> None:
        """Create or truncate the table and reset its id sequence."""
        self.clear(table)
        self._manifest.last_ids.pop(table.name, None)

    def create_if_missing(self, *tables: Table) -> None:
        """Create an empty table for each of `tables` that is not yet in the manifest."""
        for table in tables:
            if not self.holds(table):
                self.clear(table)

    def clear(self, table: Table, months: Collection[str] | None = None) -> None:
        """Truncate the table, or the given month partitions, without deleting data files."""
        retained_folders = {}
        if months is None:
            self._forget_patches(table)
        else:
            self.fold_patches(table)
            folders = self._manifest.folders[table.name]
            retained_folders = {
                month: folders[month] for month in folders if month not in months
            }
        self._manifest.definitions[table.name] = table
        self._manifest.folders[table.name] = retained_folders

    def append(
        self,
        table: Table,
        df: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        extra_columns: Sequence[str] = (),
    ) -> WriteResult:
        """Append rows, computing the aggregates in `metrics` during the write.

        Each task writes one file per month; use `repartition_by_month` to minimize the file count.
        `extra_columns` are also stored, but are only visible through `WriteResult.read`.
        """
        dtypes = dict(df.dtypes)
        require_columns(dtypes, table, "the rows to write")
        columns = table.columns | {name: dtypes[name] for name in extra_columns}
        routed_df = df.withColumn("dataset", F.lit(table.name))
        return self._write(routed_df, [table], columns, metrics or {})

    def overwrite(
        self, table: Table, df: DataFrame, months: Collection[str] | None = None
    ) -> WriteResult:
        """Overwrite the table, or the given month partitions, with `df`."""
        self.clear(table, months)
        return self.append(table, repartition_by_month(df, table))

    def append_split(
        self,
        df: DataFrame,
        condition: Column,
        table: Table,
        fallback_table: Table,
        metrics: Mapping[str, Column] | None = None,
    ) -> WriteResult:
        """Append rows that match `condition` to `table` and the rest to `fallback_table`."""
        for target in (table, fallback_table):
            require_columns(dict(df.dtypes), target, "the rows to write")
        routed_df = df.withColumn(
            "dataset", F.when(condition, table.name).otherwise(fallback_table.name)
        )
        columns = table.columns | fallback_table.columns
        return self._write(routed_df, [table, fallback_table], columns, metrics or {})

    def patch(self, table: Table, df: DataFrame, deleted: Column | None = None) -> None:
        """Upsert rows by primary key, or delete them where `deleted` is true.

        Only these rows are written. The table must be in the manifest, and a row must not change
        its month partition.
        """
        previous_count = self.patch_rows(table)
        patches = patch_table(self.definition(table))
        metadata_columns = {
            "patch": F.lit(previous_count).cast("bigint"),
            "deleted": F.lit(False) if deleted is None else deleted,
        }
        write_result = self.append(patches, df.withColumns(metadata_columns))
        self._manifest.patch_rows[table.name] = (
            previous_count + write_result.row_counts[patches]
        )
        self.reserve_ids(table, self.last_id(patches))

    def fold_patches(self, table: Table) -> int:
        """Rewrite patched partitions so reads are plain scans. Return the patch row count."""
        patch_row_count = self.patch_rows(table)
        if patch_row_count:
            months_df = self.read(patch_table(table)).select(
                F.collect_set(month_partition(table))
            )
            months = months_df.first()[0]
            merged_df = self.read(table, months)
            self._forget_patches(table)
            self.overwrite(table, merged_df, months)
        return patch_row_count

    def publish(self, views: Mapping[str, Table]) -> None:
        """Expose tables as SQL views named `<namespace>.<view>`, starting with the next commit."""
        self._manifest.views |= views

    def commit(self) -> None:
        """Commit all pending writes and point the views at the new version."""
        self._commits.write(self.version + 1, self._manifest)
        self.version += 1
        for name, table in self._manifest.views.items():
            replace_view(self.spark, name, self._sql(table))

    def discard_unused(self) -> list[str]:
        """Delete the unreferenced folders written by this instance.

        Return the remaining unreferenced folders, left by earlier commits or uncommitted jobs.
        """
        data_dir = self._files.absolute(self._path(""))
        referenced = self._manifest.all_folders()
        existing = {
            path.removeprefix(f"{data_dir}/")
            for path in self._files.matching(f"{data_dir}/*/*/*")
        }
        unreferenced = [self._path(folder) for folder in sorted(existing - referenced)]
        for folder in unreferenced:
            self._files.remove_if_own(folder)
        return list(filter(self._files.exists, unreferenced))

    def superseded_folders(self, keep_commits: int = 1) -> list[str]:
        """List the folders referenced only by commits older than the last `keep_commits`.

        The library never deletes files from an earlier run; pass these to the storage system's
        cleanup once no reader can still be using an older commit.
        """
        last_versions = {
            folder: version
            for version in range(1, self.version + 1)
            for folder in self._commits.read(version).all_folders()
        }
        cutoff = self.version - max(keep_commits, 1)
        return sorted(
            self._path(folder)
            for folder in last_versions
            if last_versions[folder] <= cutoff
        )

    def _write(
        self,
        df: DataFrame,
        tables: Sequence[Table],
        columns: dict[str, str],
        metrics: Mapping[str, Column],
    ) -> WriteResult:
        write_dir = f"write=w{uuid.uuid4().hex}"
        self._files.make_folder(self._path(write_dir))
        table_stats, metric_values = write_tables(
            df, tables, list(columns), self._path(write_dir), metrics
        )

        self.create_if_missing(*tables)
        paths = []
        for table, stats in table_stats.items():
            if stats["rows"]:
                self.reserve_ids(table, stats.get("last_id"))
                paths += self._add_folders(
                    table, write_dir, stats.get("months", [WHOLE_TABLE])
                )
                self._compact(table)
        row_counts = {table: stats["rows"] for table, stats in table_stats.items()}
        return WriteResult(
            row_counts,
            metric_values,
            lambda: self._read_folders(Table(write_dir, columns), paths),
        )

    def _add_folders(
        self, table: Table, write_dir: str, months: Sequence[str]
    ) -> list[str]:
        new_folders = {
            month: partition_folder(write_dir, table, month) for month in months
        }
        for month, folder in new_folders.items():
            self._manifest.folders[table.name].setdefault(month, []).append(folder)
        return [self._path(folder) for folder in new_folders.values()]

    def _compact(self, table: Table) -> None:
        for folders in list(self._manifest.folders[table.name].values()):
            if len(folders) <= MAX_APPENDS:
                continue
            small_folders = _select_folders_to_compact(
                {name: self._files.size(self._path(name)) for name in folders}
            )
            if small_folders:
                folders[:] = [
                    folder for folder in folders if folder not in small_folders
                ]
                self.append(
                    table,
                    self._read_folders(table, list(map(self._path, small_folders))),
                )

    def _forget_patches(self, table: Table) -> None:
        manifest = self._manifest
        manifest.patch_rows.pop(table.name, None)
        for entries in (manifest.definitions, manifest.folders, manifest.last_ids):
            entries.pop(patch_table(table).name, None)

    def _sql(self, table: Table) -> str:
        """Build the view SQL equivalent to `read` for the current snapshot."""
        if not self.holds(table):
            path = table_path(self.initial, table)
            return files_sql(table, Files(self.spark, path).absolute(path))
        data_dir = self._path("")
        folder_names = ",".join(
            folder.removeprefix(data_dir) for folder in self.folders(table)
        )
        base_sql = files_sql(
            table,
            (
                f"{self._files.absolute(data_dir)}/{{{folder_names}}}"
                if folder_names
                else None
            ),
        )
        if not self.patch_rows(table):
            return base_sql
        return apply_patches_sql(table, base_sql, self._sql(patch_table(table)))

    def _read_folders(self, table: Table, paths: list[str]) -> DataFrame:
        """Read folders, memoizing the DataFrame and its file listing as folders are immutable."""
        if not paths:
            return empty_table(self.spark, table)
        cache_key = (table.name, *paths)
        if cache_key not in self._frames:
            reader = self.spark.read.schema(to_ddl(table.columns | {"month": "string"}))
            df = reader.option("basePath", self._path("")).parquet(*paths)
            if table.monthly:
                # Use the partition column so that filters on report_period prune partitions.
                df = df.withColumn("report_period", F.col("month"))
            self._frames[cache_key] = df.selectExpr(*table.columns)
        return self._frames[cache_key]

    def _path(self, folder: str) -> str:
        return f"{self.root}/data/{folder}"


def _select_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select the most folders, smallest first, such that none is larger than the rest combined.

    A row is only rewritten into a folder at least twice as large, so at most log n times.
    """
    folders = sorted(sizes, key=sizes.get)
    cumulative_sizes = accumulate(sizes[folder] for folder in folders)
    prefix_lengths = [
        i + 1
        for i, total in enumerate(cumulative_sizes)
        if 2 * sizes[folders[i]] <= total
    ]
    return folders[: max(prefix_lengths, default=0)]
