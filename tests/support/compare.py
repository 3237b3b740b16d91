"""Helpers for comparing query results against reference SQL run in DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(data_dir: str, statement: str, **tables: pa.Table) -> pa.Table:
    """Run a SQL statement over the Parquet tables in `data_dir` and any named Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def to_multiset(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, ignoring: tuple[str, ...] = ()
) -> None:
    """Assert equal column names, order and types, and equal rows (unordered, counting duplicates)."""
    actual = actual.drop_columns(list(ignoring))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}; "
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


def assert_ids_preserved(
    table: pa.Table, id_column: str, prior_column: str = "prior_id"
) -> None:
    """Assert that IDs are unique, existing IDs are unchanged and new IDs exceed all prior IDs."""
    id_pairs = list(zip(table[id_column].to_pylist(), table[prior_column].to_pylist()))
    max_prior_id = max(prior_id for _, prior_id in id_pairs if prior_id is not None)
    assert len({row_id for row_id, _ in id_pairs}) == len(id_pairs)
    assert all(
        row_id > max_prior_id if prior_id is None else row_id == prior_id
        for row_id, prior_id in id_pairs
    )
