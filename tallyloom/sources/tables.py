"""Read input tables from Parquet files or the catalog using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyloom.concurrency import parallel_map
from tallyloom.schemas import Table, to_ddl

# Either a directory containing each table as `<name>.parquet`, or a mapping of table name to
# location. A location containing a slash is a path; anything else is a catalog table name.
Locations = str | Mapping[str, str]


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def table_path(base_dir: str, table: Table) -> str:
    """Return the path of the table's Parquet file or directory."""
    return f"{base_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, locations: Locations, table: Table) -> DataFrame:
    """Read the declared columns. Jobs that write the result also call `validate_table_schemas`."""
    location = _resolve_location(locations, table)
    if "/" in location:
        return spark.read.schema(to_ddl(table.columns)).parquet(location)
    return spark.table(location).select(*table.columns)


def validate_table_schemas(
    spark: SparkSession, locations: Locations, tables: Iterable[Table]
) -> None:
    """Raise `SchemaMismatch` unless each stored table has all its declared columns and types.

    Reading with an explicit schema silently fills missing columns with nulls, which a load would
    then write over valid values.
    """

    def validate_table(table: Table) -> None:
        location = _resolve_location(locations, table)
        stored_df = (
            spark.read.parquet(location) if "/" in location else spark.table(location)
        )
        require_columns(dict(stored_df.dtypes), table, location)

    parallel_map(spark, validate_table, tables)


def require_columns(actual_types: dict[str, str], table: Table, location: str) -> None:
    """Raise unless `actual_types` has the declared columns and types. Extra columns are allowed."""
    errors = [
        (
            f"{name} is {actual_types[name]}, not {expected_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in table.columns.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaMismatch(f"{table.name} in {location}: {'; '.join(errors)}")


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer prune joins and unions that use it."""
    return spark.createDataFrame([], to_ddl(table.columns)).limit(0)


def _resolve_location(locations: Locations, table: Table) -> str:
    if isinstance(locations, str):
        return table_path(locations, table)
    if table.name not in locations:
        raise ValueError(f"no path or table name is given for {table.name}")
    return locations[table.name]
