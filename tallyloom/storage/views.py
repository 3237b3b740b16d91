"""Catalog views that give stable names to tables whose folders change with every commit."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyloom.schemas import Table
from tallyloom.storage.files import unique_name


def files_sql(table: Table, path_glob: str | None) -> str:
    """Build SQL for the table's columns in the Parquet files at `path_glob`; None gives no rows."""
    if path_glob is None:
        null_columns = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
        )
        return f"SELECT {', '.join(null_columns)} LIMIT 0"
    return (
        f"SELECT {', '.join(table.columns)} FROM parquet.{_quote_identifier(path_glob)}"
    )


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace the view `<namespace>.<view>`, creating the namespace if it is missing.

    An existing view is updated atomically. An existing table with the same name is renamed with a
    suffix instead of being dropped, which would delete a managed table's files.
    """
    namespace, _, view = name.rpartition(".")
    namespace = ".".join(map(_quote_identifier, namespace.split(".")))
    name = f"{namespace}.{_quote_identifier(view)}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "VIEW":
            spark.sql(f"ALTER VIEW {name} AS {query}")
            return
        spark.sql(
            f"ALTER TABLE {name} RENAME TO {namespace}.{_quote_identifier(unique_name(view))}"
        )
    spark.sql(f"CREATE VIEW {name} AS {query}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
