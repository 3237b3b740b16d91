"""Single-pass Parquet writes to a table and optional quarantine table, with constraint checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns, all_not_null
from tallyloom.operators.constraints import ConstraintViolation
from tallyloom.schemas import Table
from tallyloom.storage.months import WHOLE_TABLE, month_partition
from tallyloom.storage.scratch import COMPRESSION, observe_metrics


def partition_folder(path: str, table: Table, month: str) -> str:
    """Return the partition folder under `path` for the given table and month."""
    return f"{path}/dataset={table.name}/month={month}"


def write_tables(
    rows: DataFrame,
    tables: Sequence[Table],
    columns: Sequence[str],
    path: str,
    metrics: Mapping[str, Column],
) -> tuple[dict[Table, dict], dict]:
    """Write the `columns` of each row to the table named by its `dataset` column.

    `path` must be an empty folder. Return each table's statistics (`rows`, `months` and `last_id`,
    where applicable) and the values of `metrics`, all computed during the write. Raise
    `ConstraintViolation` if a required column contains a null.
    """
    table_filters = {table: F.col("dataset") == table.name for table in tables}
    month = F.coalesce(
        *(F.when(table_filters[table], month_partition(table)) for table in tables)
    )
    stats_exprs = {
        table.name: _build_statistics(table, table_filters[table]) for table in tables
    }
    rows, observation = observe_metrics(
        rows.withColumn("month", month), {**stats_exprs, **metrics}
    )
    partition_columns = ["dataset", "month"]
    if tables[0].clustered_by:
        rows = rows.sortWithinPartitions(*partition_columns, tables[0].clustered_by)

    if len(tables) > 1 or tables[0].monthly:
        output_df = rows.selectExpr(*columns, *partition_columns)
        output_df.write.parquet(
            path, "append", partitionBy=partition_columns, compression=COMPRESSION
        )
    else:
        # Write directly to the single partition folder to avoid the sort that partitionBy adds.
        folder = partition_folder(path, tables[0], WHOLE_TABLE)
        rows.selectExpr(*columns).write.parquet(folder, compression=COMPRESSION)

    metric_values = observation.get
    table_stats = {table: metric_values.pop(table.name).asDict() for table in tables}
    for table, stats in table_stats.items():
        if incomplete_count := stats.get("incomplete"):
            raise ConstraintViolation(
                f"{table.name}: {incomplete_count} rows lack a required value"
            )
    return table_stats, metric_values


def _build_statistics(table: Table, table_filter: Column) -> Column:
    fields = {"rows": F.count_if(table_filter)}
    if table.monthly:
        fields["months"] = F.collect_set(F.when(table_filter, F.col("month")))
    if table.primary_key:
        fields["last_id"] = F.max(table.primary_key)
    if table.required:
        fields["incomplete"] = F.count_if(table_filter & ~all_not_null(table.required))
    return F.struct(*alias_columns(fields))
