"""Profile the published tables by querying them by name, as SQL users would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.marts.customer_report import CUSTOMER_MART
from tallyloom.marts.mart import get_mart_views
from tallyloom.operators.joins import union_all
from tallyloom.warehouse.load import star_views

# SQL aggregates that count done orders, keyed by the column each one requires.
_DONE_ORDER_AGGREGATES = {
    "order_status": "count_if(order_status = 'done')",
    "count_order_done": "coalesce(sum(count_order_done), 0)",
}


def profile_published_tables(spark: SparkSession) -> DataFrame:
    """Return the columns, row counts and freshness of each warehouse and customer report view."""
    return union_all(
        _profile_table(spark, name)
        for name in star_views() | get_mart_views(CUSTOMER_MART)
    )


def _profile_table(spark: SparkSession, name: str) -> DataFrame:
    columns = spark.table(name).columns
    last_load_expr = "max(load_dttm)" if "load_dttm" in columns else "NULL"
    done_count_expr = next(
        (expr for column, expr in _DONE_ORDER_AGGREGATES.items() if column in columns),
        "NULL",
    )
    return spark.sql(
        f"""SELECT '{name}' AS table_name, '{",".join(columns)}' AS column_list,
                   count(*) AS row_count, count(DISTINCT {columns[0]}) AS distinct_ids,
                   date({last_load_expr}) AS last_load_date, bigint({done_count_expr}) AS done_orders
            FROM {name}"""
    )
