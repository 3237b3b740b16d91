"""Tests that approximate aggregations match exact results within their error bounds."""

import pytest

from tallyloom.analytics.fulfilment import approx_customer_median_days
from tallyloom.analytics.revenue import approx_active_customers
from tallyloom.analytics.sql import REVENUE_ROLLUP
from tallyloom.quality.profile import find_frequent_keys
from tallyloom.quality.queries import approx_source_profile
from tallyloom.sources.orders import SOURCES
from tallyloom.sources.sql import STAR_ORDERS
from tests.support.compare import to_multiset, run_sql
from tests.support.marketplace import craftsman, customer, order, product, write_tables
from tests.support.running import values


def close_to(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_active_customers_matches_distinct_count_at_every_rollup_level(
    spark, sample_dir
):
    columns = "level, period, product_type, count_order, count_customer"
    exact = run_sql(
        sample_dir, f"SELECT {columns} FROM ({REVENUE_ROLLUP}) WHERE level <> 'type'"
    )
    estimates = values(approx_active_customers(spark, sample_dir))
    assert {row[:4]: row[4] for row in estimates} == {
        row[:4]: close_to(row[4]) for row in to_multiset(exact)
    }


def test_approx_monthly_medians_are_within_rank_error(spark, odd_dir, tmp_path):
    dim_rows = craftsman(-1), product(-1), customer(-1)
    bulk_orders = [order(-n, *dim_rows, days=n * 7919 % 3001) for n in range(1, 60_001)]
    dimensions = dict(
        zip(("d_craftsman", "d_product", "d_customer"), ([row] for row in dim_rows))
    )
    data_dir = write_tables(tmp_path, odd_dir, f_order=bulk_orders, **dimensions)
    query = f"""
    WITH {STAR_ORDERS}
    SELECT customer_id, report_period
    FROM star_orders FULL JOIN found USING (customer_id, report_period)
    GROUP BY customer_id, report_period, count_order, count_completed, median_days
    HAVING count(order_id) IS DISTINCT FROM count_order OR count(diff_order_date) <> count_completed
        OR (median_days IS NULL) <> (count_completed = 0)
        OR count(*) FILTER (diff_order_date < median_days) > 0.51 * count_completed
        OR count(*) FILTER (diff_order_date > median_days) > 0.51 * count_completed"""
    estimates = approx_customer_median_days(spark, data_dir).toArrow()
    assert run_sql(data_dir, query, found=estimates).to_pylist() == []


def test_approx_source_profile_matches_exact_statistics(spark, odd_dir):
    expected = {}
    for table in (table for source in SOURCES for table in source.tables):
        for name, column in run_sql(odd_dir, f"FROM {table.name}").to_pydict().items():
            non_null = [value for value in column if value is not None]
            string_stats = (None, None)
            if table.columns[name] == "string":
                string_stats = sum(not text.strip(" ") for text in non_null), max(
                    map(len, non_null)
                )
            null_count = len(column) - len(non_null)
            expected[table.name, name] = (
                len(column),
                null_count,
                *string_stats,
                close_to(len(set(non_null))),
            )
    assert {
        row[:2]: row[2:] for row in values(approx_source_profile(spark, odd_dir))
    } == expected


def test_finds_frequent_keys_across_partitions_in_long_tailed_data(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 750 THEN -2 WHEN id > 99700 THEN -3 ELSE id END"
    df = spark.range(0, 100_000, 1, 5).selectExpr("id", f"{key_expr} AS key")
    assert values(find_frequent_keys(df, ["id", "key"], share=0.005)) == [
        ("key", -2, 500, 100_000),
        ("key", -1, 33_334, 100_000),
    ]
