"""Tests for reading sources from the catalog and keeping published tables up to date."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from tallyloom.plans.nightly import run_nightly
from tallyloom.quality.publication import profile_published_tables
from tallyloom.schemas import CUSTOMER_REPORT, LOAD_DATES
from tallyloom.sources.orders import SOURCE1, SOURCES, read_source_rows
from tallyloom.sources.tables import SchemaMismatch, table_path
from tallyloom.storage.layer import Layer
from tests.support.marketplace import craftsman, customer, order, product, write_tables
from tests.support.running import values


def test_published_tables_reflect_each_nightly_run_from_catalog_and_path_sources(
    spark, tmp_path
):
    def run_and_query_report(day, buyer, publish):
        orders = [order(day, craftsman(1), product(1), buyer, on=f"2024-0{day}-01")]
        data_dir = write_tables(tmp_path / str(day), src1_orders_wide=orders)
        locations = {
            t.name: table_path(data_dir, t) for source in SOURCES for t in source.tables
        }
        spark.read.parquet(locations["src1_orders_wide"]).write.saveAsTable(
            f"orders_of_day_{day}"
        )
        locations["src1_orders_wide"] = f"default.orders_of_day_{day}"
        roots = f"{tmp_path}/warehouse", f"{tmp_path}/marts"
        run = run_nightly(
            spark, locations, *roots, datetime(2024, 3, day, 3), publish=publish
        )
        report = spark.sql("SELECT * FROM marts.customer_report_datamart")
        assert values(report) == values(run.marts.read(CUSTOMER_REPORT))
        return values(report, "report_period", "customer_address")

    assert run_and_query_report(1, customer(1), publish=True) == [
        ("2024-01", "1 Test Lane")
    ]
    updated_rows = run_and_query_report(
        2, customer(1, address="New Place"), publish=False
    )

    assert updated_rows == [("2024-01", "New Place"), ("2024-02", "New Place")]
    assert values(
        profile_published_tables(spark), "table_name", "row_count", "done_orders"
    ) == [
        ("dwh.d_craftsman", 1, None),
        ("dwh.d_customer", 1, None),
        ("dwh.d_product", 1, None),
        ("dwh.f_order", 2, 2),
        ("marts.customer_report_datamart", 2, 2),
        ("marts.load_dates_customer_report_datamart", 2, None),
    ]


def test_publish_renames_conflicting_table_and_preserves_its_rows(spark, tmp_path):
    spark.sql("CREATE NAMESPACE taken")
    spark.range(3).write.saveAsTable("taken.dates")
    layer = Layer(spark, str(tmp_path))
    layer.create(LOAD_DATES)
    layer.publish({"taken.dates": LOAD_DATES})
    assert spark.table("taken.dates").count() == 3

    layer.commit()

    assert spark.table("taken.dates").dtypes == list(LOAD_DATES.columns.items())
    names = sorted(table.name for table in spark.catalog.listTables("taken", "dates*"))
    assert [spark.table(f"taken.{name}").count() for name in names] == [0, 3]


@pytest.mark.parametrize(
    "locations, error",
    [
        ({}, ValueError),
        ({"src1_orders_wide": "no_such_table"}, AnalysisException),
        ({"src1_orders_wide": "too_narrow"}, SchemaMismatch),
    ],
)
def test_missing_source_or_schema_mismatch_raises(spark, locations, error):
    spark.range(1).toDF("order_id").createOrReplaceTempView("too_narrow")
    with pytest.raises(error):
        read_source_rows(spark, locations, [SOURCE1])
