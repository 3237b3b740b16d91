"""Test streaming jobs with late, duplicate and out-of-order rows, restarting between batches."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tallyloom import schemas
from tallyloom.marts import sql
from tallyloom.marts.customer_report import CUSTOMER_MART
from tallyloom.sources.streams import build_streaming_session
from tallyloom.storage.layer import Layer
from tallyloom.streaming.jobs import STREAMS, start_stream
from tallyloom.streaming.sink import Sink
from tests.support.compare import assert_tables_equal, run_sql
from tests.support.marketplace import (
    craftsman,
    customer,
    write_stream_file,
    order,
    product,
    write_tables,
)
from tests.support.running import values

SELLER = craftsman(1)
NAMELESS = craftsman(2, name=None)
TOY = product(1)
ANNA = customer(1)
BORIS = customer(2)
DIMENSIONS = {
    "d_craftsman": [SELLER, NAMELESS],
    "d_product": [TOY],
    "d_customer": [ANNA, BORIS],
}


def make_order(order_id, buyer=ANNA, **overrides):
    return order(order_id, SELLER, TOY, buyer, **overrides)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that runs a job on one new batch per input table and returns its layer."""
    initial_dir = write_tables(
        tmp_path / "given", f_order=[make_order(1, days=9)], **DIMENSIONS
    )
    sink = Sink(spark, str(tmp_path / "out"), initial=initial_dir)

    def run_job(job, *batches):
        for table, rows in zip(STREAMS[job][0], batches):
            write_stream_file(tmp_path / "inbox", table, rows)
        start_stream(
            job, str(tmp_path / "inbox"), sink, state_partitions=2
        ).awaitTermination()
        return sink.layer()

    return run_job


@pytest.mark.parametrize(
    "published", [False, True], ids=["before commit", "after commit"]
)
def test_staging_writes_exactly_once_after_failure(feed, monkeypatch, published):
    original_commit = Layer.commit

    def fail_commit(layer):
        if published:
            original_commit(layer)
        raise OSError("a failure made up for the test")

    empty_address_row, null_address_row = (
        make_order(2, customer(2, address=address)) for address in ("", None)
    )
    null_key_row = make_order(3, customer(3, email=None))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Layer, "commit", fail_commit)
        feed(
            "source_staging",
            [make_order(1), make_order(1), empty_address_row, null_key_row],
        )

    staging = feed("source_staging", [make_order(1), null_address_row, null_key_row])

    staged = values(
        staging.read(schemas.STREAMED_SOURCE_ROWS), "order_id", "customer_address"
    )
    assert staged == [(1, "1 Test Lane"), (2, None), (2, "")]
    quarantined = values(
        staging.read(schemas.STREAMED_NULL_KEY_ROWS), "order_id", "null_columns"
    )
    assert quarantined == [(3, "customer_email")]


@pytest.mark.parametrize(
    "job, table",
    [
        ("source_staging", schemas.STREAMED_SOURCE_ROWS),
        ("external_orders", schemas.STAGED_SOURCE_ROWS),
        ("customer_upsert", schemas.D_CUSTOMER),
        ("customer_report", schemas.CUSTOMER_REPORT),
    ],
)
def test_small_late_batch_writes_only_changed_row(spark, feed, job, table):
    initial_layer = feed(
        job, [make_order(n, on=f"2024-0{n}-01") for n in range(1, 6)], [ANNA, BORIS]
    )

    updated_layer = feed(
        job, [make_order(9, customer(2, address="New Place"), on="2024-02-02")], []
    )

    added_dirs = set(updated_layer.folders(table)) - set(initial_layer.folders(table))
    assert set(initial_layer.folders(table)) <= set(updated_layer.folders(table))
    assert (
        updated_layer.patch_rows(table)
        + sum(spark.read.parquet(path).count() for path in added_dirs)
        == 1
    )


def test_external_orders_join_customers_regardless_of_arrival_order(feed):
    updated_customer = customer(1, address="New Place")
    feed(
        "external_orders",
        [make_order(1), make_order(2, BORIS), make_order(3, customer(9))],
        [ANNA],
    )
    staging = feed(
        "external_orders",
        [make_order(1), make_order(4)],
        [BORIS, ANNA, updated_customer],
    )
    assert values(
        staging.read(schemas.STAGED_SOURCE_ROWS), "order_id", "customer_address"
    ) == [
        (1, "1 Test Lane"),
        (1, "New Place"),
        (2, "2 Test Lane"),
        (4, "1 Test Lane"),
        (4, "New Place"),
    ]


def test_late_order_does_not_overwrite_newer_address(feed):
    newer_orders = [
        make_order(n, customer(n, address="New Place"), on="2024-06-01") for n in (1, 3)
    ]
    older_orders = [make_order(n, customer(n), on="2024-05-01") for n in (1, 3)]
    columns = ("customer_id", "customer_address", "year(load_dttm) > 2024")

    before = values(
        feed("customer_upsert", newer_orders).read(schemas.D_CUSTOMER), *columns
    )
    after = values(
        feed("customer_upsert", older_orders).read(schemas.D_CUSTOMER), *columns
    )

    assert [row[1:] for row in before] == [
        ("New Place", True),
        ("2 Test Lane", False),
        ("New Place", True),
    ]
    assert after == before


def test_late_order_state_does_not_overwrite_newer_streamed_state(feed):
    march_kwargs = {"on": "2024-03-01", "buyer": BORIS}
    first_batch = [
        make_order(7, status="delivery"),
        make_order(8, status="created", **march_kwargs),
    ]
    second_batch = [
        make_order(7, status="created"),
        make_order(8, days=2, **march_kwargs),
        make_order(9, customer(9)),
    ]

    ids = values(feed("order_upsert", first_batch).read(schemas.F_ORDER), "order_id")
    warehouse = feed("order_upsert", second_batch)

    actual = values(warehouse.read(schemas.F_ORDER), "order_id", "order_status")
    assert actual == [(1, "delivery"), (*ids[1], "done")]
    assert values(warehouse.read(schemas.UNRESOLVED_ORDERS), "source_order_id") == [
        (9,)
    ]


def test_streaming_report_matches_full_build_and_preserves_ids(feed, tmp_path):
    first_batch = [
        make_order(5, days=1, on="2024-02-01"),
        order(6, NAMELESS, TOY, BORIS),
    ]
    late_batch = [
        make_order(1, days=4, on="2024-02-02"),
        make_order(2),
        make_order(3, BORIS),
    ]
    key_columns = ("id", "customer_id", "report_period")

    marts = feed("customer_report", first_batch)
    assert values(marts.read(CUSTOMER_MART.rejects), "bad_columns") == [("top_master",)]
    initial_keys = values(CUSTOMER_MART.stored_rows(marts), *key_columns)
    report_df = feed("customer_report", late_batch).read(schemas.CUSTOMER_REPORT)

    full_data_dir = write_tables(
        tmp_path / "whole", f_order=first_batch + late_batch, **DIMENSIONS
    )
    expected = run_sql(full_data_dir, sql.CUSTOMER_REPORT).drop_columns("id")
    assert_tables_equal(report_df.toArrow(), expected, ignoring=("id",))
    assert set(initial_keys) < set(values(report_df, *key_columns))


def test_load_activity_includes_late_rows_in_daily_and_rolling_weekly_counts(feed):
    def make_loaded_order(order_id, day, *time_parts, **overrides):
        return make_order(
            order_id, stamp=datetime(2024, 5, day, *time_parts), **overrides
        )

    feed(
        "load_activity",
        [make_loaded_order(1, 7, 23, 59, 59), make_loaded_order(2, 8, status=None)],
    )
    monitors = feed(
        "load_activity",
        [
            make_loaded_order(3, 1, on="2023-01-01"),
            make_loaded_order(4, 7, status="Done"),
        ],
    )
    assert values(monitors.read(schemas.LOAD_ACTIVITY)) == [
        (date(2024, 5, 1), 1, 1, 0, date(2023, 1, 1), 1),
        (date(2024, 5, 7), 2, 1, 1, date(2024, 1, 1), 3),
        (date(2024, 5, 8), 1, 0, 0, date(2024, 1, 1), 3),
    ]


def test_orders_become_overdue_by_event_time_and_are_cleared_permanently(feed):
    def run_overdue_batch(*rows):
        overdue_df = feed("overdue_orders", list(rows)).read(schemas.OVERDUE_ORDERS)
        return values(overdue_df, "order_id", "order_status", "age_days")

    assert run_overdue_batch(
        make_order(1, status="created"),
        make_order(2, on="2024-01-02", status="delivery"),
        make_order(3, status=None),
        make_order(4, on="2024-02-01"),
    ) == [(1, "created", 31)]
    assert run_overdue_batch(
        make_order(1, days=40, status="delivery"),
        make_order(3, status="created"),
        make_order(5, on="2024-02-02"),
    ) == [(2, "delivery", 31)]


def test_sink_rejects_stale_batch_id_after_checkpoint_loss(spark, tmp_path):
    sink = Sink(spark, str(tmp_path))
    for batch_id in range(2):
        sink.commit_batch("job", batch_id, spark.range(1), lambda layer, batch_df: None)
    with pytest.raises(RuntimeError, match="batch 1"):
        sink.commit_batch("job", 0, spark.range(1), lambda layer, batch_df: None)


def test_streaming_session_inherits_conf_after_repeated_get_or_create(spark):
    SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    timezone_key = "spark.sql.session.timeZone"
    partitions_key = "spark.sql.shuffle.partitions"

    session = build_streaming_session(spark, state_partitions=3)

    assert session.conf.get(timezone_key) == spark.conf.get(timezone_key)
    assert (session.conf.get(partitions_key), spark.conf.get(partitions_key)) == (
        "3",
        "8",
    )
