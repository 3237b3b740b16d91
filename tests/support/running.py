"""Test helpers for running queries and collecting their results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(
    spark: SparkSession, data_dir: str, queries
) -> dict[Callable, Future]:
    """Run queries in a thread pool. A failed query raises only in the test that reads its result."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            q: pool.submit(lambda q: q(spark, data_dir).toArrow(), q) for q in queries
        }
    return futures


def values(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect the given expressions (all columns by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.selectExpr(*(expressions or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after its last batch."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


@contextmanager
def override_conf(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
