"""Helpers for running this package's code on executors, over Arrow batches with bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyloom.storage.files import Files
from tallyloom.storage.scratch import new_scratch_path

# Texts are processed in slices of about this size, or one at a time if they are longer.
SLICE_BYTES = 2 << 20


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to bytes so Python can scan it without decoding. Null becomes empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def sanitize_text(column: str) -> Column:
    """Make a text column safe for Arrow: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def array_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an Arrow array."""

    def apply_to_arrays(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    _distribute_package(SparkSession.active())
    return F.arrow_udf(apply_to_arrays, return_type)


def sliced_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Like `array_udf`, but `function` receives a few megabytes of its first argument at a time."""

    def apply_to_slices(*arrays: pa.Array) -> pa.Array:
        results = [
            function(*(array[rows] for array in arrays))
            for rows in slice_by_bytes(arrays[0])
        ]
        return pa.concat_arrays(results)

    return array_udf(apply_to_slices, return_type)


def text_udf(
    function: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that takes a row's text and any additional column values."""
    arrow_type = ddl_to_arrow_type(return_type)

    def apply_to_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return sliced_udf(apply_to_rows, return_type)


def map_batches(
    df: DataFrame, function: Callable[..., Iterator], schema: str
) -> DataFrame:
    """Distribute this package to the executors and apply `function` with `mapInArrow`."""
    _distribute_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Split the array into consecutive row ranges of about `SLICE_BYTES` each."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


class BoundedCache(dict):
    """Memoizes `compute` for short keys, evicting all entries when full.

    Unlike with a cached function, a hit costs just one dict lookup, which matters in per-word loops.
    """

    def __init__(self, compute: Callable, capacity: int, max_key_length: int = 48):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest_key = max_key_length

    def __missing__(self, key: Sequence) -> object:
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value


@lru_cache(maxsize=1)
def _distribute_package(spark: SparkSession) -> None:
    """Send the library's code to the executors, so that it need not be installed on them."""
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_files(resources.files(package), package):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark)}.zip"
    Files(spark, path).create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_module_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
