"""Find large cliques of near-identical vectors, to count their edges without enumerating pairs.

Angular distance obeys the triangle inequality. Vectors within half the threshold angle of a centre
therefore all match each other, and none of them matches a vector more than 1.5 times that angle
from the centre. One exact cosine similarity per vector is enough to check both conditions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.vectors import group_by_length, l2_normalize
from tallyloom.llm.workers import array_udf

# Label for vectors close enough to a centre to match clique members, but not necessarily all.
FRINGE = -1
# Capped because centres are broadcast. Groups too small to get one are compared pairwise.
MAX_CENTRES = 1024
# Well above the floating-point error of a cosine, so rounding never decides a match.
_MARGIN = 1e-9


def find_dense_bucket_centres(
    vectors: DataFrame, crowd: int, threshold: float
) -> list[np.ndarray]:
    """Return unit-length centres of the largest buckets with over `crowd` (`key`, `vector`) rows.

    A group can span several buckets, so a centre that matches an earlier one is skipped.
    """
    vectors = vectors.select("key", F.size("vector").alias("width"), "vector")
    sizes = vectors.groupBy("key", "width").count().filter(F.col("count") > crowd)
    largest_first = [F.desc("count"), "key", "width"]
    dense_buckets = F.broadcast(sizes.orderBy(*largest_first).limit(MAX_CENTRES))
    sums = (
        vectors.join(dense_buckets, ["key", "width"])
        .withColumn("scale", F.array_max(F.transform("vector", lambda x: F.abs(x))))
        .select(
            "count", "key", "width", "scale", F.posexplode("vector").alias("axis", "x")
        )
        .groupBy("count", "key", "width", "axis")
        .agg(F.sum(F.col("x") / F.col("scale")).alias("x"))
        .groupBy("count", "key", "width")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "x")))["x"].alias("direction")
        )
    )
    centres: list[np.ndarray] = []
    for *_, direction in sorted(sums.collect(), reverse=True):
        centre = l2_normalize(np.array(direction))
        if all(
            len(other) != len(centre) or other @ centre < threshold for other in centres
        ):
            centres.append(centre)
    return centres


def assign_clique(
    vector_column: str, centres: list[np.ndarray], threshold: float
) -> Column:
    """Return each vector's clique index, `FRINGE` if only near a clique, or null if far from all."""
    if not centres:
        return F.lit(None).cast("int")
    centres_broadcast = SparkSession.active().sparkContext.broadcast(centres)
    angle = math.acos(threshold)

    def assign_batch(vectors: pa.Array) -> pa.Array:
        nearest = np.zeros(len(vectors), np.int32)
        max_cosine = np.full(len(vectors), -1.0)
        for row_indices, matrix in group_by_length(vectors):
            centre_indices = np.flatnonzero(
                [len(centre) == matrix.shape[1] for centre in centres_broadcast.value]
            )
            if len(centre_indices):
                cosines = (
                    l2_normalize(matrix)
                    @ np.array([centres_broadcast.value[i] for i in centre_indices]).T
                )
                nearest[row_indices], max_cosine[row_indices] = centre_indices[
                    cosines.argmax(axis=1)
                ], cosines.max(axis=1)
        nearest[max_cosine < math.cos(angle / 2) + _MARGIN] = FRINGE
        return pa.array(nearest, mask=max_cosine < math.cos(1.5 * angle) - _MARGIN)

    return array_udf(assign_batch, "int")(vector_column)
