"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.entities import CUSTOMER
from tallyloom.functions.dates import date_literal
from tallyloom.functions.money import total_or_zero
from tallyloom.sources.star import StarSchema
from tallyloom.storage.scratch import materialize_observed

# Centroid coordinates follow this order, so sorting centroids orders the segments by value.
FEATURE_COLUMNS = ("value", "frequency", "recency")
# Squared distance below which a point is treated as equal to a centroid.
_DISTANCE_EPSILON = 1e-18

Centroids = list[list[float]]


def customer_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each customer with an order to a segment, numbered by ascending turnover."""
    metrics = {"today": F.max("last_order_date")}
    metrics |= {
        name: F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS
    }
    customers, observed = materialize_observed(
        _compute_rfm_features(StarSchema.read(spark, data_dir)), metrics
    )

    scaled_df = customers.withColumns(
        {name: _standardise(name, *observed[name]) for name in FEATURE_COLUMNS}
    )
    centroids = (
        _fit_centroids(scaled_df, num_segments, seed)
        if observed["today"]
        else [[0.0] * len(FEATURE_COLUMNS)]
    )
    distances = _squared_distances(sorted(centroids))
    return scaled_df.select(
        "customer_id",
        "count_order",
        "turnover",
        F.datediff(date_literal(observed["today"]), "last_order_date").alias(
            "recency_days"
        ),
        (F.array_position(distances, F.array_min(distances)) - 1)
        .cast("int")
        .alias("segment"),
    )


def _compute_rfm_features(star: StarSchema) -> DataFrame:
    """Compute each customer's order totals and unscaled `FEATURE_COLUMNS`."""
    totals = (
        star.orders(without=CUSTOMER)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("count_order"),
            total_or_zero(F.sum("product_price")).alias("turnover"),
            F.max("order_created_date").alias("last_order_date"),
        )
    )
    return star.known(totals, CUSTOMER).withColumns(
        {
            "value": F.log1p(F.greatest("turnover", F.lit(0))),
            "frequency": F.log1p("count_order"),
            # Once standardised, the negated last order date equals the days since that order.
            "recency": -F.unix_date("last_order_date").cast("double"),
        }
    )


def _standardise(column: str, mean: float | None, stddev: float | None) -> Column:
    return (F.col(column) - mean) / stddev if stddev else F.lit(0.0)


def _squared_distances(centroids: Centroids) -> Column:
    """Return an array column with a row's squared distance to each centroid."""
    features = [F.col(name) for name in FEATURE_COLUMNS]
    return F.array(
        [
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        ]
    )


def _fit_centroids(scaled_df: DataFrame, num_clusters: int, seed: int) -> Centroids:
    """Fit k-means, adding the farthest points as centroids if it returns fewer than requested."""
    vectors = scaled_df.select(
        array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features")
    )
    model = KMeans(k=num_clusters, seed=seed, tol=0.02, maxIter=40).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while len(centroids) < num_clusters:
        distances = scaled_df.select(
            F.array_min(_squared_distances(centroids)).alias("gap"), *FEATURE_COLUMNS
        )
        max_distance, *farthest_point = distances.orderBy(
            "gap", *FEATURE_COLUMNS, ascending=False
        ).first()
        if max_distance < _DISTANCE_EPSILON:
            break
        centroids.append(farthest_point)
    return centroids
