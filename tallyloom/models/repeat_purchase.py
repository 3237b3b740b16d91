"""Logistic regression for the probability that a customer orders again within three months.

Training features are computed as of one horizon (three months) before the cutoff and labelled by
whether the customer ordered in that horizon. The model then scores histories as of the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.defaults import REPEAT_PURCHASE_CUTOFF
from tallyloom.entities import CUSTOMER
from tallyloom.functions.columns import stack_rows
from tallyloom.functions.dates import date_literal
from tallyloom.sources.star import StarSchema
from tallyloom.storage.scratch import materialize_observed

HORIZON_MONTHS = 3


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = REPEAT_PURCHASE_CUTOFF
) -> DataFrame:
    """Return each customer's repeat purchase probability at the cutoff and the actual outcome."""
    is_training = F.col("is_example")
    metrics = {
        "examples": F.count_if(is_training),
        "returned": F.count_if(is_training & F.col("ordered_again")),
    }
    customers, observed = materialize_observed(
        build_customer_histories(StarSchema.read(spark, data_dir), cutoff), metrics
    )
    if 0 < observed["returned"] < observed["examples"]:
        probability = train(customers.filter(is_training))
    else:
        # Training needs both classes; fall back to the Laplace-smoothed base rate.
        probability = F.lit((observed["returned"] + 1) / (observed["examples"] + 2))
    return customers.filter(~is_training).select(
        "customer_id", "prior_orders", probability.alias("probability"), "ordered_again"
    )


def build_customer_histories(star: StarSchema, cutoff: date) -> DataFrame:
    """Aggregate each customer's orders as of the cutoff and one horizon earlier (`is_example`).

    Visits count distinct order dates rather than orders, so one large basket is a single visit.
    """
    cutoff_date = date_literal(cutoff)
    horizons = [
        (F.lit(True), F.add_months(cutoff_date, -HORIZON_MONTHS), cutoff_date),
        (F.lit(False), cutoff_date, F.add_months(cutoff_date, HORIZON_MONTHS)),
    ]
    age_days = F.datediff("horizon_start", "order_created_date")
    is_past = age_days > 0
    histories = (
        star.orders(without=CUSTOMER)
        .groupBy("customer_id", "order_created_date")
        .agg(F.count("*").alias("orders"))
        .select(
            "*", stack_rows(("is_example", "horizon_start", "horizon_end"), horizons)
        )
        .filter(F.col("order_created_date") < F.col("horizon_end"))
        .groupBy("customer_id", "is_example")
        .agg(
            F.sum(F.when(is_past, F.col("orders"))).alias("prior_orders"),
            F.count_if(is_past).alias("visits"),
            F.count_if(age_days.between(1, 91)).alias("quarter_visits"),
            F.count_if(age_days.between(1, 365)).alias("year_visits"),
            F.min(F.when(is_past, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            F.bool_or(~is_past).alias("ordered_again"),
        )
        .filter(F.col("visits") > 0)
    )
    return star.known(histories, CUSTOMER)


def train(training_df: DataFrame) -> Column:
    """Fit on `build_customer_histories` rows and return the `ordered_again` probability column.

    The coefficients are applied as an expression instead of through `transform`: the model
    references its session, which Spark 4.1 cannot serialise once it has observed any metrics.
    """
    features = _feature_columns()
    label = F.col("ordered_again").cast("double")
    labelled = training_df.select(array_to_vector(F.array(features)), label).toDF(
        "features", "label"
    )
    # With so few features, IRLS needs far fewer iterations than a gradient-based solver.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-2).fit(
        labelled
    )
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def _feature_columns() -> list[Column]:
    visits = F.col("visits")
    recency = F.col("recency")
    tenure = F.col("tenure")
    # Expected number of visits since the last one, given the customer's historical visit rate.
    missed_visits = visits * recency / (tenure + 30)
    count_features = (
        visits,
        "quarter_visits",
        "year_visits",
        recency,
        tenure,
        missed_visits,
    )
    return [*map(F.log1p, count_features), recency / 365]
