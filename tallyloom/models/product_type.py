"""Naive Bayes classifier that predicts product type from name, description and price."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.defaults import PRODUCT_CUTOFF
from tallyloom.functions.dates import timestamp_ntz_literal
from tallyloom.schemas import D_PRODUCT
from tallyloom.storage.layer import Layer

# Feature hashing fixes the number of weights per class, regardless of vocabulary size.
NUM_FEATURES = 2**16
SMOOTHING = 0.05
# Approximate ratio between the lower bounds of consecutive price bands.
PRICE_BAND_RATIO = 1.65

# Skip tokens that contain digits: sizes and SKUs do not help predict the type.
_WORD_PATTERN = r"(?<![\p{L}\p{M}\p{N}])[\p{L}\p{M}]++(?!\p{N})"


@dataclass(frozen=True)
class ProductTypeModel:
    """Product type labels and a classifier over their indexes (None if there are no labels)."""

    types: list[str]
    classifier: NaiveBayesModel | None

    def predict(self, products: DataFrame) -> DataFrame:
        """Add `predicted_type` and its probability, `confidence` (null and 0 if untrained)."""
        scored = products
        predicted_type = F.lit(None).cast("string")
        confidence = F.lit(0.0)
        if self.classifier is not None:
            scored = self.classifier.transform(_with_features(products))
            predicted_type = F.lit(self.types)[F.col("prediction").cast("int")]
            confidence = F.array_max(vector_to_array(F.col("probability")))
        return scored.select(
            *products.columns,
            predicted_type.alias("predicted_type"),
            confidence.alias("confidence"),
        )


def train(labelled_products: DataFrame) -> ProductTypeModel:
    """Train the model on products with a known `product_type`."""
    indexer = StringIndexer(inputCol="product_type", outputCol="label").fit(
        labelled_products
    )
    if not indexer.labels:
        return ProductTypeModel([], None)
    training_df = indexer.transform(_with_features(labelled_products))
    return ProductTypeModel(
        indexer.labels, NaiveBayes(smoothing=SMOOTHING).fit(training_df)
    )


def product_type_model(
    spark: SparkSession, data_dir: str, cutoff: date = PRODUCT_CUTOFF
) -> DataFrame:
    """Train on labelled products loaded before the cutoff and predict the type of all others."""
    products = Layer(spark, data_dir).read(D_PRODUCT)
    is_training = F.isnotnull("product_type") & (
        F.col("load_dttm") < timestamp_ntz_literal(cutoff)
    )
    predictions = train(products.filter(is_training)).predict(
        products.filter(~is_training)
    )
    return predictions.select(
        "product_id", "product_type", "predicted_type", "confidence"
    )


def _with_features(products: DataFrame) -> DataFrame:
    """Add hashed word and price band features.

    Rebalances first, as descriptions compress so well that one file is too large for one task.
    """
    text = F.lower(F.concat_ws(" ", "product_name", "product_description"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
    price_band = F.floor(F.log(PRICE_BAND_RATIO, "product_price"))
    terms = F.array_append(words, F.concat_ws(" ", F.lit("price band"), price_band))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES
    )
    return hashing_tf.transform(products.hint("rebalance").withColumn("terms", terms))
