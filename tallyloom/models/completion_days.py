"""Predict an order's completion time in days from its product type, season and craftsman.

Effects are multiplicative: a slow craftsman adds a percentage, not a fixed number of days. The
model is additive in log days, which predicts the median and keeps the absolute error low. There is
one effect per craftsman, so effects are joined as DataFrames rather than collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.defaults import ORDER_CUTOFF
from tallyloom.functions.dates import date_literal
from tallyloom.operators.joins import broadcast_if_small, join_on_key
from tallyloom.sources.star import StarSchema
from tallyloom.storage.scratch import materialize_observed

# Each factor is fitted to the residuals of the previous ones, starting with the most general.
FACTORS = ("product_type", "season", "craftsman_id")
# Pseudo-count that shrinks each effect towards zero, like this many extra zero-residual orders.
PRIOR_ORDERS = 3


@dataclass(frozen=True)
class CompletionModel:
    """The baseline mean log duration and, for each factor, a table of `effect` by factor level."""

    baseline: float
    effects: dict[str, DataFrame]

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add `predicted_days`. Unseen or null factor levels have no effect."""
        predicted_days = F.greatest(F.expm1("fitted"), F.lit(0.0))
        fitted = self.with_fitted(_with_season(orders))
        return fitted.withColumn("predicted_days", predicted_days).drop(
            "fitted", "season"
        )

    def with_fitted(self, df: DataFrame) -> DataFrame:
        """Add the `fitted` log duration. `df` must contain the factor columns."""
        df = df.withColumn("fitted", F.lit(self.baseline))
        updated_fit = F.col("fitted") + F.zeroifnull("effect")
        for factor, effects in self.effects.items():
            df = join_on_key(df, effects, [factor], "left")
            df = df.withColumn("fitted", updated_fit).drop("effect")
        return df


def train(completed_orders: DataFrame) -> CompletionModel:
    """Fit the model on aggregates per factor combination, scanning the orders only once."""
    order_count = F.col("orders")
    log_days = F.col("log_days")
    factor_totals = (
        _with_season(completed_orders)
        .groupBy(*FACTORS)
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.log1p("diff_order_date")).alias("log_days"),
        )
    )
    factor_totals, global_metrics = materialize_observed(
        factor_totals, {"mean": F.sum(log_days) / F.sum(order_count)}
    )

    model = CompletionModel(global_metrics["mean"] or 0.0, {})
    effect = F.sum(log_days - order_count * F.col("fitted")) / (
        F.sum(order_count) + PRIOR_ORDERS
    )
    for factor in FACTORS:
        effects = (
            model.with_fitted(factor_totals).groupBy(factor).agg(effect.alias("effect"))
        )
        effects, effect_metrics = materialize_observed(effects, {"rows": F.count("*")})
        effects = broadcast_if_small(effects, effect_metrics["rows"])
        model = CompletionModel(model.baseline, model.effects | {factor: effects})
    return model


def completion_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = ORDER_CUTOFF
) -> DataFrame:
    """Train on orders completed before the cutoff and score those created on or after it."""
    orders = StarSchema.read(spark, data_dir).orders()
    cutoff_date = date_literal(cutoff)
    duration_days = F.col("diff_order_date")
    model = train(
        orders.filter(
            (F.col("order_completion_date") < cutoff_date) & (duration_days >= 0)
        )
    )
    return model.predict(
        orders.filter(F.col("order_created_date") >= cutoff_date)
    ).select(
        "order_id",
        "predicted_days",
        F.when(duration_days >= 0, duration_days).alias("actual_days"),
    )


def _with_season(orders: DataFrame) -> DataFrame:
    return orders.withColumn("season", F.month("order_created_date"))
