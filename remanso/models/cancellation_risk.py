"""Cancellation risk scoring for sales."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.functions.times import SECONDS_PER_HOUR, to_period_index
from remanso.schemas import DELETE
from remanso.sources.workspace import materialize

_NUMERIC_FEATURES = ["log_value", "log_quantity"]
_CATEGORICAL_FEATURES = ["category", "part_of_day", "value_band"]
_NUM_HASHED_FEATURES = 2**12
_REGULARIZATION = 0.001
_MAX_ITERATIONS = 25


def predict_cancellation_risk(
    events: DataFrame, adjustments: DataFrame, cutoff: datetime.datetime
) -> DataFrame:
    """Return the predicted cancellation `risk` and actual `cancelled` flag for each sale at or after `cutoff`.

    A logistic regression is trained on the sales and cancellations before the cutoff, using only each
    sale's value, quantity, category and time of day. The features are bucketed and pre-aggregated into
    one weighted row per combination, so fitting takes no longer for billions of sales than for thousands.
    """
    cancellations = (
        adjustments.filter(F.col("operacao") == DELETE)
        .groupBy("evento_id")
        .agg(F.min("ajustado_em").alias("cancelled_at"))
    )
    sales = materialize(
        _build_features(events).join(cancellations, "evento_id", "left")
    )
    label = (
        F.coalesce(F.col("cancelled_at") < cutoff, F.lit(False))
        .cast("double")
        .alias("label")
    )
    training_data = materialize(
        sales.filter(F.col("sold_at") < cutoff)
        .groupBy(*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES, label)
        .count()
    )
    new_sales = sales.filter(F.col("sold_at") >= cutoff)
    return _fit_and_score_risk(new_sales, training_data).select(
        "evento_id", F.isnotnull("cancelled_at").alias("cancelled"), "risk"
    )


def _build_features(events: DataFrame) -> DataFrame:
    def quantize_log(column_name: str, bins_per_unit: int) -> Column:
        return (
            F.round(
                F.log1p(F.greatest(F.col(column_name).cast("double"), F.lit(0.0)))
                * bins_per_unit
            )
            / bins_per_unit
        )

    return (
        events.groupBy("evento_id")
        .agg(
            F.min("data_venda").alias("sold_at"),
            F.max("valor_total").alias("value"),
            F.max("quantidade").alias("quantity"),
            F.max(F.xxhash64(F.lower(F.trim("categoria")))).alias("category"),
        )
        .select(
            "evento_id",
            "sold_at",
            F.pmod("category", F.lit(_NUM_HASHED_FEATURES)).alias("category"),
            F.pmod(to_period_index("sold_at", 3 * SECONDS_PER_HOUR), F.lit(8)).alias(
                "part_of_day"
            ),
            quantize_log("value", 4).alias("log_value"),
            quantize_log("value", 1).alias("value_band"),
            quantize_log("quantity", 1).alias("log_quantity"),
        )
    )


def _fit_and_score_risk(sales: DataFrame, training_data: DataFrame) -> DataFrame:
    distinct_labels = [
        row.label for row in training_data.select("label").distinct().collect()
    ]
    if len(distinct_labels) < 2:
        return sales.withColumn("risk", F.lit(max(distinct_labels, default=0.0)))
    hasher = FeatureHasher(
        inputCols=_NUMERIC_FEATURES + _CATEGORICAL_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    # Unstandardised features are regularised equally, which shrinks rare category spellings towards the mean.
    classifier = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    scored = classifier.fit(hasher.transform(training_data)).transform(
        hasher.transform(sales)
    )
    return scored.withColumn("risk", vector_to_array("probability")[1])
