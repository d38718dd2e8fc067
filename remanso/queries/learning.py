"""Queries that train models on historical data and compare predictions with actual outcomes."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remanso.functions.measures import cast_amounts_to_double
from remanso.models import forecasting, recommendations
from remanso.models.cancellation_risk import predict_cancellation_risk
from remanso.models.product_categories import predict_categories
from remanso.models.segments import segment_customers
from remanso.sources.retail import ADJUSTMENTS, CATEGORIES, EVENTS, PRODUCTS

TRAINING_CUTOFF = datetime.datetime(2025, 3, 31, tzinfo=datetime.UTC)
# Hold out one in every N labeled products from training so that predictions can be evaluated.
HOLDOUT_MODULUS = 5


def forecast_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly sales per category, returning both forecasts and actuals."""
    sales = EVENTS.read(spark, data_dir)
    categories = CATEGORIES.read(spark, data_dir)
    return forecasting.forecast_hourly_sales(sales, categories, TRAINING_CUTOFF)


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabeled products and for the labeled holdout set."""
    products = PRODUCTS.read(spark, data_dir)
    is_training_row = F.isnotnull("categoria") & (
        F.col("produto_id") % HOLDOUT_MODULUS != 0
    )
    predictions = predict_categories(
        products.filter(~is_training_row), products.filter(is_training_row)
    )
    return predictions.select("produto_id", "categoria", "predicted")


def predict_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cancellation risk of new sales with a model trained on historical sales."""
    return predict_cancellation_risk(
        EVENTS.read(spark, data_dir), ADJUSTMENTS.read(spark, data_dir), TRAINING_CUTOFF
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return cast_amounts_to_double(
        segment_customers(EVENTS.read(spark, data_dir), segments=5)
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each customer, flagging those purchased in the holdout period."""
    sales = EVENTS.read(spark, data_dir)
    join_keys = recommendations.PURCHASE_KEY
    holdout_purchases = (
        sales.filter(F.col("data_venda") >= TRAINING_CUTOFF)
        .select(*join_keys)
        .distinct()
    )
    return (
        recommendations.recommend_products(
            sales.filter(F.col("data_venda") < TRAINING_CUTOFF), count=5
        )
        .join(holdout_purchases.withColumn("bought", F.lit(True)), join_keys, "left")
        .select(
            "cliente_id",
            "place",
            "produto_id",
            F.isnotnull("bought").alias("bought_later"),
        )
    )
