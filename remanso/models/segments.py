"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.functions.times import to_utc_date
from remanso.sources.workspace import materialize

_FEATURES = ("qtd_eventos", "faturamento", "idle_days")
_MAX_ITERATIONS = 100
# K-means has converged when no centroid moves further than this, in standard deviations.
_TOLERANCE = 0.005


def segment_customers(sales: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each customer's event count, revenue, days since last purchase and k-means `segment`.

    The three features are log-transformed, so that a few outlier accounts do not form their own
    clusters, and then standardised.
    """
    activity = materialize(
        sales.dropna(subset=["cliente_id", "data_venda"])
        .groupBy("cliente_id")
        .agg(
            F.count("*").alias("qtd_eventos"),
            F.zeroifnull(F.sum("valor_total")).alias("faturamento"),
            to_utc_date(F.max("data_venda")).alias("last_day"),
        )
    )
    latest_sale_date = activity.select(F.max("last_day")).first()[0]
    recency_days = F.datediff(F.lit(latest_sale_date).cast("date"), "last_day")
    customers = activity.withColumn("idle_days", recency_days).drop("last_day")
    scaled_features = _standardize_features(
        customers,
        [
            F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
            for name in _FEATURES
        ],
    )
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))

    with_features = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        predictionCol="segment",
    )
    return kmeans.fit(with_features).transform(with_features).drop("features")


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant ones, which carry no information."""
    stats = df.select(
        *[
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in features
        ]
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]
