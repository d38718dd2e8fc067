"""Data drift detection: compare each day's distribution with a trailing baseline."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.operators.joins import lookup
from remanso.sources.workspace import materialize


def bucket_by_magnitude(column: str) -> Column:
    """Bucket a number by the digit count of its integer part, keeping its sign. Zero maps to 0."""
    num_digits = F.length(F.abs(F.col(column).cast("long")).cast("string"))
    return (
        F.when(F.col(column) > 0, num_digits)
        .when(F.col(column) < 0, -num_digits)
        .when(F.col(column) == 0, 0)
    )


def compute_daily_drift(
    df: DataFrame, bucket_exprs: Mapping[str, Column], days: int = 7
) -> DataFrame:
    """Measure distribution drift per `dt` and feature against a baseline of the preceding `days` days.

    `bucket_exprs` maps each feature (`trait`) to its bucketing expression; null is its own bucket.
    `distance` is the total variation distance: the fraction of the day's rows that would have to change
    bucket for the two distributions to match. It is null for days with no baseline rows.
    """
    counts_df = materialize(
        df.select(
            "dt",
            *[
                bucket.cast("string").alias(feature)
                for feature, bucket in bucket_exprs.items()
            ]
        )
        .unpivot("dt", list(bucket_exprs), "trait", "band")
        .groupBy("dt", "trait", "band")
        .count()
        .select(
            "trait",
            "band",
            "count",
            F.posexplode(F.sequence("dt", F.date_add("dt", days))).alias("age", "dt"),
        )
        .groupBy("dt", "trait", "band")
        .agg(
            _sum_counts_where(F.col("age") == 0).alias("today"),
            _sum_counts_where(F.col("age") > 0).alias("earlier"),
        )
    )
    totals_df = counts_df.groupBy("dt", "trait").agg(
        F.sum("today").alias("day_rows"), F.sum("earlier").alias("earlier_rows")
    )
    # Compare proportions over a common denominator so the sum is exact and independent of summation order.
    current_count, baseline_count = (
        F.col(name).cast("decimal(19,0)") for name in ("today", "earlier")
    )
    total_abs_diff = F.sum(
        F.abs(
            current_count * F.col("earlier_rows") - baseline_count * F.col("day_rows")
        )
    ).cast("double")
    return (
        lookup(counts_df, totals_df.filter("day_rows > 0"), ["dt", "trait"], "inner")
        .groupBy(*totals_df.columns)
        .agg(
            F.try_divide(
                total_abs_diff, 2.0 * F.col("day_rows") * F.col("earlier_rows")
            ).alias("distance")
        )
    )


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
