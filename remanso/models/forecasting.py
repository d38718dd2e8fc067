"""Forecasting the hourly number of sales per category."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remanso.functions.times import SECONDS_PER_HOUR
from remanso.sources.workspace import materialize

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7


def forecast_hourly_sales(
    sales: DataFrame,
    categories: DataFrame,
    cutoff: datetime.datetime,
    hours: int = DAYS_PER_WEEK * HOURS_PER_DAY,
) -> DataFrame:
    """Return hourly `actual` and `forecast` sales counts per canonical category for `hours` hours from `cutoff`.

    The forecast is the product of the weekday's median total, the hour's median share of the day
    and the category's share of all sales. Medians are taken over the days before the cutoff, making
    the forecast robust to one-off spikes. All categories share one seasonal profile, which stabilises
    the forecasts of low-volume categories.
    """
    canonical_categories = categories.select("categoria")
    cutoff_seconds = F.unix_seconds(F.lit(cutoff))
    hour_offset = F.col("hour")
    hourly_counts = materialize(
        sales.filter(F.isnotnull("data_venda"))
        .groupBy(
            "categoria",
            F.floor(
                (F.unix_seconds("data_venda") - cutoff_seconds) / SECONDS_PER_HOUR
            ).alias("hour"),
        )
        .agg(F.count("*").alias("actual"))
        .join(canonical_categories, "categoria")
    )
    calendar_columns = {
        "day": F.floor(hour_offset / HOURS_PER_DAY),
        "weekday": F.pmod(F.floor(hour_offset / HOURS_PER_DAY), F.lit(DAYS_PER_WEEK)),
        "hour_of_day": F.pmod(hour_offset, F.lit(HOURS_PER_DAY)).cast("int"),
    }
    history = hourly_counts.filter(hour_offset < 0).withColumns(calendar_columns)
    total_sales = history.select(F.sum("actual")).scalar()
    category_sales = history.groupBy("categoria").agg(
        F.sum("actual").alias("category_sales")
    )
    seasonal_profile = F.col("rhythm")
    weekday_total = F.coalesce(
        F.get(seasonal_profile["weekday_totals"], F.col("weekday").cast("int")),
        seasonal_profile["day_total"],
    )
    forecast = (
        weekday_total
        * F.get(seasonal_profile["hour_shares"], "hour_of_day")
        * F.col("category_sales")
        / total_sales
    )
    return (
        canonical_categories.withColumn(
            "hour",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(hours - 1).cast("long"))),
        )
        .join(hourly_counts, ["categoria", "hour"], "left")
        .join(category_sales, "categoria", "left")
        .withColumns(
            {**calendar_columns, "rhythm": _compute_seasonal_profile(history).scalar()}
        )
        .select(
            "categoria",
            F.timestamp_seconds(cutoff_seconds + hour_offset * SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            F.zeroifnull("actual").alias("actual"),
            F.zeroifnull(forecast).alias("forecast"),
        )
    )


def _compute_seasonal_profile(history: DataFrame) -> DataFrame:
    """Return one row with a struct of medians: the daily total, each weekday's total and each hour's share."""
    hour_totals = [
        F.zeroifnull(F.sum(F.when(F.col("hour_of_day") == hour, F.col("actual"))))
        for hour in range(HOURS_PER_DAY)
    ]
    daily_totals = history.groupBy("day", "weekday").agg(
        F.sum("actual").alias("total"), F.array(*hour_totals).alias("hours")
    )
    total = F.col("total")
    weekday_totals = [
        F.median(F.when(F.col("weekday") == day, total)) for day in range(DAYS_PER_WEEK)
    ]
    hour_shares = [
        F.median(F.col("hours")[hour] / total) for hour in range(HOURS_PER_DAY)
    ]
    return daily_totals.select(
        F.struct(
            F.median(total).alias("day_total"),
            F.array(*weekday_totals).alias("weekday_totals"),
            F.array(*hour_shares).alias("hour_shares"),
        )
    )
