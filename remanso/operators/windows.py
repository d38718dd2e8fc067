"""Event-time window aggregations of sales, and the reports built on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remanso.functions.measures import MEASURES, sum_measures, aggregate_sale_measures
from remanso.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_period_index,
    period_start,
)

WINDOW_SECONDS = 30
ALLOWED_DELAY_SECONDS = 60


def window_totals(
    sales: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
    keys: Sequence[str] = ("categoria",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute the measures and any `extra` aggregates per key and epoch-aligned window of `data_venda`.

    Window starts are inclusive and ends are exclusive. Sales with a null timestamp are excluded.
    Supports both batch and streaming DataFrames.
    """
    window = F.window(
        "data_venda",
        f"{window_seconds} seconds",
        f"{slide_seconds or window_seconds} seconds",
    )
    totals = sales.groupBy(*keys, window).agg(*aggregate_sale_measures(), *extra)
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    return totals.select(*keys, *bounds, *totals.columns[len(keys) + 1 :])


def window_end(window_seconds: int = WINDOW_SECONDS) -> Column:
    """Return the end timestamp of the tumbling window that contains each sale."""
    return F.timestamp_seconds(
        (to_period_index("data_venda", window_seconds) + 1) * window_seconds
    )


def roll_up(windows: DataFrame) -> DataFrame:
    """Roll up windows to hourly and daily totals, per category and overall, with each period's peak window."""
    overall = (
        windows.groupBy("window_start")
        .agg(*sum_measures())
        .withColumn("all_categories", F.lit(True))
    )
    by_category = windows.groupBy("categoria", "window_start").agg(*sum_measures())
    # The max of this struct is the window with the most events, with ties broken by earliest start.
    peak = F.struct(
        F.col("qtd_eventos").alias("events"),
        (-F.unix_micros("window_start")).alias("earliness"),
    )
    base_totals = (
        by_category.withColumn("all_categories", F.lit(False))
        .unionByName(overall, allowMissingColumns=True)
        .withColumns({"period_start": F.col("window_start"), "peak": peak})
    )
    hourly_totals = _aggregate_to_grain(base_totals, "hour", SECONDS_PER_HOUR)
    return hourly_totals.unionByName(
        _aggregate_to_grain(hourly_totals, "day", SECONDS_PER_DAY)
    ).select(
        "grain",
        "period_start",
        "all_categories",
        "categoria",
        *MEASURES,
        F.col("peak.events").alias("peak_eventos"),
        F.timestamp_micros(-F.col("peak.earliness")).alias("peak_window_start"),
    )


def _aggregate_to_grain(totals: DataFrame, grain: str, grain_seconds: int) -> DataFrame:
    start = period_start("period_start", grain_seconds).alias("period_start")
    return (
        totals.groupBy(start, "all_categories", "categoria")
        .agg(*sum_measures(), F.max("peak").alias("peak"))
        .withColumn("grain", F.lit(grain))
    )


def find_spikes(
    windows: DataFrame,
    min_events: int = 5,
    factor: float = 10,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Find windows whose event count is at least `min_events` and over `factor` times the previous hour's mean.

    Empty windows count as zero. Rows are partitioned by category and day, and the last hour of each
    day is replicated into the next day's partition to cover the lookback.
    """
    start_epoch = F.unix_seconds("window_start")
    epoch_day = F.floor(start_epoch / SECONDS_PER_DAY)
    day_window = Window.partitionBy("categoria", "_day").orderBy("_second")

    def sum_events_up_to(offset: int) -> Column:
        return F.zeroifnull(
            F.sum("qtd_eventos").over(
                day_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    event_count = F.col("qtd_eventos")
    previous_hour_count = F.col("previous_hour_eventos")
    return (
        windows.withColumn("_second", start_epoch)
        .withColumn(
            "_day",
            F.explode(
                F.sequence(
                    epoch_day,
                    F.floor((start_epoch + SECONDS_PER_HOUR) / SECONDS_PER_DAY),
                )
            ),
        )
        .withColumn(
            "previous_hour_eventos",
            sum_events_up_to(-1) - sum_events_up_to(-SECONDS_PER_HOUR - 1),
        )
        .filter((F.col("_day") == epoch_day) & (event_count >= min_events))
        .filter(
            event_count * (SECONDS_PER_HOUR // window_seconds)
            > previous_hour_count * factor
        )
        .select("categoria", "window_start", event_count, previous_hour_count)
    )
