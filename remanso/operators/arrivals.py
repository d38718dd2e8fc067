"""Ingestion monitoring: late data, outages and queue backlog."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    to_period_index,
    period_start,
    to_utc_date,
)
from remanso.operators.integration import union_by_name
from remanso.operators.joins import lookup
from remanso.operators.ordering import add_preceding_aggregate
from remanso.operators.windows import WINDOW_SECONDS
from remanso.sources.workspace import materialize

CANDIDATE_DELAYS = (
    0,
    SECONDS_PER_MINUTE,
    10 * SECONDS_PER_MINUTE,
    SECONDS_PER_HOUR,
    SECONDS_PER_DAY,
)

# Bucket width for the range join of sales to arrival gaps, as a multiple of the gap threshold.
_GAPS_PER_SPAN = 32


def build_lateness_report(
    events: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Report the rows and value that a windowed job would drop as late, per sale date and watermark delay.

    A row is dropped if the watermark (the maximum event time among earlier arrivals, minus the delay)
    has reached the end of its window. Each window therefore has one close time per delay, and comparing
    events with those times avoids sorting them by arrival time.
    """
    sales = events.filter(F.isnotnull("data_venda")).withColumn(
        "window", to_period_index("data_venda", window_seconds)
    )
    close_times = materialize(
        _compute_window_close_times(sales, delays, window_seconds)
    )

    def build_late_metrics(delay: int) -> Column:
        is_late = F.col("recebido_em") > F.col(str(delay))
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count("*").alias("qtd_eventos"),
            F.count_if(is_late).alias("lost_rows"),
            F.zeroifnull(F.sum(F.when(is_late, F.col("valor_total")))).alias(
                "lost_value"
            ),
        )

    return (
        lookup(sales, close_times, "window")
        .groupBy(to_utc_date("data_venda").alias("dt"))
        .agg(F.array(*map(build_late_metrics, delays)).alias("losses"))
        .select("dt", F.inline("losses"))
    )


def _compute_window_close_times(
    sales: DataFrame, delays: Sequence[int], window_seconds: int
) -> DataFrame:
    """Return the arrival time at which the watermark reaches each window's end, in a column named after each delay."""
    bucket_seconds = math.gcd(window_seconds, *delays)
    first_arrivals = materialize(
        sales.groupBy(
            "window",
            (to_period_index("data_venda", bucket_seconds) * bucket_seconds).alias(
                "second"
            ),
        ).agg(F.min("recebido_em").alias("arrival"))
    )
    # Place each probe row one second before its target event time, so it aggregates all sales from that time on.
    window_delays = first_arrivals.select(
        "window", F.explode(F.lit(list(delays))).alias("delay")
    )
    probes = window_delays.withColumn(
        "second", (F.col("window") + 1) * window_seconds + F.col("delay") - 1
    )
    timeline = union_by_name([first_arrivals, probes])
    descending_time = -F.col("second")
    day_bucket = F.floor(descending_time / SECONDS_PER_DAY)
    with_close_time = add_preceding_aggregate(
        timeline,
        "closing",
        F.min,
        F.col("arrival"),
        descending_time,
        day_bucket,
        ties=True,
    )
    close_time_columns = [
        F.min(F.when(F.col("delay") == delay, F.col("closing"))).alias(str(delay))
        for delay in set(delays)
    ]
    return with_close_time.groupBy("window").agg(*close_time_columns)


def silences(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the gaps longer than `gap_seconds` between consecutive arrivals.

    No such gap fits inside a time bucket of that width, so only each bucket's first and last arrivals matter.
    """
    bucket_bounds = events.groupBy(
        to_period_index("recebido_em", gap_seconds).alias("span")
    ).agg(
        F.min("recebido_em").alias("silent_until"), F.max("recebido_em").alias("last")
    )
    day_bucket = to_period_index("silent_until", SECONDS_PER_DAY)
    duration_micros = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return (
        add_preceding_aggregate(
            bucket_bounds,
            "silent_from",
            F.max,
            F.col("last"),
            F.col("span"),
            day_bucket,
        )
        .filter(duration_micros > gap_seconds * MICROS_PER_SECOND)
        .select("silent_from", "silent_until")
    )


def detect_outages(
    events: DataFrame, gap_seconds: int = 10 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Return each arrival gap with the count and value of the sales made during it that arrived afterwards.

    A gap caused by a lack of traffic has no delayed sales.
    """
    gaps = materialize(silences(events, gap_seconds))
    bucket_seconds = gap_seconds * _GAPS_PER_SPAN
    overlapping_buckets = F.sequence(
        to_period_index("silent_from", bucket_seconds),
        to_period_index("silent_until", bucket_seconds),
    )
    gaps_by_bucket = materialize(
        gaps.withColumn("span", F.explode(overlapping_buckets))
        .groupBy("span")
        .agg(F.collect_list(F.struct(*gaps.columns)).alias("silences"))
    )
    sale_time = F.col("data_venda")
    gap_start = F.col("silent_from")
    gap_end = F.col("silent_until")
    sales = events.select(
        to_period_index(sale_time, bucket_seconds).alias("span"),
        sale_time,
        "recebido_em",
        "valor_total",
    )
    delayed_sales = (
        lookup(sales, gaps_by_bucket, "span", "inner")
        .select(*sales.columns, F.inline("silences"))
        .filter(
            (gap_start < sale_time)
            & (sale_time < gap_end)
            & (F.col("recebido_em") >= gap_end)
        )
    )
    return (
        union_by_name([gaps, delayed_sales])
        .groupBy(gap_start, gap_end)
        .agg(
            F.count(sale_time).alias("held_rows"),
            F.zeroifnull(F.sum("valor_total")).alias("held_value"),
        )
    )


def compute_queue_backlog(deliveries: DataFrame) -> DataFrame:
    """Return per-minute counts of sent, consumed and redelivered messages, and the end-of-minute backlog."""
    messages = deliveries.groupBy("mensagem_id").agg(
        F.min("enviado_em").alias("sent"), F.min("recebido_em").alias("taken")
    )
    queue_events = messages.unpivot([], ["sent", "taken"], "kind", "time").unionByName(
        deliveries.select(
            F.lit("delivered").alias("kind"), F.col("recebido_em").alias("time")
        )
    )
    sent_count, consumed_count, delivered_count = (
        F.count_if(F.col("kind") == event_type)
        for event_type in ("sent", "taken", "delivered")
    )
    minute_counts = materialize(
        queue_events.groupBy(
            period_start("time", SECONDS_PER_MINUTE).alias("minute_start")
        ).agg(
            sent_count.alias("sent"),
            consumed_count.alias("taken"),
            (delivered_count - consumed_count).alias("redelivered"),
        )
    )
    backlog_delta = F.col("sent") - F.col("taken")
    minute_start = F.col("minute_start")
    with_previous_backlog = add_preceding_aggregate(
        minute_counts,
        "backlog",
        F.sum,
        backlog_delta,
        minute_start,
        to_period_index(minute_start, SECONDS_PER_DAY),
    )
    return with_previous_backlog.withColumn(
        "backlog", F.zeroifnull("backlog") + backlog_delta
    )
