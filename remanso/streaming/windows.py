"""Streaming sales aggregations over event-time windows and sessions.

A window or session closes, and is appended to its lake exactly once, when the watermark (the maximum
sale time seen minus the allowed delay) reaches its end. Sales that arrive for it afterwards are dropped.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remanso.functions.measures import (
    MEASURES,
    cast_amounts_to_double,
    aggregate_sale_measures,
)
from remanso.functions.sizing import can_broadcast
from remanso.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
)
from remanso.operators.integration import LookupTable, enrich
from remanso.operators.windows import (
    ALLOWED_DELAY_SECONDS,
    WINDOW_SECONDS,
    window_totals,
)
from remanso.session import get_shuffle_partitions
from remanso.sources.lake import Lake, with_partition_date
from remanso.streaming.runs import StreamRun

SESSION_GAP_SECONDS = 30 * SECONDS_PER_MINUTE

# Totals have far fewer rows than sales, so each date needs only one writer per this many shuffle partitions.
_PARTITIONS_PER_WRITER = 200
# Spark initializes every watermark to 1970, which would drop older sales, such as those with a spreadsheet's
# zero date, even in the first batch. To avoid this, timestamps in state are shifted forward by 2,000 years.
_CLOCK_LEAD_SECONDS = 730_485 * SECONDS_PER_DAY


def stream_window_totals(
    sales: DataFrame,
    path: str,
    run: StreamRun,
    seconds: int = WINDOW_SECONDS,
    delay_seconds: int = ALLOWED_DELAY_SECONDS,
    slide_seconds: int | None = None,
    keys: Sequence[str] = ("categoria",),
) -> Lake:
    """Append the measures for each key and closed window, partitioned by window start date."""
    offset = _CLOCK_LEAD_SECONDS - _CLOCK_LEAD_SECONDS % (slide_seconds or seconds)
    watermarked_sales = _shift_timestamps(sales, offset, "data_venda").withWatermark(
        "data_venda", f"{delay_seconds} seconds"
    )
    closed_windows = _shift_timestamps(
        window_totals(watermarked_sales, seconds, slide_seconds, keys),
        -offset,
        "window_start",
        "window_end",
    )
    totals = with_partition_date(cast_amounts_to_double(closed_windows), "window_start")
    num_writers = math.ceil(
        get_shuffle_partitions(sales.sparkSession) / _PARTITIONS_PER_WRITER
    )
    return run.into_lake(
        totals.repartition(
            "dt", F.pmod(F.xxhash64("window_start", *keys), F.lit(num_writers))
        ),
        path,
    )


def stream_state_and_department_totals(
    sales: DataFrame,
    customers: DataFrame,
    categories: DataFrame,
    path: str,
    run: StreamRun,
    seconds: int = SECONDS_PER_HOUR,
    delay_seconds: int = ALLOWED_DELAY_SECONDS,
    history: DataFrame | None = None,
    look_ahead: bool = False,
) -> Lake:
    """Append window totals by the customer's state and the category's department.

    A stream cannot be scanned for skewed join keys. If the customer table is too large to broadcast, all
    keys are salted, which shuffles many copies of the table in every batch, unless stored sales in
    `history` identify the hot keys. Without `history`, `look_ahead` detects them in the pending input.
    That reads the customer ids twice, so the source must allow two readers and must not clean up its files.
    """
    lookups = [
        LookupTable(customers, "cliente_id", ["uf"]),
        LookupTable(categories, "categoria", ["departamento"]),
    ]
    if (
        look_ahead
        and history is None
        and not can_broadcast(customers.select("cliente_id", "uf"))
    ):
        enriched = run.look_ahead(
            sales.select("cliente_id"),
            lambda ids: enrich(sales, lookups, keys_like=ids),
        )
    else:
        enriched = enrich(sales, lookups, keys_like=history)
    return stream_window_totals(
        enriched, path, run, seconds, delay_seconds, keys=("uf", "departamento")
    )


def stream_sessions(
    sales: DataFrame,
    path: str,
    run: StreamRun,
    gap_seconds: int = SESSION_GAP_SECONDS,
    delay_seconds: int = ALLOWED_DELAY_SECONDS,
) -> Lake:
    """Append each customer's shopping sessions, which end `gap_seconds` after their last sale."""
    valid_sales = sales.filter(F.isnotnull("cliente_id") & F.isnotnull("data_venda"))
    shifted_sessions = (
        _shift_timestamps(valid_sales, _CLOCK_LEAD_SECONDS, "data_venda")
        .withWatermark("data_venda", f"{delay_seconds} seconds")
        .groupBy("cliente_id", F.session_window("data_venda", f"{gap_seconds} seconds"))
        .agg(*aggregate_sale_measures())
        .select(
            "cliente_id",
            F.col("session_window.start").alias("session_start"),
            F.col("session_window.end").alias("session_end"),
            *MEASURES,
        )
    )
    sessions = _shift_timestamps(
        shifted_sessions, -_CLOCK_LEAD_SECONDS, "session_start", "session_end"
    )
    return run.into_lake(
        with_partition_date(cast_amounts_to_double(sessions), "session_end"), path
    )


def _shift_timestamps(df: DataFrame, seconds: int, *columns: str) -> DataFrame:
    micros = seconds * MICROS_PER_SECOND
    return df.withColumns(
        {name: F.timestamp_micros(F.unix_micros(name) + micros) for name in columns}
    )
