"""Join the sales stream with the cancellations stream.

Spark's built-in stream-stream join keeps every sale in the state store and evicts it after a fixed
watermark delay. Sales arrive days late and few are ever cancelled, so both sides are persisted in
lakes instead. This is much cheaper per row, tolerates arbitrarily late data on either side, and
allows a batch join that can use broadcasting or salting. The two lakes, `sales` and `cancellations`
in the checkpoint directory, can be compacted between runs like any other.
"""

import datetime
import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    to_period_index,
)
from remanso.operators.integration import union_by_name
from remanso.operators.joins import lookup
from remanso.schemas import DATE, DELETE, ID, MONEY, TEXT, TIMESTAMP, build_schema
from remanso.session import run_concurrently
from remanso.sources.lake import Lake, with_partition_date
from remanso.streaming.runs import StreamRun

_SALE_FIELDS = {
    "evento_id": ID,
    "cliente_id": ID,
    "valor_total": MONEY,
    "data_venda": TIMESTAMP,
}
_CANCELLATION_FIELDS = {"evento_id": ID, "ajuste_id": ID, "ajustado_em": TIMESTAMP}


def stream_quick_cancellations(
    sales_df: DataFrame,
    adjustments_df: DataFrame,
    path: str,
    run: StreamRun,
    within_seconds: int = SECONDS_PER_HOUR,
) -> Lake:
    """Append each sale joined to each cancellation up to `within_seconds` after it, regardless of arrival order."""
    spark = sales_df.sparkSession
    output_lake = Lake(
        spark, path, build_schema(**(_SALE_FIELDS | _CANCELLATION_FIELDS), dt=DATE)
    )
    sales_lake = Lake(
        spark,
        f"{run.checkpoint}/sales",
        build_schema(**_SALE_FIELDS, load=TEXT, dt=DATE),
    )
    cancels_lake = Lake(
        spark,
        f"{run.checkpoint}/cancellations",
        build_schema(**_CANCELLATION_FIELDS, load=TEXT, dt=DATE),
    )
    margin_days = math.ceil(within_seconds / SECONDS_PER_DAY)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_df = batch_df.withColumn("load", F.lit(load_id))
        is_new = F.col("load") == load_id
        batch_dates = output_lake.partitions_of(batch_df)
        new_sales_df = batch_df.dropna(subset="data_venda").select(
            *sales_lake.schema.names
        )
        new_cancels_df = (
            batch_df.dropna(subset="ajuste_id")
            .select(*cancels_lake.schema.names)
            .distinct()
            .join(cancels_lake.read_partitions(batch_dates), "ajuste_id", "anti")
        )
        run_concurrently(
            spark,
            [
                partial(sales_lake.append_once, new_sales_df, load_id),
                partial(cancels_lake.append_once, new_cancels_df, load_id),
            ],
        )

        dates = _expand_dates(batch_dates, margin_days)
        stored_sales_df = sales_lake.read_partitions(dates)
        stored_cancels_df = cancels_lake.read_partitions(dates)
        batch_cancels_df = stored_cancels_df.filter(is_new)
        prior_sales_df = stored_sales_df.filter(
            ~is_new & _build_sale_time_filter(batch_cancels_df, within_seconds)
        )
        matched_dfs = [
            _join_sales_to_cancellations(
                stored_sales_df.filter(is_new), stored_cancels_df, within_seconds
            ),
            _join_sales_to_cancellations(
                prior_sales_df, batch_cancels_df, within_seconds
            ),
        ]
        output_lake.append_once(
            union_by_name(matched_dfs).select(*output_lake.schema.names), load_id
        )

    input_streams = [
        with_partition_date(
            sales_df.filter(F.isnotnull("data_venda")).select(*_SALE_FIELDS)
        ),
        with_partition_date(
            adjustments_df.filter(F.col("operacao") == DELETE).select(
                *_CANCELLATION_FIELDS
            ),
            "ajustado_em",
        ),
    ]
    run.into_function(union_by_name(input_streams), process_batch)
    return output_lake


def _expand_dates(dates: list[datetime.date], margin_days: int) -> set[datetime.date]:
    """Return all dates within `margin_days` of any given date, limited to the supported date range."""
    ordinals = {
        date.toordinal() + offset
        for date in dates
        for offset in range(-margin_days, margin_days + 1)
    }
    return {
        datetime.date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= datetime.date.max.toordinal()
    }


def _build_sale_time_filter(cancels_df: DataFrame, within_seconds: int) -> Column:
    """Build a range predicate on sale time that lets Spark skip the files of most earlier batches."""
    cancel_micros = F.unix_micros("ajustado_em")
    bounds = cancels_df.select(
        F.min(cancel_micros) - within_seconds * MICROS_PER_SECOND, F.max(cancel_micros)
    ).first()
    return F.col("data_venda").between(
        *[F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds]
    )


def _join_sales_to_cancellations(
    sales_df: DataFrame, cancels_df: DataFrame, within_seconds: int
) -> DataFrame:
    """Range join cancellations to sales, comparing only the same and previous time buckets of `within_seconds`."""
    cancel_period = to_period_index("ajustado_em", within_seconds)
    candidates_df = lookup(
        sales_df.withColumn("period", to_period_index("data_venda", within_seconds)),
        cancels_df.select(
            *_CANCELLATION_FIELDS,
            F.explode(F.array(cancel_period - 1, cancel_period)).alias("period"),
        ),
        ["evento_id", "period"],
        "inner",
    )
    delay_micros = F.unix_micros("ajustado_em") - F.unix_micros("data_venda")
    return candidates_df.filter(
        delay_micros.between(0, within_seconds * MICROS_PER_SECOND)
    )
