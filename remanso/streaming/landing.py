"""Streaming ingestion of sales into the raw lake, from a queue or a typed event stream.

These jobs commit their own batches instead of using Spark's file sink. The file sink ties a dataset
to its metadata log, which would rule out compaction, row deletion and partition expiry.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remanso.operators.joins import build_key_range_filter, join_null_safe
from remanso.operators.json_messages import STATUS_OK, parse_messages
from remanso.schemas import LAKE_SALE_SCHEMA, SALE_COLUMNS
from remanso.session import run_concurrently
from remanso.sources.lake import Lake, with_current_partition_date, with_partition_date
from remanso.sources.workspace import materialize
from remanso.streaming.dead_letters import MESSAGE_ID, DeadLetterStore
from remanso.streaming.runs import StreamRun

NO_SALE_TIME = "no_sale_time"


def land_events(
    events: DataFrame, path: str, run: StreamRun, max_rows_per_file: int | None = None
) -> Lake:
    """Ingest typed sale events unchanged, partitioned by sale date."""
    lake = Lake(events.sparkSession, path, LAKE_SALE_SCHEMA)
    land_batch = partial(land_event_batch, lake, max_rows_per_file=max_rows_per_file)
    run.into_function(events.select(*SALE_COLUMNS), land_batch)
    return lake


def land_event_batch(
    lake: Lake, events: DataFrame, load: str, max_rows_per_file: int | None = None
) -> DataFrame:
    """Append a batch of events, using `load` as the idempotency key, and return its sales."""
    sales = with_partition_date(events.select(*SALE_COLUMNS))
    lake.append_once(sales, load, max_rows_per_file=max_rows_per_file)
    return sales


def ingest_queue(
    messages: DataFrame,
    path: str,
    dead_letter_path: str,
    run: StreamRun,
    max_rows_per_file: int | None = None,
) -> Lake:
    """Ingest the sale in each message's JSON body (`corpo`), partitioned by sale date.

    A message without a valid, timestamped sale goes to the dead-letter store, partitioned by processing
    date, with all its columns plus `reason` and `bad_fields`. Every message is written to exactly one of
    the two datasets.
    """
    spark = messages.sparkSession
    lake = Lake(spark, path, LAKE_SALE_SCHEMA)
    dead_letters = DeadLetterStore(spark, dead_letter_path, messages.schema)
    run.into_function(
        messages,
        partial(
            land_message_batch, lake, dead_letters, max_rows_per_file=max_rows_per_file
        ),
    )
    return lake


def land_message_batch(
    lake: Lake,
    dead_letters: DeadLetterStore,
    messages: DataFrame,
    load: str,
    max_rows_per_file: int | None = None,
) -> DataFrame:
    """Ingest a batch of messages, using `load` as the idempotency key, and return its sales.

    If messages have a `mensagem_id`, the ingested ids are recorded so that a redrive does not duplicate them.
    """
    reason = (
        F.when(F.col("status") == STATUS_OK, NO_SALE_TIME)
        .otherwise(F.col("status"))
        .alias("reason")
    )
    dead_letter = F.when(
        F.isnull("data_venda"), F.struct("message.*", reason, "bad_fields")
    )
    id_columns = [MESSAGE_ID] if MESSAGE_ID in messages.columns else []
    parsed_df = parse_messages(
        messages.select(F.struct("*").alias("message"), *id_columns, "corpo")
    )
    routed_df = materialize(
        parsed_df.select(*id_columns, *SALE_COLUMNS, dead_letter.alias("dead_letter"))
    )
    valid_df = routed_df.filter(F.isnotnull("data_venda"))
    invalid_df = routed_df.filter(F.isnull("data_venda"))
    writes = [
        partial(land_event_batch, lake, valid_df, load, max_rows_per_file),
        partial(
            dead_letters.letters.append_once,
            with_current_partition_date(invalid_df.select("dead_letter.*")),
            load,
        ),
        *(
            partial(
                dead_letters.landed.append_once,
                with_current_partition_date(valid_df.select(name)),
                load,
            )
            for name in id_columns
        ),
    ]
    return run_concurrently(lake.spark, writes)[0]


def ingest_deduplicated(events: DataFrame, path: str, run: StreamRun) -> Lake:
    """Ingest each distinct sale exactly once, no matter how often or how late it is redelivered.

    Batches are deduplicated against the lake itself, which avoids unbounded streaming state. Each batch
    is compared only with the stored sales in its own date partitions and id range.
    """
    lake = Lake(events.sparkSession, path, LAKE_SALE_SCHEMA)

    def append_new_sales(batch: DataFrame, load: str) -> None:
        lake.recover()
        sales = batch.distinct()
        if lake.folders():
            existing_sales = lake.read_partitions(lake.partitions_of(batch)).filter(
                build_key_range_filter(batch, "evento_id")
            )
            sales = join_null_safe(sales, existing_sales, SALE_COLUMNS, "anti")
        lake.append_once(sales, load)

    run.into_function(
        with_partition_date(events.select(*SALE_COLUMNS)), append_new_sales
    )
    return lake
