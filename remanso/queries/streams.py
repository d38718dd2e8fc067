"""Streaming queries: ingestion, windowed aggregations, sessions, joins and incremental table updates."""

import datetime
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from remanso.functions.measures import cast_amounts_to_double
from remanso.operators.json_messages import aggregate_delivery_stats
from remanso.queries import sql_fragments as sql
from remanso.queries.common import BATCH_CUTOFFS, RAW_LAKE, WINDOW_LAKE
from remanso.sources.files import FileStore
from remanso.sources.retail import (
    ADJUSTMENTS,
    CATEGORIES,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    EVENTS,
    QUEUE,
    deliveries,
)
from remanso.sources.streams import read_parquet_stream
from remanso.sources.workspace import Workspace
from remanso.streaming import cancellations, landing, tables, windows
from remanso.streaming.datalake import DataLakeJob, MaintenanceConfig
from remanso.streaming.dead_letters import DeadLetterStore
from remanso.streaming.runs import StreamRun, process_available_input

WINDOW_RETENTION_CUTOFF = datetime.date(2025, 3, 10)


def _new_job(spark: SparkSession, label: str) -> tuple[Workspace, StreamRun]:
    workspace = Workspace(spark, label)
    return workspace, StreamRun(workspace.path("checkpoint"))


def _stream_after_each_batch(
    spark: SparkSession, data_dir: str, inbox_path: str
) -> Iterator[DataFrame]:
    for batch_df in deliveries(
        EVENTS.read(spark, data_dir), "recebido_em", BATCH_CUTOFFS
    ):
        batch_df.write.mode("append").parquet(inbox_path)
        yield read_parquet_stream(spark, inbox_path, EVENTS.schema)


def stream_queue_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid sales from the queue into the date-partitioned raw lake and dead-letter the other messages."""
    workspace, run = _new_job(spark, "queue-to-lake")
    messages_df = QUEUE.stream(spark, data_dir)
    return landing.ingest_queue(
        messages_df, workspace.path(RAW_LAKE), workspace.path("dead_letters"), run
    ).read()


STREAM_QUEUE_TO_LAKE_SQL = f"""
SELECT {sql.SALE}, {sql.day()} AS dt FROM ({sql.JSON_SALES}) WHERE data_venda IS NOT NULL"""


def stream_dead_letter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the queue, then summarize dead letters by producer, rejection reason and invalid fields."""
    workspace, run = _new_job(spark, "dead-letters")
    dead_letters = DeadLetterStore(spark, workspace.path("dead_letters")).letters
    landing.ingest_queue(
        QUEUE.stream(spark, data_dir), workspace.path(RAW_LAKE), dead_letters.path, run
    )
    return (
        dead_letters.read()
        .groupBy("produtor", "reason", "bad_fields")
        .agg(*aggregate_delivery_stats())
    )


STREAM_DEAD_LETTER_REPORT_SQL = f"""
SELECT produtor, if(status = 'ok', 'no_sale_time', status) AS reason, bad_fields, count(*) AS deliveries,
    min(recebido_em) AS first_seen, max(recebido_em) AS last_seen
FROM ({sql.JSON_SALES}) JOIN fila_mensagens USING (mensagem_id, tentativa) WHERE data_venda IS NULL GROUP BY ALL"""


def queue_redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the queue, then repair and redrive its dead letters, writing each recovered message once."""
    workspace, run = _new_job(spark, "redrive")
    dead_letters = DeadLetterStore(spark, workspace.path("dead_letters"))
    lake = landing.ingest_queue(
        QUEUE.stream(spark, data_dir),
        workspace.path(RAW_LAKE),
        dead_letters.letters.path,
        run,
    )
    dead_letters.redrive(lake)
    return dead_letters.recovered()


_UNWRAPPED_MESSAGES = """
SELECT * REPLACE (if(is_array, trim(corpo, E' \\t\\r\\n')[2:-2], corpo) AS corpo) FROM (
    SELECT *, CASE WHEN json_valid(corpo) THEN json_array_length(corpo) = 1 END AS is_array FROM fila_mensagens
)"""
_AMOUNT_FROM_DECIMAL_COMMA = sql.parse_amount(
    "if((body ->> 'valor_total') LIKE '%,%', replace(body ->> 'valor_total', ',', '.'), NULL)"
)
_TIMESTAMP_FROM_EPOCH = """CASE WHEN regexp_full_match((body -> 'data_venda')::VARCHAR, '[0-9]{1,10}')
    THEN to_timestamp((body ->> 'data_venda')::BIGINT) END"""
_REPAIR_CONDITIONS = {
    "array": "is_array",
    "comma": f"{_AMOUNT_FROM_DECIMAL_COMMA} NOT NULL",
    "epoch": f"{_TIMESTAMP_FROM_EPOCH} NOT NULL",
}
QUEUE_REDRIVE_DEAD_LETTERS_SQL = f"""
SELECT mensagem_id, tentativa, {sql.SALE}, {sql.concat_matching_names(_REPAIR_CONDITIONS)} AS repairs, {sql.day()} AS dt
FROM ({sql.json_sales(f"({_UNWRAPPED_MESSAGES})", valor_total=_AMOUNT_FROM_DECIMAL_COMMA, data_venda=_TIMESTAMP_FROM_EPOCH)})
JOIN ({sql.json_bodies(f"({_UNWRAPPED_MESSAGES})")}) USING (mensagem_id, tentativa)
WHERE data_venda IS NOT NULL
    AND mensagem_id NOT IN (SELECT mensagem_id FROM ({sql.JSON_SALES}) WHERE data_venda IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY mensagem_id ORDER BY tentativa) = 1"""


def stream_events_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the typed event stream unchanged into the raw lake, limiting the rows per file."""
    workspace, run = _new_job(spark, "events-to-lake")
    events_df = EVENTS.stream(spark, data_dir)
    return landing.land_events(
        events_df, workspace.path(RAW_LAKE), run, max_rows_per_file=5_000_000
    ).read()


STREAM_EVENTS_TO_LAKE_SQL = f"SELECT {sql.SALE}, {sql.day()} AS dt FROM eventos_venda"


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event stream into the raw lake, deduplicating redelivered sales."""
    workspace, run = _new_job(spark, "distinct-sales")
    return landing.ingest_deduplicated(
        EVENTS.stream(spark, data_dir), workspace.path(RAW_LAKE), run
    ).read()


STREAM_DROP_REDELIVERIES_SQL = (
    f"SELECT DISTINCT {sql.SALE}, {sql.day()} AS dt FROM eventos_venda"
)


def stream_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append per-category totals for each closed 30-second window to the lake."""
    workspace, run = _new_job(spark, "window-sales")
    return windows.stream_window_totals(
        EVENTS.stream(spark, data_dir), workspace.path(WINDOW_LAKE), run
    ).read()


STREAM_WINDOW_SALES_SQL = f"""
SELECT *, {sql.day("window_start")} AS dt
FROM ({sql.windows("eventos_venda")}) WHERE {sql.is_window_closed("window_end")}"""


def stream_window_sales_late_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window job after each of three batches, restoring open windows and dropping late sales."""
    workspace, run = _new_job(spark, "restarted-window-sales")
    for events_df in _stream_after_each_batch(spark, data_dir, workspace.path("inbox")):
        lake = windows.stream_window_totals(events_df, workspace.path(WINDOW_LAKE), run)
    return lake.read()


# For each batch, the maximum event time of all earlier batches, which determines its watermark.
_WATERMARK_CTES = f"""delivered AS (SELECT *, {sql.batch_number()} AS delivery FROM eventos_venda),
frontiers AS (
    SELECT delivery,
        max(max(data_venda)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM delivered GROUP BY delivery
)"""
STREAM_WINDOW_SALES_LATE_RESTART_SQL = f"""
WITH {_WATERMARK_CTES},
kept AS (
    SELECT * FROM delivered JOIN frontiers USING (delivery)
    WHERE frontier IS NULL OR {sql.WINDOW_END} > frontier - INTERVAL 1 MINUTE
)
SELECT *, {sql.day("window_start")} AS dt FROM ({sql.windows("kept")}) WHERE {sql.is_window_closed("window_end")}"""


def stream_queue_to_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline end to end, from queue messages through the raw lake to stored window totals."""
    workspace, run = _new_job(spark, "queue-to-windows")
    job = DataLakeJob(spark, workspace.path("datalake"), run)
    return job.follow_queue(QUEUE.stream(spark, data_dir)).read().drop("dt")


STREAM_QUEUE_TO_WINDOW_SALES_SQL = f"""
WITH landed AS ({sql.JSON_SALES})
SELECT * FROM ({sql.windows("landed")}) WHERE {sql.is_window_closed("window_end", "landed")}"""


def stream_windows_with_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process three batches in one job that merges late sales, compacts both lakes and expires old partitions."""
    workspace = Workspace(spark, "maintained-windows")
    file_store = FileStore(spark, workspace.root)
    feed_path = workspace.path("feed")

    def publish_batches(query: StreamingQuery) -> None:
        for batch_index, batch_df in enumerate(
            deliveries(EVENTS.read(spark, data_dir), "recebido_em", BATCH_CUTOFFS)
        ):
            # Stage each batch and then move it into place, so the job never reads a partial batch.
            batch_df.write.parquet(workspace.path("arriving"))
            file_store.move(workspace.path("arriving"), f"{feed_path}/{batch_index}")
            process_available_input(query)

    file_store.make_folder(feed_path)
    run = StreamRun(
        workspace.path("checkpoint"), every_seconds=1, attend=publish_batches
    )
    maintenance = MaintenanceConfig(
        merge_late=True,
        compact_every=1,
        keep_from=WINDOW_RETENTION_CUTOFF,
        expire=workspace.remove,
    )
    job = DataLakeJob(spark, workspace.path("datalake"), run, upkeep=maintenance)
    return job.follow_events(
        read_parquet_stream(spark, f"{feed_path}/*", EVENTS.schema)
    ).read()


STREAM_WINDOWS_WITH_MAINTENANCE_SQL = f"""
WITH {_WATERMARK_CTES}
SELECT categoria, {sql.WINDOW_START} AS window_start, {sql.WINDOW_END} AS window_end, {sql.MEASURES},
    count(*) FILTER ({sql.WINDOW_END} <= frontier - INTERVAL 1 MINUTE) AS late_rows, {sql.day()} AS dt
FROM delivered JOIN frontiers USING (delivery)
WHERE {sql.is_window_closed("window_end")} AND dt >= '{WINDOW_RETENTION_CUTOFF}' GROUP BY ALL"""


def stream_sliding_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append per-category totals over five-minute windows that slide every minute."""
    workspace, run = _new_job(spark, "sliding-window-sales")
    events_df = EVENTS.stream(spark, data_dir)
    path = workspace.path(WINDOW_LAKE)
    return (
        windows.stream_window_totals(
            events_df, path, run, seconds=300, slide_seconds=60
        )
        .read()
        .drop("dt")
    )


STREAM_SLIDING_WINDOW_SALES_SQL = f"""
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, data_venda) - to_minutes(unnest(range(5))) AS window_start
    FROM eventos_venda
)
SELECT categoria, window_start, window_start + INTERVAL 5 MINUTE AS window_end, {sql.MEASURES}
FROM placed WHERE {sql.is_window_closed("window_end")} GROUP BY ALL"""


def stream_enriched_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hourly totals by the customer's state and the category's department."""
    workspace, run = _new_job(spark, "enriched-window-sales")
    lake = windows.stream_state_and_department_totals(
        EVENTS.stream(spark, data_dir),
        CUSTOMERS.read(spark, data_dir),
        CATEGORIES.read(spark, data_dir),
        workspace.path(WINDOW_LAKE),
        run,
        look_ahead=True,
    )
    return lake.read().drop("dt")


STREAM_ENRICHED_WINDOW_SALES_SQL = f"""
SELECT uf, departamento, time_bucket(INTERVAL 1 HOUR, data_venda) AS window_start,
    time_bucket(INTERVAL 1 HOUR, data_venda) + INTERVAL 1 HOUR AS window_end, {sql.MEASURES}
FROM eventos_venda LEFT JOIN cadastro_clientes USING (cliente_id) LEFT JOIN cadastro_categorias USING (categoria)
WHERE {sql.is_window_closed("window_end")} GROUP BY ALL"""


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's sales with a 30-minute inactivity gap and append sessions as they close."""
    workspace, run = _new_job(spark, "customer-sessions")
    lake = windows.stream_sessions(
        EVENTS.stream(spark, data_dir), workspace.path("sessions"), run
    )
    return lake.read().drop("dt")


STREAM_CUSTOMER_SESSIONS_SQL = f"""
WITH sales AS (
    SELECT *, data_venda > lag(data_venda) OVER timeline + INTERVAL 30 MINUTE AS after_a_pause
    FROM eventos_venda WHERE cliente_id IS NOT NULL AND data_venda IS NOT NULL
    WINDOW timeline AS (PARTITION BY cliente_id ORDER BY data_venda)
),
numbered AS (
    SELECT *, count(*) FILTER (after_a_pause) OVER (PARTITION BY cliente_id ORDER BY data_venda) AS visit FROM sales
)
SELECT cliente_id, min(data_venda) AS session_start, max(data_venda) + INTERVAL 30 MINUTE AS session_end,
    {sql.MEASURES}
FROM numbered GROUP BY cliente_id, visit HAVING {sql.is_window_closed("session_end", "sales")}"""


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored table of running totals per product over three batches."""
    workspace, run = _new_job(spark, "product-totals")
    for events_df in _stream_after_each_batch(spark, data_dir, workspace.path("inbox")):
        table = tables.stream_product_totals(
            events_df, workspace.path("product_totals"), run
        )
    return cast_amounts_to_double(table.read())


STREAM_PRODUCT_TOTALS_SQL = f"""
SELECT produto_id, {sql.MEASURES}, min(data_venda) AS first_sale, max(data_venda) AS last_sale
FROM eventos_venda GROUP BY ALL"""


def stream_match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sales and adjustments streams to find sales cancelled within an hour."""
    workspace, run = _new_job(spark, "quick-cancellations")
    sales_df = EVENTS.stream(spark, data_dir)
    adjustments_df = ADJUSTMENTS.stream(spark, data_dir)
    lake = cancellations.stream_quick_cancellations(
        sales_df, adjustments_df, workspace.path("cancellations"), run
    )
    return lake.read().drop("dt")


STREAM_MATCH_CANCELLATIONS_SQL = """
SELECT evento_id, cliente_id, valor_total, data_venda, ajuste_id, ajustado_em
FROM eventos_venda
JOIN (SELECT DISTINCT ajuste_id, ajustado_em, evento_id FROM ajustes_venda WHERE operacao = 'D') USING (evento_id)
WHERE ajustado_em BETWEEN data_venda AND data_venda + INTERVAL 1 HOUR"""


def stream_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the customer table by applying upserts and deletes from its CDC stream."""
    workspace, run = _new_job(spark, "customer-replica")
    replica = tables.CustomerReplica(spark, workspace.path("customers"))
    replica.load(CUSTOMERS.read(spark, data_dir))
    replica.follow(CUSTOMER_CHANGES.stream(spark, data_dir), run)
    return replica.read()


STREAM_UPSERT_CUSTOMERS_SQL = sql.CURRENT_CUSTOMERS
