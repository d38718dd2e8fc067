"""Command-line interface: `python -m remanso <job> --help`. Each `@job` function is a subcommand."""

import datetime
import json
import typing
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from remanso import schemas
from remanso.commands import CommandLine
from remanso.functions.csv_records import UTF_8, CsvDialect
from remanso.functions.times import SECONDS_PER_HOUR
from remanso.operators import quality
from remanso.operators.changes import change_versions, deleted_customers
from remanso.operators.windows import ALLOWED_DELAY_SECONDS, WINDOW_SECONDS
from remanso.plans import (
    crawling,
    database_transfers,
    exports,
    flows,
    inspection,
    lifecycle,
    maintenance,
)
from remanso.plans.discovery import discover_tables
from remanso.plans.flow_descriptions import build_flow
from remanso.plans.order_tables import OrderTables
from remanso.queries import all_queries
from remanso.sources.catalog import DEFAULT_FORMAT, CatalogTable, create_database
from remanso.sources.database import Database
from remanso.sources.lake import RAW_DATASET, WINDOW_DATASET, Lake, with_partition_date
from remanso.sources.streams import read_parquet_stream
from remanso.streaming import cancellations, file_loads, landing, tables, windows
from remanso.streaming.datalake import DataLakeJob, MaintenanceConfig
from remanso.streaming.dead_letters import DeadLetterStore
from remanso.streaming.runs import StreamRun

_CLI = CommandLine("remanso", "Data ingestion and sales analytics on Spark.")
job, main = _CLI.job, _CLI.main


@job
def land_queue(
    spark: SparkSession,
    queue: str,
    lake: str,
    dead_letters: str,
    checkpoint: str,
    max_rows_per_file: int | None = None,
    max_files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> None:
    """Ingest sales from a directory of queue messages into the raw lake, dead-lettering invalid messages."""
    messages_df = read_parquet_stream(
        spark, queue, schemas.QUEUE_DELIVERY_SCHEMA, max_files_per_batch
    )
    landing.ingest_queue(
        messages_df,
        lake,
        dead_letters,
        StreamRun(checkpoint, every_seconds),
        max_rows_per_file,
    )


@job
def window_sales(
    spark: SparkSession,
    events: str,
    lake: str,
    checkpoint: str,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = ALLOWED_DELAY_SECONDS,
    slide_seconds: int | None = None,
    every_seconds: int | None = None,
) -> None:
    """Aggregate a directory of sale events by category and window, and append finalized windows to a lake."""
    sales_df = read_parquet_stream(spark, events, schemas.SALE_SCHEMA)
    run = StreamRun(checkpoint, every_seconds)
    windows.stream_window_totals(
        sales_df, lake, run, window_seconds, delay_seconds, slide_seconds
    )


@job
def queue_to_windows(
    spark: SparkSession,
    queue: str,
    datalake: str,
    checkpoint: str,
    typed_events: bool = False,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = ALLOWED_DELAY_SECONDS,
    max_rows_per_file: int | None = None,
    every_seconds: int | None = None,
    merge_late: bool = False,
    compact_every: int | None = None,
    keep_from: datetime.date | None = None,
) -> None:
    """Ingest queue messages or typed events, aggregate them by window and run maintenance, once or continuously."""
    run = StreamRun(checkpoint, every_seconds)
    config = MaintenanceConfig(merge_late, compact_every, keep_from)
    pipeline = DataLakeJob(
        spark, datalake, run, window_seconds, delay_seconds, config, max_rows_per_file
    )
    if typed_events:
        pipeline.follow_events(read_parquet_stream(spark, queue, schemas.SALE_SCHEMA))
    else:
        pipeline.follow_queue(
            read_parquet_stream(spark, queue, schemas.QUEUE_DELIVERY_SCHEMA)
        )


@job
def customer_sessions(
    spark: SparkSession,
    events: str,
    lake: str,
    checkpoint: str,
    gap_seconds: int = windows.SESSION_GAP_SECONDS,
    delay_seconds: int = ALLOWED_DELAY_SECONDS,
    every_seconds: int | None = None,
) -> None:
    """Sessionize a directory of sale events by customer, and append closed sessions to a lake."""
    sales_df = read_parquet_stream(spark, events, schemas.SALE_SCHEMA)
    run = StreamRun(checkpoint, every_seconds)
    windows.stream_sessions(sales_df, lake, run, gap_seconds, delay_seconds)


@job
def product_totals(
    spark: SparkSession,
    events: str,
    table: str,
    checkpoint: str,
    every_seconds: int | None = None,
) -> None:
    """Maintain a table of running totals per product from a directory of sale events."""
    sales_df = read_parquet_stream(spark, events, schemas.SALE_SCHEMA)
    run = StreamRun(checkpoint, every_seconds)
    tables.stream_product_totals(sales_df, table, run)


@job
def match_cancellations(
    spark: SparkSession,
    events: str,
    adjustments: str,
    lake: str,
    checkpoint: str,
    within_seconds: int = SECONDS_PER_HOUR,
    every_seconds: int | None = None,
) -> None:
    """Append sales cancelled within `--within-seconds` to a lake, regardless of which event arrives first."""
    sales_df = read_parquet_stream(spark, events, schemas.SALE_SCHEMA)
    run = StreamRun(checkpoint, every_seconds)
    adjustments_df = read_parquet_stream(
        spark, adjustments, schemas.SALE_ADJUSTMENT_SCHEMA
    )
    cancellations.stream_quick_cancellations(
        sales_df, adjustments_df, lake, run, within_seconds
    )


@job
def follow_customers(
    spark: SparkSession,
    change_log: str,
    table: str,
    checkpoint: str,
    register: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Apply a directory of CDC events to a customer table replica, optionally seeded from a `--register` snapshot."""
    replica = tables.CustomerReplica(spark, table)
    if register:
        replica.load(spark.read.schema(schemas.CUSTOMER_SCHEMA).parquet(register))
    replica.follow(
        read_parquet_stream(spark, change_log, schemas.CUSTOMER_CHANGE_SCHEMA),
        StreamRun(checkpoint, every_seconds),
    )
    return replica.read()


@job
def redrive(spark: SparkSession, dead_letters: str, lake: str) -> DataFrame:
    """Repair dead-lettered queue messages and write each recovered message to the raw lake once."""
    dead_letter_store = DeadLetterStore(spark, dead_letters)
    dead_letter_store.redrive(Lake(spark, lake, schemas.LAKE_SALE_SCHEMA))
    return dead_letter_store.recovered()


@job
def load_inbox(
    spark: SparkSession,
    inbox: str,
    lake: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
    every_seconds: int | None = None,
    delimiter: str = ",",
    encoding: str = UTF_8,
    decimal_mark: str = ".",
) -> None:
    """Clean new CSV files from an inbox directory and merge them into a lake with one row per sale."""
    run = StreamRun(checkpoint, every_seconds)
    dialect = CsvDialect(delimiter, encoding, decimal_mark)
    file_loads.load_inbox(
        spark, inbox, lake, quarantine, run, max_files_per_batch, dialect
    )


@job
def load_exports(
    spark: SparkSession,
    root: str,
    sources: str,
    lake: str,
    quarantine: str,
    checkpoint: str,
) -> None:
    """Append new CSV exports to a lake, using the per-directory dialects configured in a JSON file."""
    dialects = {
        directory: CsvDialect(**options)
        for directory, options in _read_json_file(sources).items()
    }
    file_loads.load_exports(spark, root, dialects, lake, quarantine, checkpoint)


@job
def load_orders(
    spark: SparkSession,
    inbox: str,
    quarantine: str,
    checkpoint: str,
    connection: Database,
) -> None:
    """Merge new JSON files of nested orders into the database's order and item tables."""
    file_loads.load_orders(
        spark, inbox, OrderTables(connection), quarantine, StreamRun(checkpoint)
    )


@job
def publish_sales(
    spark: SparkSession,
    staging: str,
    customers: str,
    products: str,
    output: str,
    quarantine: str,
) -> None:
    """Clean a staging extract, enrich it with customer and product data, and publish it partitioned by day."""
    flows.publish_sales(spark, staging, customers, products, output, quarantine)


@job
def run_flow(spark: SparkSession, description: str) -> None:
    """Run the ETL flow defined in a JSON file."""
    build_flow(spark, _read_json_file(description)).run()


@job
def backfill(
    spark: SparkSession, events: str, lake: str, max_rows_per_file: int | None = None
) -> None:
    """Backfill an empty raw lake from historical sale events."""
    Lake.create(
        with_partition_date(spark.read.parquet(events).select(*schemas.SALE_COLUMNS)),
        lake,
        max_rows_per_file,
    )


@job
def scan_day(
    spark: SparkSession, lake: str, day: datetime.date | None = None
) -> DataFrame:
    """Read one daily partition of a lake, defaulting to the current UTC date."""
    return Lake(spark, lake).read_day(day)


@job
def preview(spark: SparkSession, lake: str, rows: int = 50) -> DataFrame:
    """Read the first rows of the first file in each daily partition."""
    return inspection.preview_rows_by_day(Lake(spark, lake), rows)


@job
def inventory(spark: SparkSession, lake: str) -> DataFrame:
    """List a lake's data files with their row counts and sizes."""
    return inspection.file_inventory(Lake(spark, lake))


@job
def profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Profile a Parquet dataset: its columns, row count, and per-column completeness and cardinality."""
    return quality.profile_columns(spark.read.parquet(dataset))


@job
def daily_check(spark: SparkSession, datalake: str) -> DataFrame:
    """Reconcile a data lake's window totals with its raw events for each day."""
    raw_lake, window_lake = (
        Lake(spark, f"{datalake}/{name}") for name in (RAW_DATASET, WINDOW_DATASET)
    )
    return inspection.daily_check(raw_lake, window_lake)


@job
def compact(
    spark: SparkSession,
    lake: str,
    target_bytes: int = maintenance.TARGET_FILE_BYTES,
    before: datetime.date | None = None,
) -> None:
    """Compact the small files in each daily partition into a few large ones."""
    print(
        f"Compacted {len(maintenance.compact(Lake(spark, lake), target_bytes, before))} days"
    )


@job
def erase_customers(spark: SparkSession, lake: str, change_log: str) -> None:
    """Erase from a lake the ids of customers marked as deleted in the change log."""
    deleted_df = deleted_customers(change_versions(spark.read.parquet(change_log)))
    print(f"Rewrote {len(maintenance.erase_ids(Lake(spark, lake), deleted_df))} days")


@job
def archive(
    spark: SparkSession, lake: str, archive: str, cutoff: datetime.date
) -> None:
    """Archive totals for the days before a cutoff, and print the directories that are now safe to delete."""
    print(
        *maintenance.archive_days(
            Lake(spark, lake, schemas.LAKE_SALE_SCHEMA), archive, cutoff
        ),
        sep="\n",
    )


@job
def export(
    spark: SparkSession, lake: str, output: str, file_format: str = "csv"
) -> None:
    """Export a lake to CSV or JSON files and verify that the data round-trips unchanged."""
    exports.export(Lake(spark, lake), output, file_format)


@job
def crawl(
    spark: SparkSession,
    folder: str,
    table: str,
    file_format: str = DEFAULT_FORMAT,
    database: str = crawling.CATALOG_DATABASE,
    delimiter: str = ",",
    encoding: str = UTF_8,
) -> None:
    """Register a directory as a catalog table, or update the existing table's schema and partitions."""
    create_database(spark, database)
    options = {"sep": delimiter, "encoding": encoding} if file_format == "csv" else {}
    added_partitions = crawling.crawl(
        folder, CatalogTable(spark, f"{database}.{table}"), file_format, **options
    )
    print(f"Added {len(added_partitions)} partitions")


@job
def sync_lake(
    spark: SparkSession,
    lake: str,
    table: str,
    database: str = crawling.CATALOG_DATABASE,
) -> DataFrame:
    """Crawl a lake and report the daily partitions added, removed or changed since the last sync."""
    create_database(spark, database)
    return crawling.sync_lake(lake, CatalogTable(spark, f"{database}.{table}"))


@job
def discover(
    spark: SparkSession,
    root: str,
    listing: str,
    database: str = crawling.CATALOG_DATABASE,
) -> DataFrame:
    """Discover Parquet, ORC, JSON and CSV tables in a directory tree and register them in the catalog."""
    create_database(spark, database)
    return discover_tables(spark, root, database, listing)


@job
def create_table(
    spark: SparkSession, table: str, columns: str, table_format: str = DEFAULT_FORMAT
) -> None:
    """Create a catalog table from a DDL column list if it does not already exist."""
    CatalogTable(spark, table).create(
        StructType.fromDDL(columns), table_format, if_absent=True
    )


@job
def insert(
    spark: SparkSession,
    table: str,
    dataset: str | None = None,
    values: str | None = None,
) -> None:
    """Append a Parquet dataset or a JSON list of rows to a catalog table, only if every value fits the schema."""
    if (dataset is None) == (values is None):
        raise SystemExit("Give either --dataset or --values")
    if dataset:
        lifecycle.insert_checked(
            CatalogTable(spark, table), spark.read.parquet(dataset)
        )
    else:
        lifecycle.insert_literals(
            CatalogTable(spark, table), json.loads(values, parse_float=str)
        )


@job
def select(spark: SparkSession, table: str, order_by: str) -> DataFrame:
    """Read a catalog table sorted by a SQL ORDER BY list, and add row numbers."""
    return lifecycle.select_ordered(CatalogTable(spark, table), order_by)


@job
def table_lifecycle(
    spark: SparkSession, dataset: str, table: str, table_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Smoke-test a catalog: create a table for a Parquet dataset, load it, read it in order, and purge it."""
    df = spark.read.parquet(dataset)
    return lifecycle.run_table_lifecycle(df, table, table_format, df.schema)


@job
def load_database(
    spark: SparkSession,
    lake: str,
    products: str,
    target: str,
    connection: Database,
    table: str = RAW_DATASET,
) -> None:
    """Crawl the raw lake and overwrite a database table with daily totals per product."""
    create_database(spark, crawling.CATALOG_DATABASE)
    database_transfers.load_daily_product_totals(
        Lake(spark, lake),
        CatalogTable(spark, f"{crawling.CATALOG_DATABASE}.{table}"),
        spark.read.parquet(products),
        connection,
        target,
    )


@job
def extract(
    spark: SparkSession,
    table: str,
    split_by: str,
    output: str,
    connection: Database,
    slices: int | None = None,
) -> None:
    """Extract a full database table to Parquet using parallel partitioned reads."""
    database_transfers.extract_table(connection, table, split_by, output, slices)


@job
def extract_new(
    spark: SparkSession,
    table: str,
    time: str,
    split_by: str,
    lake: str,
    connection: Database,
) -> None:
    """Incrementally extract a database table to a lake, appending rows newer than any already extracted."""
    database_transfers.extract_new_rows(
        connection, table, time, split_by, Lake(spark, lake)
    )


@job
def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a directory of retail tables."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"No query is named {name}. Choose from: {', '.join(queries)}")
    return queries[name](spark, data_dir)


def _read_json_file(path: str) -> typing.Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))
