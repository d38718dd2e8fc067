"""Queries that crawl folders and register them in the catalog."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from remanso.functions.frames import create_empty_df
from remanso.functions.measures import (
    MEASURES,
    cast_amounts_to_double,
    aggregate_sale_measures,
)
from remanso.operators.csv_files import infer_schemas
from remanso.operators.relationships import infer_foreign_keys
from remanso.plans.crawling import crawl, sync_lake
from remanso.plans.discovery import discover_tables
from remanso.queries import sql_fragments as sql
from remanso.queries.common import (
    RAW_LAKE,
    SECOND_BATCH_CUTOFF,
    read_dated_sales,
    new_catalog_database,
    new_catalog_table,
)
from remanso.schemas import ID, LAKE_SALE_SCHEMA, SALE_COLUMNS
from remanso.session import run_concurrently
from remanso.sources.lake import Lake, with_partition_date
from remanso.sources.replay import lay_out_tree, restore_files
from remanso.sources.retail import (
    DELIVERED_FILES,
    EVENTS,
    FILE_LINES,
    INPUT_TABLES,
    QUEUE,
    deliveries,
)
from remanso.sources.workspace import Workspace

CATALOG_RETENTION_CUTOFF = datetime.date(2025, 3, 10)


def catalog_recrawl_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw lake in the catalog, append new date partitions, and recrawl to make them queryable."""
    workspace = Workspace(spark, "recrawl")
    sales_df = read_dated_sales(spark, data_dir)
    lake = Lake(spark, workspace.path(RAW_LAKE), sales_df.schema)
    table = new_catalog_table(spark, workspace)
    crawl_number_by_day = {}
    for crawl_number, batch_df in enumerate(
        deliveries(sales_df, "data_venda", [SECOND_BATCH_CUTOFF]), 1
    ):
        lake.append(batch_df)
        crawl_number_by_day |= {
            partition.removeprefix("dt="): crawl_number
            for partition in crawl(lake.path, table)
        }
    registered_df = (
        table.read() if table.exists() else create_empty_df(spark, sales_df.schema)
    )
    totals_df = cast_amounts_to_double(
        registered_df.groupBy("dt").agg(*aggregate_sale_measures())
    )
    return totals_df.select(
        "dt",
        lake.by_partition(crawl_number_by_day, "int").alias("found_by_crawl"),
        *MEASURES,
    )


CATALOG_RECRAWL_LAKE_SQL = f"""
SELECT dt, if(dt < '{SECOND_BATCH_CUTOFF.date()}', 1, 2) AS found_by_crawl, {sql.MEASURES}
FROM ({sql.DATED_SALES}) GROUP BY ALL"""


def catalog_sync_lake_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the raw lake before and after partitions are added, appended to and removed, and report the changes."""
    workspace = Workspace(spark, "sync")
    events_df = EVENTS.read(spark, data_dir).dropna(subset="data_venda")
    lake = Lake(spark, workspace.path(RAW_LAKE), LAKE_SALE_SCHEMA)
    table = new_catalog_table(spark, workspace)
    initial_df, incremental_df = (
        with_partition_date(df.select(*SALE_COLUMNS))
        for df in deliveries(events_df, "recebido_em", [SECOND_BATCH_CUTOFF])
    )
    lake.append(initial_df)
    sync_lake(lake.path, table)
    lake.append(incremental_df)
    for day in lake.days():
        if day < CATALOG_RETENTION_CUTOFF:
            workspace.remove(f"{lake.path}/{lake.folder(day)}")
    return sync_lake(lake.path, table)


CATALOG_SYNC_LAKE_CHANGES_SQL = f"""
SELECT dt, CASE WHEN rows_after IS NULL THEN 'removed' WHEN rows_before IS NULL THEN 'added'
    WHEN rows_before <> rows_after THEN 'changed' ELSE 'unchanged' END AS change_kind, rows_before, rows_after
FROM (
    SELECT {sql.day()} AS dt, nullif(count(*) FILTER (recebido_em < '{SECOND_BATCH_CUTOFF}'), 0) AS rows_before,
        if(dt < '{CATALOG_RETENTION_CUTOFF}', NULL, count(*)) AS rows_after
    FROM eventos_venda WHERE data_venda IS NOT NULL GROUP BY dt
) WHERE coalesce(rows_before, rows_after) IS NOT NULL"""


def catalog_infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each CSV file in the inbox."""
    return infer_schemas(FILE_LINES.read(spark, data_dir))


CATALOG_INFER_CSV_SCHEMAS_SQL = f"""
WITH {sql.CSV_RECORDS},
header_fields AS (
    SELECT arquivo, generate_subscripts(names, 1)::INTEGER AS ordinal, unnest(names) AS column_name FROM headers
),
cells AS (
    SELECT arquivo, generate_subscripts(fields, 1) AS ordinal, trim(unnest(fields), ' ') AS cell FROM records
)
SELECT arquivo, ordinal, column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN count(cell) = count({sql.parse_integer("cell")}) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+([.][0-9]+)?')) THEN 'decimal'
        WHEN count(cell) = count({sql.parse_timestamp("cell")}) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(cell) AS value_count
FROM header_fields LEFT JOIN (FROM cells WHERE cell <> '') USING (arquivo, ordinal)
GROUP BY arquivo, ordinal, column_name"""


def catalog_crawl_mixed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales as Parquet, messages as JSON and the inbox as CSV, then discover the exported tables."""
    workspace = Workspace(spark, "discovery")
    root_path = workspace.path("tree")
    export_tasks = [
        partial(
            Lake.create, read_dated_sales(spark, data_dir), f"{root_path}/{RAW_LAKE}"
        ),
        partial(
            QUEUE.read(spark, data_dir).write.partitionBy("produtor").json,
            f"{root_path}/mensagens",
        ),
        partial(restore_files, FILE_LINES.read(spark, data_dir), f"{root_path}/inbox"),
    ]
    run_concurrently(spark, export_tasks)
    return discover_tables(
        spark,
        root_path,
        new_catalog_database(spark, workspace),
        workspace.path("listing"),
    )


def catalog_discover_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the directory tree of delivered files, register its tables, and report files that belong to no table."""
    workspace = Workspace(spark, "delivered-tree")
    root_path = workspace.path("tree")
    database = new_catalog_database(spark, workspace)
    lay_out_tree(DELIVERED_FILES.read(spark, data_dir), root_path)
    return discover_tables(spark, root_path, database, workspace.path("listing"))


def catalog_discover_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign key relationships between the input tables and report their coverage."""
    return infer_foreign_keys(
        {table.name: table.read(spark, data_dir) for table in INPUT_TABLES}
    )


_ID_VALUES = " UNION ALL ".join(
    f"SELECT '{table.name}.{field.name}' AS name, {field.name} AS id FROM {table.name}"
    for table in INPUT_TABLES
    for field in table.schema
    if field.dataType == ID
)
CATALOG_DISCOVER_RELATIONSHIPS_SQL = f"""
WITH ids AS (SELECT name, id, count(*) AS copies FROM ({_ID_VALUES}) WHERE id IS NOT NULL GROUP BY ALL),
id_columns AS (SELECT name, count(*) AS distinct_values, max(copies) = 1 AS is_key FROM ids GROUP BY name),
keys AS (SELECT name AS key_column, id FROM ids JOIN id_columns USING (name) WHERE is_key)
SELECT name AS id_column, key_column, distinct_values, count(*) AS matched_values,
    matched_values / distinct_values AS coverage
FROM ids JOIN keys USING (id) JOIN id_columns USING (name) WHERE name <> key_column
GROUP BY name, key_column, distinct_values HAVING coverage >= 0.5"""
