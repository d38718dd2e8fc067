"""Queries that write, inspect and maintain the raw lake."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remanso.functions.frames import create_empty_df
from remanso.functions.measures import cast_amounts_to_double, aggregate_sale_measures
from remanso.functions.times import to_utc_date
from remanso.operators.changes import change_versions, deleted_customers
from remanso.operators.integration import union_by_name
from remanso.operators.json_messages import extract_string_fields
from remanso.operators.sampling import stratified_sample
from remanso.operators.windows import window_totals
from remanso.plans import inspection, maintenance
from remanso.plans.exports import EXPORT_OPTIONS, export
from remanso.plans.publishing import append_populated_columns
from remanso.queries import sql_fragments as sql
from remanso.queries.common import (
    BATCH_CUTOFFS,
    RAW_LAKE,
    WINDOW_LAKE,
    read_dated_sales,
)
from remanso.schemas import LAKE_SALE_SCHEMA, SALE_COLUMNS
from remanso.session import run_concurrently
from remanso.sources.lake import Lake, with_partition_date
from remanso.sources.retail import CUSTOMER_CHANGES, EVENTS, QUEUE, deliveries
from remanso.sources.workspace import Workspace

SCANNED_DAY = datetime.date(2025, 3, 14)
RETENTION_CUTOFF = datetime.date(2025, 3, 24)
EVOLVING_FIELDS = ("categoria", "canal", "cupom", "entrega")


def lake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty raw lake with the full event history and read it back."""
    sales = with_partition_date(EVENTS.read(spark, data_dir).select(*SALE_COLUMNS))
    return Lake.create(sales, Workspace(spark, "backfill").path(RAW_LAKE)).read()


LAKE_BACKFILL_SQL = f"SELECT {sql.SALE}, {sql.day()} AS dt FROM eventos_venda"


def lake_scan_day(
    spark: SparkSession, data_dir: str, day: datetime.date | None = SCANNED_DAY
) -> DataFrame:
    """Read one daily partition of the raw lake without scanning the others."""
    return Lake.create(
        read_dated_sales(spark, data_dir), Workspace(spark, "scan-day").path(RAW_LAKE)
    ).read_day(day)


LAKE_SCAN_DAY_SQL = f"SELECT * FROM ({sql.DATED_SALES}) WHERE dt = '{SCANNED_DAY}'"


def lake_file_inventory(
    spark: SparkSession, data_dir: str, max_rows_per_file: int = 100_000
) -> DataFrame:
    """Write an inventory of the lake's files with their row counts and sizes, and summarize it per day."""
    workspace = Workspace(spark, "file-inventory")
    lake = Lake.create(
        read_dated_sales(spark, data_dir), workspace.path(RAW_LAKE), max_rows_per_file
    )
    return inspection.layout_by_day(
        workspace.store(inspection.file_inventory(lake), "inventory")
    )


def lake_first_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily partitions sorted by sale time, and return the first 50 rows of each."""
    sort_columns = [
        "data_venda",
        *(name for name in SALE_COLUMNS if name != "data_venda"),
    ]
    lake = Lake.create(
        read_dated_sales(spark, data_dir),
        Workspace(spark, "preview").path(RAW_LAKE),
        order_by=sort_columns,
    )
    return inspection.preview_rows_by_day(lake, 50)


LAKE_FIRST_FILE_PREVIEW_SQL = f"""
SELECT dt, (row_number() OVER stored)::INTEGER AS ordinal, {sql.SALE}
FROM ({sql.DATED_SALES})
WINDOW stored AS (
    PARTITION BY dt ORDER BY data_venda, {", ".join(f"{name} NULLS FIRST" for name in SALE_COLUMNS)}
)
QUALIFY ordinal <= 50"""


def lake_daily_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns and row counts per day for the raw and window datasets, and reconcile their totals."""
    workspace = Workspace(spark, "daily-check")
    sales = read_dated_sales(spark, data_dir)
    datasets = {
        RAW_LAKE: sales,
        WINDOW_LAKE: with_partition_date(window_totals(sales), "window_start"),
    }
    write_tasks = [
        partial(Lake.create, df, workspace.path(name)) for name, df in datasets.items()
    ]
    return cast_amounts_to_double(
        inspection.daily_check(*run_concurrently(spark, write_tasks))
    )


LAKE_DAILY_CHECK_SQL = f"""
SELECT 'filas' AS dataset, dt, '{",".join(SALE_COLUMNS)}' AS column_names, count(*) AS row_count,
    {sql.MEASURES}, true AS agrees
FROM ({sql.DATED_SALES}) GROUP BY dt
UNION ALL
SELECT 'spark', dt, 'categoria,window_start,window_end,qtd_eventos,faturamento,qtd_itens',
    count(DISTINCT (categoria, {sql.WINDOW_START})), {sql.MEASURES}, true
FROM ({sql.DATED_SALES}) GROUP BY dt"""


def lake_compact_files(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = maintenance.TARGET_FILE_BYTES,
) -> DataFrame:
    """Write separate files per arrival date, then compact the small files in each sale-date partition."""
    events = EVENTS.read(spark, data_dir).filter(F.isnotnull("data_venda"))
    lake = Lake(spark, Workspace(spark, "compaction").path(RAW_LAKE), LAKE_SALE_SCHEMA)
    lake.append_apart(
        with_partition_date(
            events.select(*SALE_COLUMNS, to_utc_date("recebido_em").alias("arrival"))
        ),
        "arrival",
    )

    counts_before = lake.row_counts(lake.files())
    maintenance.compact(lake, target_bytes)
    counts_after = lake.row_counts(lake.files())
    file_counts = {
        "files_before": lake.by_partition(counts_before, "long"),
        "files_after": lake.by_partition(counts_after, "long"),
    }
    return cast_amounts_to_double(
        lake.read()
        .groupBy("dt")
        .agg(*aggregate_sale_measures())
        .withColumns(file_counts)
    )


def lake_erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the IDs of deleted customers to null in the raw lake, keeping their sales in the totals."""
    lake = Lake.create(
        read_dated_sales(spark, data_dir), Workspace(spark, "erasure").path(RAW_LAKE)
    )
    maintenance.erase_ids(
        lake, deleted_customers(change_versions(CUSTOMER_CHANGES.read(spark, data_dir)))
    )
    return lake.read()


LAKE_ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH deleted AS (
    SELECT cliente_id FROM mudancas_cliente
    GROUP BY cliente_id HAVING last(operacao ORDER BY alterado_em, mudanca_id) = 'D'
)
SELECT * REPLACE (if(cliente_id IN (FROM deleted), NULL, cliente_id) AS cliente_id) FROM ({sql.DATED_SALES})"""


def lake_expire_days(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = RETENTION_CUTOFF
) -> DataFrame:
    """Replace partitions before the cutoff with archived category totals; return archived and retained totals."""
    workspace = Workspace(spark, "retention")
    lake = Lake.create(read_dated_sales(spark, data_dir), workspace.path(RAW_LAKE))
    archive_path = workspace.path("archive")
    for partition_dir in maintenance.archive_days(lake, archive_path, cutoff):
        workspace.remove(partition_dir)
    return cast_amounts_to_double(
        maintenance.category_totals_by_day(lake, archive_path)
    )


LAKE_EXPIRE_DAYS_SQL = f"""
SELECT dt, categoria, if(dt < '{RETENTION_CUTOFF}', 'summary', 'detail') AS kept_as, {sql.MEASURES}
FROM ({sql.DATED_SALES}) GROUP BY ALL"""


def lake_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three message batches, each with only its populated fields, and read them with a merged schema."""
    lake = Lake(spark, Workspace(spark, "schema-evolution").path("messages"))
    columns = ["mensagem_id", "tentativa", "load_number", *EVOLVING_FIELDS]
    for batch_number, messages in enumerate(
        deliveries(QUEUE.read(spark, data_dir), "recebido_em", BATCH_CUTOFFS), 1
    ):
        parsed_messages = extract_string_fields(messages, EVOLVING_FIELDS).withColumn(
            "load_number", F.lit(batch_number)
        )
        batch = with_partition_date(parsed_messages, "recebido_em").select(
            *columns, "dt"
        )
        append_populated_columns(batch, lake, f"load-{batch_number}", EVOLVING_FIELDS)
    stored_dfs = [lake.read()] if lake.folders() else []
    return union_by_name([create_empty_df(spark, batch.schema), *stored_dfs]).select(
        *columns
    )


_STRING_FIELDS = ", ".join(
    f"if(json_type(body, '{name}') = 'VARCHAR', body ->> '{name}', NULL) AS {name}"
    for name in EVOLVING_FIELDS
)
LAKE_SCHEMA_EVOLUTION_SQL = f"""
SELECT mensagem_id, tentativa, {sql.batch_number()} AS load_number, {_STRING_FIELDS}
FROM ({sql.JSON_BODIES}) WHERE body IS NOT NULL"""


def lake_export_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw lake as JSON and CSV, then read each export back and compute its daily totals."""
    workspace = Workspace(spark, "export")
    lake = Lake.create(read_dated_sales(spark, data_dir), workspace.path(RAW_LAKE))
    exports = run_concurrently(
        spark,
        [partial(export, lake, workspace.path(name), name) for name in EXPORT_OPTIONS],
    )
    exported_sales = union_by_name(
        df.withColumn("file_format", F.lit(name))
        for name, df in zip(EXPORT_OPTIONS, exports)
    )
    return cast_amounts_to_double(
        exported_sales.groupBy("file_format", "dt").agg(*aggregate_sale_measures())
    )


LAKE_EXPORT_FORMATS_SQL = f"""
SELECT unnest({list(EXPORT_OPTIONS)}) AS file_format, *
FROM (SELECT dt, {sql.MEASURES} FROM ({sql.DATED_SALES}) GROUP BY dt)"""


def lake_stratified_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample containing an exact fraction of each day's sales."""
    sample = stratified_sample(read_dated_sales(spark, data_dir), "dt", fraction, seed)
    return sample.select("dt", F.col("stratum_rows").alias("day_rows"), *SALE_COLUMNS)
