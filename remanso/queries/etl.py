"""Queries that ingest, clean, integrate and publish sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remanso.functions.csv_records import CsvDialect
from remanso.functions.measures import cast_amounts_to_double, aggregate_sale_measures
from remanso.operators import cleaning
from remanso.operators.changes import customer_versions, with_customer_at_sale_time
from remanso.operators.csv_files import parse_lines
from remanso.operators.integration import LookupTable, enrich, union_by_name
from remanso.operators.joins import lookup
from remanso.operators.json_messages import parse_messages
from remanso.plans.flow_descriptions import build_flow
from remanso.plans.flows import publish_sales
from remanso.plans.order_tables import ORDER, ORDER_ITEM, OrderTables
from remanso.plans.publishing import republish
from remanso.plans.star_schema import build_star_schema
from remanso.queries import sql_fragments as sql
from remanso.queries.common import SECOND_BATCH_CUTOFF, read_staged_sales
from remanso.schemas import REQUIRED_SALE_COLUMNS, SALE_SCHEMA, SALE_COLUMNS
from remanso.sources.database import Database
from remanso.sources.replay import lay_out_files, original_lines, restore_files
from remanso.sources.retail import (
    CATEGORIES,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    DELIVERED_FILES,
    EVENTS,
    FILE_LINES,
    PRODUCTS,
    QUEUE,
    STAGING,
    deliveries,
)
from remanso.sources.snapshots import SnapshotStore
from remanso.sources.workspace import Workspace, materialize
from remanso.streaming.file_loads import LOADED, load_exports, load_inbox, load_orders
from remanso.streaming.runs import StreamRun

BRANCH_DIALECTS = {
    "filiais/sul": CsvDialect(";", "ISO-8859-1", decimal_mark=","),
    "filiais/norte": CsvDialect(),
}
ORDER_FOLDER = "app/pedidos"


def etl_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV files with varying headers into the sale schema, keeping malformed lines and source metadata."""
    return parse_lines(FILE_LINES.read(spark, data_dir).drop("recebido_em"))


ETL_INGEST_CSV_SQL = sql.CSV_SALES


def etl_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON messages into the sale schema, keeping malformed messages with their error reason."""
    messages = QUEUE.read(spark, data_dir).select("mensagem_id", "tentativa", "corpo")
    return parse_messages(messages).drop("bad_fields")


ETL_INGEST_JSON_SQL = f"SELECT * EXCLUDE bad_fields FROM ({sql.JSON_SALES})"


def etl_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staging extract, drop incomplete rows, and deduplicate to the latest version of each sale."""
    return cleaning.clean(read_staged_sales(spark, data_dir), cleaning.SALE_RULES)


_LATEST_SALE_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("data_venda", *SALE_COLUMNS)
)
ETL_CLEAN_SALES_SQL = f"""
SELECT * FROM (SELECT {sql.CONVERTED_SALE} FROM vendas_brutas) WHERE {sql.IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY evento_id ORDER BY {_LATEST_SALE_ORDER}) = 1"""


def etl_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staging rows that fail validation, listing their missing and invalid required fields."""
    quarantine = SnapshotStore(
        spark, Workspace(spark, "rejected-rows").path("quarantine")
    )
    version = quarantine.add(
        cleaning.get_rejected_rows(
            cleaning.validate(read_staged_sales(spark, data_dir), cleaning.SALE_RULES)
        )
    )
    return quarantine.read(version).select(
        "origem", *REQUIRED_SALE_COLUMNS, "missing_columns", "invalid_columns"
    )


_MISSING_CONDITIONS = {
    name: f"coalesce(trim({name}, ' '), '') = ''" for name in REQUIRED_SALE_COLUMNS
}
_INVALID_CONDITIONS = {
    name: f"trim({name}, ' ') <> '' AND {sql.CONVERTED_FIELDS[name]} IS NULL"
    for name in REQUIRED_SALE_COLUMNS
}
ETL_REJECTED_ROWS_SQL = f"""
SELECT origem, {", ".join(REQUIRED_SALE_COLUMNS)},
    {sql.concat_matching_names(_MISSING_CONDITIONS)} AS missing_columns, {sql.concat_matching_names(_INVALID_CONDITIONS)} AS invalid_columns
FROM vendas_brutas WHERE missing_columns <> '' OR invalid_columns <> ''"""


def etl_repair_local_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staging amounts and timestamps that use Brazilian locale formats."""
    staged_sales = read_staged_sales(spark, data_dir).select(
        "origem", "evento_id", "valor_total", "data_venda"
    )
    return cleaning.repair_local_formats(staged_sales)


_LOCAL_AMOUNT = r"""
    CASE WHEN regexp_full_match(trim(valor_total, ' '), '(R\$ )?-?(\d+|\d{1,3}(\.\d{3})+),\d\d')
    THEN try_cast(replace(regexp_replace(valor_total, '[R$ .]', '', 'g'), ',', '.') AS DECIMAL(18, 2)) END"""
_LOCAL_TIME = r"""
    CASE WHEN regexp_full_match(trim(data_venda, ' '), '\d\d/\d\d/\d{4} \d\d:\d\d(:\d\d)?')
    THEN (try_strptime(trim(data_venda, ' '), ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) + INTERVAL 3 HOUR)
        AT TIME ZONE 'UTC' END"""
_REPAIRED_FIELDS = {
    "valor_total": f"coalesce({sql.CONVERTED_FIELDS['valor_total']}, {_LOCAL_AMOUNT})",
    "data_venda": f"coalesce({sql.CONVERTED_FIELDS['data_venda']}, {_LOCAL_TIME})",
}
ETL_REPAIR_LOCAL_FORMATS_SQL = f"""
SELECT origem, evento_id, {_REPAIRED_FIELDS["valor_total"]} AS valor_total, {_REPAIRED_FIELDS["data_venda"]} AS data_venda,
    {_LOCAL_AMOUNT} IS NOT NULL AS value_repaired, {_LOCAL_TIME} IS NOT NULL AS time_repaired
FROM vendas_brutas"""


def etl_standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales with their raw and canonical categories, and return totals for each mapping."""
    sales = EVENTS.read(spark, data_dir).select(*SALE_COLUMNS)
    standardized_sales = cleaning.standardize_categories(
        sales, CATEGORIES.read(spark, data_dir)
    )
    stored_sales = Workspace(spark, "standard-categories").store(
        standardized_sales, "sales"
    )
    return cast_amounts_to_double(
        stored_sales.groupBy("raw_categoria", "categoria", "departamento").agg(
            *aggregate_sale_measures()
        )
    )


_NORMALISED_CATEGORY = (
    r"trim(regexp_replace(lower(strip_accents(categoria)), '[\s\v\x85\pZ]+', ' ', 'g'))"
)
ETL_STANDARDIZE_CATEGORIES_SQL = f"""
WITH official AS (
    SELECT *, {_NORMALISED_CATEGORY} AS spelling FROM cadastro_categorias
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY categoria) = 1
),
raw AS (
    SELECT categoria AS raw_categoria, {_NORMALISED_CATEGORY} AS spelling, {sql.MEASURES} FROM eventos_venda GROUP BY ALL
)
SELECT raw_categoria, categoria, departamento, qtd_eventos, faturamento, qtd_itens
FROM raw LEFT JOIN official USING (spelling)"""


def etl_fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories, quantities and amounts from the product table and each product's sales."""
    sales = EVENTS.read(spark, data_dir).select(*SALE_COLUMNS)
    return cleaning.fill_missing_values(sales, PRODUCTS.read(spark, data_dir))


ETL_FILL_MISSING_VALUES_SQL = """
WITH medians AS (
    SELECT produto_id, list(quantidade ORDER BY quantidade)[(count(*) + 1) // 2] AS median
    FROM eventos_venda WHERE quantidade IS NOT NULL GROUP BY produto_id
),
filled AS (
    SELECT sale, coalesce(sale.categoria, product.categoria) AS category,
        coalesce(quantidade, median) AS quantity,
        coalesce(valor_total, try_cast(quantity * preco_lista::DECIMAL(38, 2) AS DECIMAL(18, 2))) AS amount
    FROM eventos_venda sale LEFT JOIN cadastro_produtos product USING (produto_id)
    LEFT JOIN medians USING (produto_id)
)
SELECT sale.evento_id, sale.cliente_id, sale.produto_id, category AS categoria, quantity AS quantidade,
    amount AS valor_total, sale.data_venda,
    (category IS DISTINCT FROM sale.categoria)::INTEGER + (quantity IS DISTINCT FROM sale.quantidade)::INTEGER
        + (amount IS DISTINCT FROM sale.valor_total)::INTEGER AS filled_count
FROM filled"""


def etl_integrate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed feed and the staging extract, and enrich with segment and brand, keeping unmatched sales."""
    sales = union_by_name(
        df.select(F.lit(name).alias("source_table"), *SALE_COLUMNS)
        for name, df in (
            (EVENTS.name, EVENTS.read(spark, data_dir)),
            (
                STAGING.name,
                cleaning.convert_columns(
                    read_staged_sales(spark, data_dir), SALE_SCHEMA
                ),
            ),
        )
    )
    lookup_tables = [
        LookupTable(
            CUSTOMERS.read(spark, data_dir),
            "cliente_id",
            ["segmento"],
            found="customer_found",
        ),
        LookupTable(
            PRODUCTS.read(spark, data_dir),
            "produto_id",
            ["marca"],
            found="product_found",
        ),
    ]
    return enrich(sales, lookup_tables).select(
        *sales.columns, "segmento", "marca", "customer_found", "product_found"
    )


ETL_INTEGRATE_SOURCES_SQL = f"""
SELECT sale.*, segmento, marca,
    customer.cliente_id IS NOT NULL AS customer_found, product.produto_id IS NOT NULL AS product_found
FROM (
    SELECT 'eventos_venda' AS source_table, {sql.SALE} FROM eventos_venda
    UNION ALL SELECT 'vendas_brutas', {sql.CONVERTED_SALE} FROM vendas_brutas
) sale
LEFT JOIN cadastro_clientes customer USING (cliente_id) LEFT JOIN cadastro_produtos product USING (produto_id)"""


def etl_customer_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's state and segment as of each sale, using a point-in-time join."""
    sales = EVENTS.read(spark, data_dir).select(
        "evento_id", "cliente_id", "data_venda", "valor_total"
    )
    versions = customer_versions(
        CUSTOMERS.read(spark, data_dir), CUSTOMER_CHANGES.read(spark, data_dir)
    )
    return with_customer_at_sale_time(sales, versions)


ETL_CUSTOMER_AT_SALE_TIME_SQL = f"""
WITH periods AS (
    SELECT *, lead(atualizado_em) OVER (PARTITION BY cliente_id ORDER BY atualizado_em) AS replaced_at
    FROM ({sql.CUSTOMER_VERSIONS}) QUALIFY NOT deleted
)
SELECT evento_id, sale.cliente_id, data_venda, valor_total, atualizado_em AS version_time, uf, segmento
FROM eventos_venda sale LEFT JOIN periods ON sale.cliente_id = periods.cliente_id
    AND data_venda >= atualizado_em AND data_venda < coalesce(replaced_at, 'infinity')"""


def etl_clean_integrate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the staging extract, enrich it with customer and product data, and publish it partitioned by day."""
    workspace = Workspace(spark, "publish-sales")
    input_paths = [table.path(data_dir) for table in (STAGING, CUSTOMERS, PRODUCTS)]
    return publish_sales(
        spark, *input_paths, workspace.path("published"), workspace.path("quarantine")
    ).read()


ETL_CLEAN_INTEGRATE_PUBLISH_SQL = f"""
SELECT sale.*, uf, segmento, marca, {sql.day()} AS dt FROM ({ETL_CLEAN_SALES_SQL}) sale
LEFT JOIN cadastro_clientes USING (cliente_id) LEFT JOIN cadastro_produtos USING (produto_id)"""


def etl_configured_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a config-driven flow that publishes sales from files, the queue and staging as one dataset."""
    workspace = Workspace(spark, "configured-flow")
    flow_config = {
        "columns": SALE_SCHEMA.toDDL(),
        "sources": {
            "files": {"format": "csv_lines", "path": FILE_LINES.path(data_dir)},
            "queue": {
                "format": "json_messages",
                "path": QUEUE.path(data_dir),
                "body": "corpo",
            },
            "staging": {"format": "parquet", "path": STAGING.path(data_dir)},
        },
        "cleaning": {
            "required": REQUIRED_SALE_COLUMNS,
            "key": ["evento_id"],
            "latest_by": ["data_venda"],
            "local_formats": True,
        },
        "lookups": [
            {
                "source": {"format": "parquet", "path": CUSTOMERS.path(data_dir)},
                "key": "cliente_id bigint",
                "columns": "uf string",
            },
            {
                "source": {"format": "parquet", "path": PRODUCTS.path(data_dir)},
                "key": "produto_id bigint",
                "columns": "preco_lista decimal(18,2)",
            },
        ],
        "derived": {"below_list_price": "valor_total < quantidade * preco_lista"},
        "destination": {
            "output": workspace.path("published"),
            "quarantine": workspace.path("quarantine"),
            "day_of": "data_venda",
        },
    }
    return build_flow(spark, flow_config).run().read()


_REPAIRED_SALE = ", ".join(
    f"{value} AS {name}"
    for name, value in (sql.CONVERTED_FIELDS | _REPAIRED_FIELDS).items()
)
_LOCAL_JSON_SALES = sql.json_sales(
    valor_total=_LOCAL_AMOUNT.replace("valor_total", "(body ->> 'valor_total')"),
    data_venda=_LOCAL_TIME.replace("data_venda", "(body ->> 'data_venda')"),
)
ETL_CONFIGURED_FLOW_SQL = f"""
WITH stacked AS (
    SELECT {_REPAIRED_SALE}, 'files' AS source FROM ({sql.CSV_FIELDS})
    UNION ALL SELECT {_REPAIRED_SALE}, 'staging' FROM vendas_brutas
    UNION ALL SELECT * REPLACE ({sql.CONVERTED_FIELDS["categoria"]} AS categoria), 'queue'
    FROM (SELECT {sql.SALE} FROM ({_LOCAL_JSON_SALES}))
),
clean AS (
    SELECT * FROM stacked WHERE {sql.IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY evento_id ORDER BY {_LATEST_SALE_ORDER}, source DESC) = 1
)
SELECT clean.*, nullif(trim(uf, ' '), '') AS uf, preco_lista,
    valor_total < quantidade * preco_lista::DECIMAL(38, 2) AS below_list_price, {sql.day()} AS dt
FROM clean LEFT JOIN cadastro_clientes USING (cliente_id) LEFT JOIN cadastro_produtos USING (produto_id)"""


def etl_csv_files_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files from an inbox into the lake in two incremental runs, deduplicating by sale."""
    workspace = Workspace(spark, "inbox-load")
    lines = FILE_LINES.read(spark, data_dir)
    inbox_path = workspace.path("inbox")
    run = StreamRun(workspace.path("checkpoint"))
    files = materialize(
        lines.groupBy("arquivo").agg(F.max("recebido_em").alias("recebido_em"))
    )
    for batch_files in deliveries(files, "recebido_em", [SECOND_BATCH_CUTOFF]):
        restore_files(lookup(lines, batch_files, "arquivo", "semi"), inbox_path)
        lake = load_inbox(
            spark,
            inbox_path,
            *map(workspace.path, ("sales", "quarantine")),
            run,
            trace=original_lines,
        )
    return lake.read()


ETL_CSV_FILES_TO_LAKE_SQL = f"""
SELECT {sql.SALE}, arquivo, linha, {sql.day()} AS dt FROM ({sql.CSV_SALES}) WHERE {sql.IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY evento_id ORDER BY data_venda DESC, arquivo DESC, linha DESC) = 1"""


def _read_delivered_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the delivered files under a folder, with paths relative to that folder."""
    files = DELIVERED_FILES.read(spark, data_dir).filter(
        F.col("arquivo").startswith(f"{folder}/")
    )
    return files.withColumn("arquivo", F.substr("arquivo", F.lit(len(folder) + 2)))


def etl_branch_exports_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports into one lake using each branch's dialect, and return the load status of every line."""
    workspace = Workspace(spark, "branch-exports")
    input_root, *output_paths = map(
        workspace.path, ("tree", "sales", "quarantine", "checkpoint")
    )
    for folder in BRANCH_DIALECTS:
        lay_out_files(
            _read_delivered_files(spark, data_dir, folder), f"{input_root}/{folder}"
        )
    lake, quarantine = load_exports(
        spark, input_root, BRANCH_DIALECTS, *output_paths, trace=original_lines
    )
    lines = union_by_name(
        [lake.read().withColumn("status", F.lit(LOADED)), quarantine.read()]
    )
    return lines.select("arquivo", "linha", "status", *SALE_COLUMNS)


def etl_nested_orders_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the app's nested JSON orders into order and item tables in two runs, and return the joined tables."""
    workspace = Workspace(spark, "orders")
    database = Database.of_session(spark)
    inbox_path = workspace.path("inbox")
    run = StreamRun(workspace.path("checkpoint"))
    with database.temporary_table("pedidos", ORDER) as orders, database.temporary_table(
        "itens", ORDER_ITEM
    ) as items:
        tables = OrderTables(database, orders, items)
        for batch_files in deliveries(
            _read_delivered_files(spark, data_dir, ORDER_FOLDER),
            "recebido_em",
            [SECOND_BATCH_CUTOFF],
        ):
            lay_out_files(batch_files, inbox_path)
            load_orders(
                spark,
                inbox_path,
                tables,
                workspace.path("quarantine"),
                run,
                original_lines,
            )
        return tables.read()


def etl_republish_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first batch partitioned by day, then overwrite only the partitions with newly arrived sales."""
    events = EVENTS.read(spark, data_dir)
    path = Workspace(spark, "republish").path("published")
    columns = [*REQUIRED_SALE_COLUMNS, "published_by_run"]
    first_batch = events.filter(F.col("recebido_em") < SECOND_BATCH_CUTOFF)
    republish(first_batch.withColumn("published_by_run", F.lit(1)), path, columns)
    published = republish(
        events.withColumn("published_by_run", F.lit(2)),
        path,
        columns,
        since=SECOND_BATCH_CUTOFF,
    )
    return published.read().select(*REQUIRED_SALE_COLUMNS, "dt", "published_by_run")


ETL_REPUBLISH_DAYS_SQL = f"""
SELECT {", ".join(REQUIRED_SALE_COLUMNS)}, {sql.day()} AS dt,
    if(max(recebido_em) OVER (PARTITION BY dt) < '{SECOND_BATCH_CUTOFF}', 1, 2) AS published_by_run
FROM eventos_venda WHERE data_venda IS NOT NULL"""


def etl_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sales as a fact table with customer, product and date dimensions."""
    tables = [table.read(spark, data_dir) for table in (EVENTS, CUSTOMERS, PRODUCTS)]
    return build_star_schema(*tables, Workspace(spark, "star-schema").root)


ETL_STAR_SCHEMA_SQL = f"""
SELECT evento_id, coalesce(customer_key, 0) AS customer_key, coalesce(product_key, 0) AS product_key,
    coalesce(strftime({sql.day()}, '%Y%m%d')::INTEGER, 0) AS date_key, quantidade, valor_total
FROM eventos_venda
LEFT JOIN (SELECT cliente_id, row_number() OVER (ORDER BY cliente_id) AS customer_key FROM cadastro_clientes)
    USING (cliente_id)
LEFT JOIN (SELECT produto_id, row_number() OVER (ORDER BY produto_id) AS product_key FROM cadastro_produtos)
    USING (produto_id)"""
