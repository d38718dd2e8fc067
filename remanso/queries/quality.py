"""Queries that monitor data quality and ingestion health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remanso.functions.measures import cast_amounts_to_double
from remanso.functions.times import SECONDS_PER_MINUTE
from remanso.operators import arrivals, quality
from remanso.operators.cleaning import convert_columns
from remanso.operators.csv_files import audit_files
from remanso.operators.drift import compute_daily_drift, bucket_by_magnitude
from remanso.operators.json_messages import detect_schema_drift
from remanso.queries import sql_fragments as sql
from remanso.queries.common import read_staged_sales
from remanso.schemas import SALE_SCHEMA, SALE_COLUMNS
from remanso.sources.lake import with_partition_date
from remanso.sources.retail import (
    CATEGORIES,
    CUSTOMERS,
    EVENTS,
    FILE_LINES,
    PRODUCTS,
    QUEUE,
)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column: position, row count, null count, distinct count and top value frequency."""
    return quality.profile_columns(EVENTS.read(spark, data_dir))


DATASET_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT {ordinal} AS ordinal, '{name}' AS column_name, count(*) AS row_count,
    count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
    (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM eventos_venda GROUP BY {name})) AS top_count
FROM eventos_venda""" for ordinal, name in enumerate(EVENTS.schema.names, 1))


def quality_rule_report(
    spark: SparkSession, data_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """Evaluate five data quality rules per arrival date and report which rules pass."""
    return quality.check_arrivals(
        EVENTS.read(spark, data_dir), CATEGORIES.read(spark, data_dir), tolerance
    )


QUALITY_RULE_REPORT_SQL = f"""
SELECT {sql.day("recebido_em")} AS arrival_day, rule.key AS rule_name, count(*) AS rows_checked,
    count(*) FILTER (rule.value) AS rows_failed, rows_failed * 50 <= rows_checked AS passed
FROM (
    SELECT recebido_em, unnest(map_entries(MAP {{
        'complete': NOT ({sql.IS_COMPLETE}),
        'positive_quantity': quantidade <= 0,
        'non_negative_value': valor_total < 0,
        'not_in_future': data_venda > recebido_em,
        'known_category': categoria IS NOT NULL AND categoria NOT IN (SELECT categoria FROM cadastro_categorias)
    }})) AS rule
    FROM eventos_venda
)
GROUP BY arrival_day, rule_name"""


def quality_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product IDs missing from the lookup tables, with totals for the affected sales."""
    lookup_tables = {
        "cliente_id": CUSTOMERS.read(spark, data_dir),
        "produto_id": PRODUCTS.read(spark, data_dir),
    }
    return cast_amounts_to_double(
        quality.find_orphan_keys(EVENTS.read(spark, data_dir), lookup_tables)
    )


QUALITY_ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""
SELECT '{key}' AS column_name, {key} AS missing_id, {sql.MEASURES},
    min(recebido_em) AS first_received, max(recebido_em) AS last_received
FROM eventos_venda ANTI JOIN {lookup_table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for key, lookup_table in (
        ("cliente_id", "cadastro_clientes"),
        ("produto_id", "cadastro_produtos"),
    )
)


def quality_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events, distinguishing identical redeliveries from conflicting versions."""
    return quality.find_duplicate_events(EVENTS.read(spark, data_dir))


QUALITY_DUPLICATE_EVENTS_SQL = f"""
SELECT evento_id, count(*) AS copies, count(DISTINCT ({sql.SALE})) AS versions,
    min(recebido_em) AS first_received, max(recebido_em) AS last_received,
    {sql.concat_matching_names({name: f"count(DISTINCT [{name}]) > 1" for name in SALE_COLUMNS})} AS differing_columns
FROM eventos_venda GROUP BY evento_id HAVING copies > 1"""


def quality_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the category, quantity and amount distributions against the previous seven days."""
    buckets = {"categoria": F.col("categoria")} | {
        name: bucket_by_magnitude(name) for name in ("quantidade", "valor_total")
    }
    return compute_daily_drift(
        with_partition_date(EVENTS.read(spark, data_dir), "recebido_em"),
        buckets,
        days=7,
    )


QUALITY_DAILY_DRIFT_SQL = f"""
WITH banded AS (
    SELECT {sql.day("recebido_em")} AS dt, unnest(['categoria', 'quantidade', 'valor_total']) AS trait,
        unnest([categoria] || [
            (sign(number) * length(floor(abs(number))::VARCHAR))::VARCHAR FOR number IN [quantidade, valor_total]
        ]) AS band
    FROM eventos_venda
),
counts AS (
    SELECT days.dt, trait, count(*) FILTER (banded.dt = days.dt) AS today, count(*) - today AS earlier
    FROM (SELECT DISTINCT dt FROM banded) days JOIN banded ON banded.dt BETWEEN days.dt - 7 AND days.dt
    GROUP BY days.dt, trait, band
),
sizes AS (
    SELECT dt, trait, sum(today)::BIGINT AS day_rows, sum(earlier)::BIGINT AS earlier_rows FROM counts GROUP BY ALL
)
SELECT dt, trait, day_rows, earlier_rows,
    sum(abs(today * earlier_rows - earlier * day_rows)) / nullif(2 * day_rows * earlier_rows, 0) AS distance
FROM counts JOIN sizes USING (dt, trait) GROUP BY dt, trait, day_rows, earlier_rows"""


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that are missing from the feed or the back-office extract, or whose amounts differ."""
    return quality.reconcile(
        EVENTS.read(spark, data_dir),
        convert_columns(read_staged_sales(spark, data_dir), SALE_SCHEMA),
    )


_LATEST_VALUE = "first(valor_total ORDER BY data_venda DESC NULLS LAST, valor_total DESC NULLS LAST)"
RECONCILE_SOURCES_SQL = f"""
WITH feed AS (SELECT evento_id, {_LATEST_VALUE} AS feed_value FROM eventos_venda GROUP BY evento_id),
staged AS (
    SELECT evento_id, {_LATEST_VALUE} AS extract_value FROM (SELECT {sql.CONVERTED_SALE} FROM vendas_brutas)
    WHERE evento_id IS NOT NULL GROUP BY evento_id
)
SELECT evento_id,
    CASE WHEN staged.evento_id IS NULL THEN 'only_feed' WHEN feed.evento_id IS NULL THEN 'only_extract'
        WHEN feed_value IS DISTINCT FROM extract_value THEN 'value_differs' END AS status,
    feed_value, extract_value
FROM feed FULL JOIN staged USING (evento_id) WHERE status IS NOT NULL"""


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CSV file's records and malformed lines, and detect duplicate files by content."""
    return audit_files(FILE_LINES.read(spark, data_dir))


INGEST_FILE_AUDIT_SQL = f"""
WITH {sql.CSV_RECORDS},
files AS (
    SELECT arquivo, max(recebido_em) AS received, list(texto ORDER BY linha) AS lines FROM linhas_csv GROUP BY ALL
),
counts AS (SELECT arquivo, count(*) AS total, count(*) - count(fields) AS malformed FROM records GROUP BY ALL)
SELECT arquivo, received, coalesce(total, 0) AS data_lines, coalesce(malformed, 0) AS malformed_lines,
    nullif(first(arquivo) OVER (PARTITION BY lines ORDER BY received, arquivo), arquivo) AS copy_of
FROM files LEFT JOIN counts USING (arquivo)"""


def ingest_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late sales that the windowed aggregation would drop at each of several watermark delays."""
    return cast_amounts_to_double(
        arrivals.build_lateness_report(EVENTS.read(spark, data_dir)), "lost_value"
    )


INGEST_LATENESS_REPORT_SQL = f"""
WITH sales AS (
    SELECT *, max(data_venda) OVER earlier_arrivals AS frontier FROM eventos_venda WHERE data_venda IS NOT NULL
    WINDOW earlier_arrivals AS (ORDER BY epoch_us(recebido_em) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
checked AS (
    SELECT *, {sql.WINDOW_END} <= frontier - to_seconds(delay_seconds) AS lost
    FROM (SELECT *, unnest([0, 60, 600, 3600, 86400]) AS delay_seconds FROM sales)
)
SELECT {sql.day()} AS dt, delay_seconds, count(*) AS qtd_eventos, count(*) FILTER (lost) AS lost_rows,
    coalesce(sum(valor_total) FILTER (lost), 0)::DOUBLE AS lost_value
FROM checked GROUP BY ALL"""


def ingest_outages(
    spark: SparkSession, data_dir: str, gap_seconds: int = 10 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Detect gaps in event arrivals, with totals for the sales delayed by each outage."""
    return cast_amounts_to_double(
        arrivals.detect_outages(EVENTS.read(spark, data_dir), gap_seconds), "held_value"
    )


INGEST_OUTAGES_SQL = """
WITH silences AS (
    SELECT lag(recebido_em) OVER (ORDER BY recebido_em) AS silent_from, recebido_em AS silent_until
    FROM eventos_venda QUALIFY silent_until > silent_from + INTERVAL 10 MINUTE
)
SELECT silent_from, silent_until, count(evento_id) AS held_rows, coalesce(sum(valor_total), 0)::DOUBLE AS held_value
FROM silences LEFT JOIN eventos_venda
    ON data_venda > silent_from AND data_venda < silent_until AND recebido_em >= silent_until
GROUP BY ALL"""


def queue_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types sent by each producer, with first-seen and last-seen timestamps."""
    return detect_schema_drift(QUEUE.read(spark, data_dir))


QUEUE_SCHEMA_DRIFT_SQL = f"""
SELECT produtor, member.key AS field_name,
    CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type) END AS json_type,
    count(*) AS deliveries, min(recebido_em) AS first_seen, max(recebido_em) AS last_seen,
    member.key IN {SALE_COLUMNS} AS in_schema
FROM ({sql.JSON_BODIES}), LATERAL json_each(body) member GROUP BY ALL"""


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the queue's throughput, redeliveries and backlog per minute."""
    return arrivals.compute_queue_backlog(QUEUE.read(spark, data_dir))


QUEUE_BACKLOG_SQL = """
WITH happenings AS (
    SELECT 'sent' AS kind, min(enviado_em) AS happened_at FROM fila_mensagens GROUP BY mensagem_id
    UNION ALL
    SELECT if(row_number() OVER (PARTITION BY mensagem_id ORDER BY recebido_em) = 1, 'taken', 'redelivered'),
        recebido_em
    FROM fila_mensagens
),
minutes AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, happened_at) AS minute_start, count(*) FILTER (kind = 'sent') AS sent,
        count(*) FILTER (kind = 'taken') AS taken, count(*) FILTER (kind = 'redelivered') AS redelivered
    FROM happenings GROUP BY ALL
)
SELECT *, (sum(sent - taken) OVER (ORDER BY minute_start))::BIGINT AS backlog FROM minutes"""
