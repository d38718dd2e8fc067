"""DuckDB SQL fragments shared by the SQL equivalents of several queries."""

from remanso.queries.common import FIRST_BATCH_CUTOFF, SECOND_BATCH_CUTOFF
from remanso.schemas import SALE_COLUMNS

SALE = ", ".join(SALE_COLUMNS)

MEASURES = """count(*) AS qtd_eventos, sum(valor_total)::DOUBLE AS faturamento,
    sum(quantidade)::BIGINT AS qtd_itens"""

WINDOW_START = "time_bucket(INTERVAL 30 SECOND, data_venda)"
WINDOW_END = f"({WINDOW_START} + INTERVAL 30 SECOND)"


def day(timestamp_col: str = "data_venda") -> str:
    return f"({timestamp_col} AT TIME ZONE 'UTC')::DATE"


def batch_number(timestamp_col: str = "recebido_em") -> str:
    return f"CASE WHEN {timestamp_col} < '{FIRST_BATCH_CUTOFF}' THEN 1 WHEN {timestamp_col} < '{SECOND_BATCH_CUTOFF}' THEN 2 ELSE 3 END"


def windows(sales_table: str) -> str:
    return f"""
SELECT categoria, {WINDOW_START} AS window_start, {WINDOW_END} AS window_end, {MEASURES}
FROM {sales_table} WHERE data_venda IS NOT NULL GROUP BY ALL"""


def is_window_closed(end_col: str, sales_table: str = "eventos_venda") -> str:
    return f"{end_col} <= (SELECT date_trunc('millisecond', max(data_venda)) FROM {sales_table}) - INTERVAL 1 MINUTE"


def parse_integer(expr: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def parse_amount(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+([.][0-9]+)?')
        THEN try_cast({expr} AS DECIMAL(18, 2)) END"""


def parse_timestamp(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END"""


def concat_matching_names(conditions: dict[str, str]) -> str:
    return (
        "concat_ws(',', "
        + ", ".join(
            f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
        )
        + ")"
    )


DATED_SALES = (
    f"SELECT {SALE}, {day()} AS dt FROM eventos_venda WHERE data_venda IS NOT NULL"
)

# Expressions that parse the sale columns from strings.
CONVERTED_FIELDS = {
    "evento_id": parse_integer("trim(evento_id, ' ')"),
    "cliente_id": parse_integer("trim(cliente_id, ' ')"),
    "produto_id": parse_integer("trim(produto_id, ' ')"),
    "categoria": "nullif(trim(categoria, ' '), '')",
    "quantidade": parse_integer("trim(quantidade, ' ')", "INTEGER"),
    "valor_total": parse_amount("trim(valor_total, ' ')"),
    "data_venda": parse_timestamp("trim(data_venda, ' ')"),
}
CONVERTED_SALE = ", ".join(
    f"{expr} AS {name}" for name, expr in CONVERTED_FIELDS.items()
)
IS_COMPLETE = """evento_id IS NOT NULL AND categoria IS NOT NULL AND quantidade IS NOT NULL
    AND valor_total IS NOT NULL AND data_venda IS NOT NULL"""

# `headers` holds each file's column names; `records` holds each data line's fields (null if malformed).
CSV_RECORDS = """
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(texto || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(texto || ',', '("([^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM linhas_csv WHERE texto <> ''
),
headers AS (
    SELECT arquivo, [lower(trim(field, ' ')) FOR field IN fields] AS names FROM split_lines WHERE linha = 1
),
records AS (
    SELECT arquivo, linha, texto, names, if(len(fields) = len(names), fields, NULL) AS fields
    FROM split_lines LEFT JOIN headers USING (arquivo) WHERE linha <> 1
)"""

_FIELDS_BY_NAME = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}" for name in SALE_COLUMNS
)
CSV_FIELDS = f"WITH {CSV_RECORDS} SELECT *, {_FIELDS_BY_NAME} FROM records"
CSV_SALES = f"""
SELECT arquivo, linha, {CONVERTED_SALE}, if(fields IS NULL, texto, NULL) AS corrupt_record FROM ({CSV_FIELDS})"""

_JSON_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_JSON_FIELDS = {
    "evento_id": parse_integer("(body ->> 'evento_id')"),
    "cliente_id": parse_integer("(body ->> 'cliente_id')"),
    "produto_id": parse_integer("(body ->> 'produto_id')"),
    "categoria": "if(json_type(body, 'categoria') = 'VARCHAR', body ->> 'categoria', NULL)",
    "quantidade": parse_integer("(body ->> 'quantidade')", "INTEGER"),
    "valor_total": parse_amount(
        r"""if(json_type(body, 'valor_total') = 'DOUBLE',
            regexp_extract(body, '"valor_total"\s*:\s*([-+.\deE]+)', 1), body ->> 'valor_total')"""
    ),
    "data_venda": rf"""CASE
        WHEN regexp_full_match(body ->> 'data_venda', '{_JSON_TIMESTAMP_PATTERN}')
            THEN try_cast((body ->> 'data_venda') || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match(body ->> 'data_venda', '{_JSON_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)')
            THEN try_cast(body ->> 'data_venda' AS TIMESTAMPTZ) END""",
}
_BAD_FIELDS = concat_matching_names(
    {
        name: f"{name} IS NULL AND (body ->> '{name}') IS NOT NULL"
        for name in SALE_COLUMNS
    }
)


def json_bodies(messages_table: str = "fila_mensagens") -> str:
    """Return SQL that selects queue deliveries, with `body` null unless it is a JSON object."""
    return f"""
SELECT *, CASE WHEN json_valid(corpo) THEN if(json_type(corpo) = 'OBJECT', corpo, NULL) END AS body FROM {messages_table}"""


def json_sales(messages_table: str = "fila_mensagens", **fallbacks: str) -> str:
    """Return SQL that parses queue deliveries. `fallbacks` maps fields to expressions for nonstandard formats."""
    fields = (
        f"coalesce({expr}, {fallbacks.get(name, 'NULL')}) AS {name}"
        for name, expr in _JSON_FIELDS.items()
    )
    return f"""
SELECT mensagem_id, tentativa,
    CASE WHEN body IS NULL THEN 'not_object' WHEN {_BAD_FIELDS} = '' THEN 'ok' ELSE 'bad_field' END AS status,
    {", ".join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in SALE_COLUMNS)},
    {_BAD_FIELDS} AS bad_fields, if(status = 'ok', NULL, corpo) AS corrupt_record
FROM (SELECT *, {", ".join(fields)} FROM ({json_bodies(messages_table)}))"""


JSON_BODIES = json_bodies()
JSON_SALES = json_sales()

# Customer versions, deduplicated to the latest change per customer and timestamp.
CUSTOMER_VERSIONS = """
SELECT * FROM (
    SELECT *, NULL AS mudanca_id, false AS deleted FROM cadastro_clientes
    UNION ALL
    SELECT cliente_id, nome, email, telefone, uf, segmento, alterado_em, mudanca_id, operacao = 'D'
    FROM mudancas_cliente
)
QUALIFY row_number() OVER (PARTITION BY cliente_id, atualizado_em ORDER BY mudanca_id DESC NULLS LAST) = 1"""

CURRENT_CUSTOMERS = f"""
SELECT * EXCLUDE (mudanca_id, deleted) FROM ({CUSTOMER_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY atualizado_em DESC) = 1 AND NOT deleted"""
