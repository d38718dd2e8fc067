"""Schemas for sale events and other records from the retailer's source systems."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended."""
    return StructType([*schema, *build_schema(**columns)])


_SALE_FIELDS = {
    "evento_id": ID,
    "cliente_id": ID,
    "produto_id": ID,
    "categoria": TEXT,
    "quantidade": IntegerType(),
    "valor_total": MONEY,
    "data_venda": TIMESTAMP,
}
_CUSTOMER_FIELDS = {
    "nome": TEXT,
    "email": TEXT,
    "telefone": TEXT,
    "uf": TEXT,
    "segmento": TEXT,
}
TOTAL_FIELDS = {
    "qtd_eventos": LongType(),
    "faturamento": DecimalType(28, 2),
    "qtd_itens": LongType(),
}

SALE_COLUMNS = tuple(_SALE_FIELDS)
REQUIRED_SALE_COLUMNS = (
    "evento_id",
    "categoria",
    "quantidade",
    "valor_total",
    "data_venda",
)
CUSTOMER_ATTRIBUTES = tuple(_CUSTOMER_FIELDS)

# Files are stored as numbered lines; this is the line number of the header.
HEADER_LINE = 1

# Operation codes in the `operacao` column of the change logs.
INSERT = "I"
DELETE = "D"

SALE_SCHEMA = build_schema(**_SALE_FIELDS)
LAKE_SALE_SCHEMA = build_schema(**_SALE_FIELDS, dt=DATE)
SALE_EVENT_SCHEMA = build_schema(**_SALE_FIELDS, recebido_em=TIMESTAMP)
STAGED_SALE_SCHEMA = build_schema(
    **dict.fromkeys(SALE_COLUMNS, TEXT), observacao=TEXT, origem=TEXT
)
SALE_ADJUSTMENT_SCHEMA = build_schema(
    ajuste_id=ID, operacao=TEXT, ajustado_em=TIMESTAMP, **_SALE_FIELDS
)
QUEUE_DELIVERY_SCHEMA = build_schema(
    mensagem_id=ID,
    tentativa=IntegerType(),
    produtor=TEXT,
    enviado_em=TIMESTAMP,
    recebido_em=TIMESTAMP,
    corpo=TEXT,
)
FILE_LINE_SCHEMA = build_schema(
    arquivo=TEXT, linha=IntegerType(), texto=TEXT, recebido_em=TIMESTAMP
)
DELIVERED_FILE_SCHEMA = build_schema(
    arquivo=TEXT, conteudo=BinaryType(), recebido_em=TIMESTAMP
)
CUSTOMER_SCHEMA = build_schema(
    cliente_id=ID, **_CUSTOMER_FIELDS, atualizado_em=TIMESTAMP
)
CUSTOMER_CHANGE_SCHEMA = build_schema(
    mudanca_id=ID,
    operacao=TEXT,
    alterado_em=TIMESTAMP,
    cliente_id=ID,
    **_CUSTOMER_FIELDS
)
PRODUCT_SCHEMA = build_schema(
    produto_id=ID,
    nome=TEXT,
    descricao=TEXT,
    marca=TEXT,
    categoria=TEXT,
    preco_lista=MONEY,
    substituido_por=ID,
)
CATEGORY_SCHEMA = build_schema(categoria=TEXT, departamento=TEXT)
