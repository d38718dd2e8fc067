"""Retail input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

import datetime
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remanso import schemas
from remanso.sources.streams import read_parquet_stream


@dataclass(frozen=True)
class InputTable:
    """A table definition that can be read from any input data directory."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_parquet_stream(spark, self.path(data_dir), self.schema)


EVENTS = InputTable("eventos_venda", schemas.SALE_EVENT_SCHEMA)
QUEUE = InputTable("fila_mensagens", schemas.QUEUE_DELIVERY_SCHEMA)
FILE_LINES = InputTable("linhas_csv", schemas.FILE_LINE_SCHEMA)
DELIVERED_FILES = InputTable("arquivos_recebidos", schemas.DELIVERED_FILE_SCHEMA)
STAGING = InputTable("vendas_brutas", schemas.STAGED_SALE_SCHEMA)
ADJUSTMENTS = InputTable("ajustes_venda", schemas.SALE_ADJUSTMENT_SCHEMA)
CUSTOMERS = InputTable("cadastro_clientes", schemas.CUSTOMER_SCHEMA)
CUSTOMER_CHANGES = InputTable("mudancas_cliente", schemas.CUSTOMER_CHANGE_SCHEMA)
PRODUCTS = InputTable("cadastro_produtos", schemas.PRODUCT_SCHEMA)
CATEGORIES = InputTable("cadastro_categorias", schemas.CATEGORY_SCHEMA)

INPUT_TABLES = (
    EVENTS,
    QUEUE,
    FILE_LINES,
    DELIVERED_FILES,
    STAGING,
    ADJUSTMENTS,
    CUSTOMERS,
    CUSTOMER_CHANGES,
    PRODUCTS,
    CATEGORIES,
)


def deliveries(
    history_df: DataFrame, time_col: str, cutoffs: Sequence[datetime.datetime]
) -> Iterator[DataFrame]:
    """Replay historical data in arrival order: one batch up to each cutoff (exclusive), then the remainder."""
    for start, end in pairwise([None, *cutoffs, None]):
        batch_df = (
            history_df if start is None else history_df.filter(F.col(time_col) >= start)
        )
        yield batch_df if end is None else batch_df.filter(F.col(time_col) < end)
