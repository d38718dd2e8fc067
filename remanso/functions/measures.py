"""Measures shared by all sales reports: event count, revenue and item count.

Revenue is summed as a decimal so that totals do not depend on row order. It is cast to
double only in the final report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MEASURES = ("qtd_eventos", "faturamento", "qtd_itens")
TOTAL_DECIMAL_TYPE = DecimalType(38, 2)


def aggregate_sale_measures() -> list[Column]:
    """Return aggregate expressions that compute the measures from sale rows."""
    return [
        F.count("*").alias("qtd_eventos"),
        F.sum("valor_total").alias("faturamento"),
        F.sum("quantidade").alias("qtd_itens"),
    ]


def sum_measures() -> list[Column]:
    """Return expressions that roll up pre-aggregated measures, accepting decimal or double revenue."""
    return [
        F.sum("qtd_eventos").alias("qtd_eventos"),
        F.sum(F.col("faturamento").cast(TOTAL_DECIMAL_TYPE)).alias("faturamento"),
        F.sum("qtd_itens").alias("qtd_itens"),
    ]


def add_null_safe(left: Column, right: Column) -> Column:
    """Add two totals, ignoring a null operand. Return null if both are null."""
    return F.coalesce(left + right, left, right)


def cast_amounts_to_double(totals_df: DataFrame, *amount_cols: str) -> DataFrame:
    """Cast decimal amount columns, by default `faturamento`, to double for reporting."""
    return totals_df.withColumns(
        {name: F.col(name).cast("double") for name in amount_cols or ("faturamento",)}
    )
