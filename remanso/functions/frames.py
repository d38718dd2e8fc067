"""Helpers for controlling a DataFrame's query plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator expression that blocks filter pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions,
    so a filter on a parsed column would otherwise re-parse the text for every reference to it.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
