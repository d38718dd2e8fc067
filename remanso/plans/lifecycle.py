"""Catalog table inserts, ordered reads and a create-to-purge smoke test for table formats."""

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remanso.functions.text import quoted
from remanso.operators.cleaning import convert_columns
from remanso.schemas import ID, TEXT, build_schema
from remanso.sources.catalog import DEFAULT_FORMAT, CatalogTable, transient_table
from remanso.sources.workspace import materialize

ID_NAME_SCHEMA = build_schema(id=ID, nome=TEXT)

# Number of low-order bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def run_table_lifecycle(
    df: DataFrame,
    name: str,
    table_format: str = DEFAULT_FORMAT,
    schema: StructType = ID_NAME_SCHEMA,
) -> DataFrame:
    """Create a table, insert rows, read them sorted by the first column, then drop the table and its files.

    Returns the rows read, numbered in `ordinal`. The result remains readable after the drop.
    """
    with transient_table(df.sparkSession, name, schema, table_format) as table:
        table.insert(df)
        return select_ordered(table, quoted(schema.names[0]))


def insert_checked(table: CatalogTable, df: DataFrame) -> None:
    """Append rows, matching columns by position. Raise without inserting if any value fails a strict cast."""
    schema = table.read().schema
    if len(df.columns) != len(schema):
        raise ValueError(
            f"{table.name} has {len(schema)} columns, but the load has {len(df.columns)}"
        )
    df = df.toDF(*schema.names)
    cast_schema = StructType(
        [
            expected
            for expected, actual in zip(schema, df.schema)
            if expected.dataType != actual.dataType
        ]
    )
    converted_df = convert_columns(df.withColumn("_given", F.struct("*")), cast_schema)
    if cast_schema.names:
        failure_counts = (
            F.count_if(F.isnull(quoted(name)) & F.col("_given")[name].isNotNull())
            for name in cast_schema.names
        )
        if invalid_columns := [
            name
            for name, count in zip(
                cast_schema.names, converted_df.select(*failure_counts).first()
            )
            if count
        ]:
            raise ValueError(
                f"values do not fit the type of {', '.join(invalid_columns)} in {table.name}; nothing was inserted"
            )
    table.insert(converted_df.drop("_given"))


def insert_literals(table: CatalogTable, rows: Sequence[Sequence[Any]]) -> None:
    """Insert a few rows of literals (numbers, nulls and strings in standard formats) via `insert_checked`."""
    columns = table.read().columns
    if any(len(row) != len(columns) for row in rows):
        raise ValueError(f"every row needs the {len(columns)} values of {table.name}")
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    insert_checked(
        table,
        table.spark.createDataFrame(
            string_rows, build_schema(**dict.fromkeys(columns, TEXT))
        ).coalesce(1),
    )


def select_ordered(table: CatalogTable, order_by: str) -> DataFrame:
    """Return all rows sorted by a SQL `ORDER BY` list, with a 1-based row number in `ordinal`.

    The sorted rows are materialized with their index within each partition, then offset by the sizes
    of the preceding partitions. This avoids moving all rows to a single task.
    """
    sorted_df = table.sql(f"SELECT * FROM IDENTIFIER(:table) ORDER BY {order_by}")
    indexed_df = materialize(
        sorted_df.withColumn("_position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_position", _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    ordinal = F.lit(list(offsets))[partition_id] + F.col("_position") % 2**_ROW_BITS
    return indexed_df.orderBy("_position").select(
        *map(quoted, sorted_df.columns), ordinal.alias("ordinal")
    )
