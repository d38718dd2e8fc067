"""Helpers for running numpy code on executors in chunks of about 1 MB of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from remanso.llm.ragged import find_run_starts
from remanso.sources.files import FileStore
from remanso.sources.workspace import Workspace

# Intermediate arrays are many times larger than the text; this size keeps them close to fitting in the CPU cache.
CHUNK_SIZE = 1 << 20

Values = np.ndarray | pa.Array


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship the library's source to the executors, unless it was already imported from an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    spark = SparkSession.active()
    workspace = Workspace(spark, "library")
    workspace.discard_at_exit()
    path = workspace.path(f"{workspace.name}.zip")
    FileStore(spark, path).write_bytes(path, buffer.getvalue())
    context.addPyFile(path)


def iter_chunk_bounds(
    column: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges of about `chunk_size` bytes or list elements each. Oversized rows are not split."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    costs = lengths.fill_null(0).to_numpy().astype(np.int64) + 64
    return pairwise(
        [*find_run_starts((np.cumsum(costs) - costs) // chunk_size), len(column)]
    )


def _to_arrow_array(
    values: Values | Sequence[Values], arrow_type: pa.DataType
) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(arrow_type)
    if pa.types.is_struct(arrow_type):
        field_arrays = [
            _to_arrow_array(column, field.type)
            for column, field in zip(values, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(field_arrays, fields=list(arrow_type))
    return pa.array(values, arrow_type)


def chunked_udf(
    func: Callable[..., Values | Sequence[Values]], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF. For a struct result, `func` returns one array per field.

    Input is processed in chunks, sized by the UDF's first argument.
    """
    _ship_library(SparkSession.active().sparkContext)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[start:end] for column in columns]
            for start, end in iter_chunk_bounds(columns[0])
        )
        return pa.concat_arrays(
            [
                pa.array([], arrow_type),
                *(_to_arrow_array(func(*chunk), arrow_type) for chunk in chunks),
            ]
        )

    return F.arrow_udf(apply, spark_type)


def _parse_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    _ship_library(df.sparkSession.sparkContext)
    return to_arrow_schema(DataType.fromDDL(schema))


def _to_record_batch(columns: Sequence[Values], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(_to_arrow_array(columns, pa.struct(schema)))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence[Values]],
    schema: str,
    sized_by: str,
) -> DataFrame:
    """Apply `func` to each chunk of rows. It returns one array per output column, with any number of rows."""
    arrow_schema = _parse_arrow_schema(df, schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_chunk_bounds(batch[sized_by]):
                yield _to_record_batch(func(batch[start:end]), arrow_schema)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Sequence[Values]], schema: str
) -> DataFrame:
    """Like `map_chunks`, but apply `func` to each `key` group. The caller must ensure groups fit in memory."""
    arrow_schema = _parse_arrow_schema(df, schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(key).applyInArrow(apply, schema)


def map_partitions(
    df: DataFrame, func: Callable[[pa.Table], Sequence[Values]], schema: str
) -> DataFrame:
    """Like `map_chunks`, but apply `func` to each non-empty partition. The caller must ensure each fits in memory."""
    arrow_schema = _parse_arrow_schema(df, schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            yield _to_record_batch(
                func(pa.Table.from_batches(partition_batches)), arrow_schema
            )

    return df.mapInArrow(apply, schema)
