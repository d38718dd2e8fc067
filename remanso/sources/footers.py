"""Read the schemas of many Parquet files on the executors in a single pass."""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remanso.sources.files import FileStore, arrow_uri

_PARQUET_SCHEMA_TYPE = "array<struct<name: string, type: string>>"


def with_parquet_schema(files_df: DataFrame, base_dir: str) -> DataFrame:
    """Add a `layout` column with the schema (field `name` and `type`) of each Parquet `path` under `base_dir`.

    `layout` is null for files without a valid footer. Only the footers are read, unless Arrow cannot
    access the file system, in which case Spark reads the files in full.
    """
    spark = files_df.sparkSession
    base_dir = FileStore(spark, base_dir).qualified(base_dir)
    uri = arrow_uri(base_dir)
    arrow_type = pa.list_(pa.struct({"name": pa.string(), "type": pa.string()}))

    def read_schema(file: pa.NativeFile) -> list[tuple[str, str]] | None:
        with file:
            try:
                return [(field.name, str(field.type)) for field in pq.read_schema(file)]
            except pa.ArrowInvalid:
                return None

    def read_footers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, root = FileSystem.from_uri(uri)
        for paths in batches:
            arrow_paths = (
                root + path.removeprefix(base_dir) for path in paths.to_pylist()
            )
            yield pa.array(
                [read_schema(fs.open_input_file(path)) for path in arrow_paths],
                arrow_type,
            )

    def parse_footers(contents: pa.Array) -> pa.Array:
        return pa.array(
            [read_schema(pa.BufferReader(content.as_buffer())) for content in contents],
            arrow_type,
        )

    if _arrow_reaches(uri):
        return files_df.withColumn(
            "layout", F.arrow_udf(read_footers, _PARQUET_SCHEMA_TYPE)("path")
        )
    binary_df = spark.read.load(base_dir, "binaryFile", recursiveFileLookup=True)
    schemas_df = binary_df.select(
        "path",
        F.arrow_udf(parse_footers, _PARQUET_SCHEMA_TYPE)("content").alias("layout"),
    )
    return files_df.join(schemas_df, "path", "left")


@cache
def _arrow_reaches(uri: str) -> bool:
    try:
        FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException):
        return False
    return True
