"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from remanso.sources.files import FileStore, escape_glob

# By default, Spark ignores new files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that processes each file once. Without a limit, a micro-batch reads all pending files."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    fs = FileStore(spark, path)
    if fs.is_file(path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        directory, name = escape_glob(fs.qualified(path)).rsplit("/", 1)
        path = f"{directory}/{{{name}}}"
    return (
        create_file_stream_reader(spark, max_files_per_batch)
        .schema(schema)
        .parquet(path)
    )
