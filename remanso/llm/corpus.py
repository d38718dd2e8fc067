"""Column expressions and materialization helpers shared by the corpus operators."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.functions.sizing import spread_for_parsing
from remanso.session import session_settings
from remanso.sources.workspace import (
    materialize,
    materialize_in_buckets,
    temporary_tables,
)

DOCUMENT_KEY_TYPE = "struct<unnumbered: boolean, doc_id: long, text_hash: long>"
# Upstream shuffle files are no longer needed once a DataFrame is written.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns, with enough partitions to use every core."""
    return spread_for_parsing(
        docs.select(doc_id(), sanitize_text().alias("text"), *extra_cols)
    )


def build_document_key() -> Column:
    """Build a document key that handles null or duplicate ids. It sorts by id (nulls last), then by text hash."""
    is_id_null = F.isnull("doc_id").alias("unnumbered")
    text_hash = F.xxhash64(sanitize_text()).alias("text_hash")
    return F.struct(is_id_null, doc_id(), text_hash).alias("document")


def key_by_document(docs: DataFrame) -> DataFrame:
    """Return the `document` key and the original columns, nested in a `row` struct to avoid name collisions."""
    return docs.select(build_document_key(), F.struct("*").alias("row"))


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files on the executors."""
    with session_settings(rows.sparkSession, WRITE_SETTINGS):
        return materialize(rows)


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize like `stored`, bucketing by `key` so that joins on it avoid a shuffle."""
    with session_settings(rows.sparkSession, WRITE_SETTINGS):
        return materialize_in_buckets(rows, key, num_buckets)


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and then drop its intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with temporary_tables():
            return caller_context.run(stored, step(*args, **kwargs))

    return wrapper


def is_sampled(fraction: Column | float) -> Column:
    """Return whether a document is in a deterministic, hash-based sample of the given fraction of rows."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), build_document_key()), 11)
        / 2.0**53
        < fraction
    )
