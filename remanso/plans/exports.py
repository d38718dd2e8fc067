"""Export a lake to JSON or CSV, with checksum verification."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from remanso.errors import CopyMismatchError
from remanso.functions.text import quoted
from remanso.sources.lake import Lake

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Per-format options that preserve microseconds, whitespace and line breaks, and distinguish empty strings from null.
# ORC is not supported because it shifts timestamps in the last second of 1969 by one second.
EXPORT_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def export(lake: Lake, path: str, file_format: str) -> DataFrame:
    """Export a lake to a new directory with the same partitioning, verify the checksum, and return the data read back.

    Each task writes the rows it reads, so the conversion needs no shuffle.
    """
    if file_format not in EXPORT_OPTIONS:
        raise ValueError(f"the format must be one of {', '.join(EXPORT_OPTIONS)}")
    source_df = lake.read()
    options = EXPORT_OPTIONS[file_format]
    source_df.write.partitionBy(lake.partition).save(path, file_format, **options)
    exported_df = lake.spark.read.load(path, file_format, source_df.schema, **options)
    if _checksum(exported_df) != _checksum(source_df):
        raise CopyMismatchError(f"{path} does not read back as the rows of {lake.path}")
    return exported_df


def _checksum(df: DataFrame) -> Row:
    """Compute an order-independent checksum: the row count and the sum of the row hashes."""
    columns = [F.col(quoted(name)) for name in df.columns]
    row_hash = F.xxhash64(*columns, *[column.isNull() for column in columns])
    return df.select(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
