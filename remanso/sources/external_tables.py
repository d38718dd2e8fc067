"""Register file directories and their partitions as external tables in the catalog."""

import datetime
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql.types import StructType

from remanso.functions.text import quoted
from remanso.sources.catalog import CatalogTable, sql_string
from remanso.sources.lake import NULL_PARTITION

PARTITION_FOLDER_PATTERN = r"[^/=]+=[^/]+|[0-9][0-9-]*"

_PARTITIONS_PER_STATEMENT = 500
_INTEGER_PATTERN = re.compile(r"0|-?[1-9][0-9]{0,17}")


@dataclass(frozen=True)
class ExternalTable:
    """Files sharing a format and schema, with partition paths in `folders` relative to `location`.

    A partition directory is named either `column=value` or a bare date or number. Non-partition
    directories may appear between partition levels.
    """

    location: str
    file_format: str
    options: Mapping[str, str]
    schema: StructType
    folders: Sequence[str] = ()

    def register(self, table: CatalogTable) -> None:
        """Create the catalog table, or update its columns and partitions."""
        values_by_column = zip(
            partition_columns(self.folders), zip(*map(_partition_values, self.folders))
        )
        column_ddl = ", ".join(
            f"{quoted(name)} {_infer_partition_type(values)}"
            for name, values in values_by_column
        )
        table.describe_files(
            self.location, self.file_format, self.options, self.schema, column_ddl
        )
        # Streaming file sink output is read through the sink's metadata log, not catalog partitions.
        if table.details().get("Partition Provider") == "Catalog":
            self._add_partitions(table)
        table.spark.catalog.refreshTable(table.name)

    def _add_partitions(self, table: CatalogTable) -> None:
        for start in range(0, len(self.folders), _PARTITIONS_PER_STATEMENT):
            clauses = map(
                self._partition_clause,
                self.folders[start : start + _PARTITIONS_PER_STATEMENT],
            )
            table.sql(
                f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _partition_clause(self, folder: str) -> str:
        values = zip(
            partition_columns(self.folders), _partition_values(folder), strict=True
        )
        spec = ", ".join(
            f"{quoted(name)} = {'NULL' if value is None else sql_string(value)}"
            for name, value in values
        )
        return f"PARTITION ({spec}) LOCATION {sql_string(f'{self.location}/{folder}')}"


def partition_columns(folders: Sequence[str]) -> list[str]:
    """Return the partition columns of paths that share a layout. Unnamed columns become `partition_<level>`."""
    names = _partition_folders(folders[0]) if folders else []
    return [
        name.split("=")[0] if "=" in name else f"partition_{level}"
        for level, name in enumerate(names)
    ]


def _partition_folders(folder: str) -> list[str]:
    return [
        name
        for name in folder.split("/")
        if re.fullmatch(PARTITION_FOLDER_PATTERN, name)
    ]


def _partition_values(folder: str) -> list[str | None]:
    values = [unquote(name.split("=", 1)[-1]) for name in _partition_folders(folder)]
    return [None if value == NULL_PARTITION else value for value in values]


def _infer_partition_type(values: Sequence[str | None]) -> str:
    non_null_values = [value for value in values if value is not None]
    if non_null_values and all(map(_is_date, non_null_values)):
        return "date"
    return (
        "bigint"
        if non_null_values and all(map(_INTEGER_PATTERN.fullmatch, non_null_values))
        else "string"
    )


def _is_date(text: str) -> bool:
    try:
        return datetime.date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False
