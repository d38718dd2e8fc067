"""JDBC access to relational databases, using SQL compatible with both PostgreSQL and Derby."""

import logging
import math
import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from remanso.errors import CopyMismatchError
from remanso.functions.frames import create_empty_df
from remanso.sources.workspace import is_local_session

log = logging.getLogger(__name__)

URL_SETTING = "spark.remanso.jdbc.url"
MAX_CONNECTIONS = 8
ALL_ROWS_PREDICATE = "1 = 1"

_EMBEDDED_URL = "jdbc:derby:memory:etl;create=true"
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)
_ROWS_PER_BATCH = 10_000
_MAX_LOAD_ATTEMPTS = 3
_BINS_PER_PARTITION = 128
_COLUMN_METADATA_FIELDS = (
    "COLUMN_NAME",
    "TYPE_NAME",
    "COLUMN_SIZE",
    "DECIMAL_DIGITS",
    "IS_NULLABLE",
    "COLUMN_DEF",
)


def quoted_column(name: str) -> str:
    """Quote a column name as a standard SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """A database that Spark reads and writes using at most `connections` concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = MAX_CONNECTIONS

    @classmethod
    def of_session(
        cls,
        spark: SparkSession,
        url: str | None = None,
        driver: str | None = None,
        user: str | None = None,
        password_variable: str | None = None,
    ) -> "Database":
        """Return a Database for a JDBC URL, which defaults to `spark.remanso.jdbc.url`.

        The password is read from the environment variable named by `password_variable`, keeping it out of
        command lines and pipeline definitions. Without a URL, a local session falls back to `etl`, an
        in-memory Derby database. Other processes cannot access it, so a URL is required on a cluster.
        """
        candidates = {
            "driver": driver,
            "user": user,
            "password": password_variable and os.environ[password_variable],
        }
        properties = {
            name: value for name, value in candidates.items() if value is not None
        }
        if url := url or spark.conf.get(URL_SETTING, None):
            return cls(spark, url, properties)
        if not is_local_session(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(spark, _EMBEDDED_URL, properties)

    def create_table(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist, mapping the schema to the database's types."""
        self._write(create_empty_df(self.spark, schema), table, "ignore")

    @contextmanager
    def temporary_table(self, prefix: str, schema: StructType) -> Iterator[str]:
        """Create an empty table, yield its name, and drop it on exit."""
        table = f"{prefix}_{uuid.uuid4().hex[:12]}"
        self._write(create_empty_df(self.spark, schema), table, "error")
        try:
            yield table
        finally:
            self._transaction(f"DROP TABLE {table}")

    def append(self, df: DataFrame, table: str) -> None:
        """Atomically append rows to a table. The table is created if it does not exist."""
        self.create_table(table, df.schema)
        with self._staged(df, table) as staging:
            self._transaction(_copy_statement(staging, table, df.columns))

    def create_index(self, table: str, column: str) -> None:
        """Index a column so that, in a read partitioned by it, each partition scans only its own rows."""
        self._transaction(
            f"CREATE INDEX by_{uuid.uuid4().hex[:12]} ON {_validate_table_name(table)} ({quoted_column(column)})"
        )

    def replace(self, df: DataFrame, table: str, in_place: bool = False) -> None:
        """Overwrite a table in one transaction, so the load is idempotent.

        Rows are written once to a staging table, which is then swapped in by renaming. They are copied into
        the existing table only if a swap would lose something, such as an index, a grant or a stricter
        column type. Set `in_place` to force a copy if views, triggers or check constraints depend on the table.
        """
        self.create_table(table, df.schema)
        with self._staged(df, table) as staging:
            if not in_place and self._definition(table) == self._definition(staging):
                renames = [
                    (table, f"{staging}_old"),
                    (staging, table),
                    (f"{staging}_old", staging),
                ]
                self._transaction(
                    *(
                        self._renaming(old_name, new_name)
                        for old_name, new_name in renames
                    )
                )
            else:
                self._transaction(
                    f"TRUNCATE TABLE {table}",
                    _copy_statement(staging, table, df.columns),
                )

    def replace_with_children(
        self,
        parent_df: DataFrame,
        table: str,
        key: str,
        children: Mapping[str, DataFrame],
    ) -> None:
        """Upsert one parent row per key and replace all child rows for those keys, in one transaction."""
        dfs_by_table = {table: parent_df, **children}
        column = quoted_column(key)
        with ExitStack() as stack:
            for name, df in dfs_by_table.items():
                self.create_table(name, df.schema)
            staging_tables = {
                name: stack.enter_context(self._staged(df, name))
                for name, df in dfs_by_table.items()
            }
            key_predicate = (
                f"{column} IN (SELECT {column} FROM {staging_tables[table]})"
            )
            self._transaction(
                f"CREATE UNIQUE INDEX {staging_tables[table].split('.')[-1]}_key ON {staging_tables[table]} ({column})",
                *(
                    f"DELETE FROM {name} WHERE {key_predicate}"
                    for name in reversed(dfs_by_table)
                ),
                *(
                    _copy_statement(staging_tables[name], name, df.columns)
                    for name, df in dfs_by_table.items()
                ),
            )

    def merge(self, changes_df: DataFrame, table: str, key: str) -> None:
        """Upsert one row per key, or delete it where the `deleted` column is true.

        The merge runs in one transaction and is idempotent.
        """
        data_df = changes_df.drop("deleted")
        self.create_table(table, data_df.schema)
        column = quoted_column(key)
        with self._staged(changes_df, table) as staging:
            self._transaction(
                f"CREATE UNIQUE INDEX {staging.split('.')[-1]}_key ON {staging} ({column})",
                f"DELETE FROM {table} WHERE {column} IN (SELECT {column} FROM {staging})",
                f"{_copy_statement(staging, table, data_df.columns)} WHERE NOT {quoted_column('deleted')}",
            )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read its result over one connection."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", properties=self._options()
        )

    def count(self, table: str, where: str = ALL_ROWS_PREDICATE) -> int:
        return self.query(
            f"SELECT COUNT(*) AS n FROM {_validate_table_name(table)} WHERE {where}"
        ).first()[0]

    def latest_time(
        self, table: str, column: str, where: str = ALL_ROWS_PREDICATE
    ) -> str | None:
        """Return a timestamp column's maximum as a database-formatted string, avoiding time zone conversion."""
        max_expr = f"CAST(MAX({quoted_column(column)}) AS VARCHAR(40))"
        return self.query(
            f"SELECT {max_expr} AS latest FROM {_validate_table_name(table)} WHERE {where}"
        ).first()[0]

    def read(
        self,
        table: str,
        partition_col: str,
        slices: int | None = None,
        where: str = ALL_ROWS_PREDICATE,
    ) -> DataFrame:
        """Read rows matching a SQL predicate in parallel, range-partitioned by an integer column.

        Partition boundaries come from a histogram rather than a fixed stride, so gaps and outliers in the
        column do not cause skew. Computing them does not require the database to sort rows.
        """
        column = quoted_column(partition_col)
        slices = slices or self.connections
        from_clause = f"FROM {_validate_table_name(table)} WHERE ({where})"
        stats = self.query(
            f"SELECT MIN({column}) AS low, MAX({column}) AS high, COUNT({column}) AS n {from_clause}"
        ).first()
        rows_per_partition = max(1, math.ceil(stats[2] / slices))
        bins = self._histogram(
            from_clause,
            column,
            tuple(stats),
            rows_per_partition / 4,
            _BINS_PER_PARTITION * slices,
        )
        partition_ids = [
            offset // rows_per_partition
            for offset in accumulate([0, *(count for *_, count in bins)])
        ]
        boundaries = [
            int(low)
            for (low, *_), (prev_id, curr_id) in zip(bins[1:], pairwise(partition_ids))
            if curr_id > prev_id
        ]
        predicates = [
            f"({where}) AND ({predicate})"
            for predicate in _build_range_predicates(column, boundaries)
        ]
        partitioned_df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )
        return partitioned_df.coalesce(self.connections)

    def _histogram(
        self,
        from_clause: str,
        column: str,
        bin_stats: tuple,
        max_rows: float,
        num_bins: int,
    ) -> list[tuple]:
        """Recursively split a (min, max, count) bin until each bin has at most `max_rows` rows or a single value."""
        low, high, count = bin_stats
        if count <= max_rows or low == high:
            return [bin_stats]
        width = max(1, (int(high) - int(low)) // num_bins)
        binned_sql = f"SELECT {column} AS v, {column} / {width} AS part {from_clause} AND {column} BETWEEN {low} AND {high}"
        bins_df = self.query(
            f"SELECT MIN(v) AS low, MAX(v) AS high, COUNT(*) AS n FROM ({binned_sql}) binned GROUP BY part"
        )
        bins = sorted(map(tuple, bins_df.collect()))
        return [
            sub_bin
            for stats in bins
            for sub_bin in self._histogram(
                from_clause, column, stats, max_rows, num_bins
            )
        ]

    def _definition(self, table: str) -> list[tuple]:
        """Return a table's metadata: columns with their types and defaults, indexes and grants."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            schema, _, name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            ).rpartition(".")
            table_identifier = (None, schema or connection.getSchema(), name)
            result_sets = [
                (metadata.getColumns(*table_identifier, "%"), _COLUMN_METADATA_FIELDS),
                (
                    metadata.getIndexInfo(*table_identifier, False, True),
                    ["COLUMN_NAME"],
                ),
                (
                    metadata.getTablePrivileges(*table_identifier),
                    ["GRANTEE", "PRIVILEGE"],
                ),
            ]
            return [
                tuple(map(rs.getString, fields))
                for rs, fields in result_sets
                for _ in iter(rs.next, False)
            ]

    def _renaming(self, old_name: str, new_name: str) -> str:
        template = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        return template.format(old_name, new_name.split(".")[-1])

    @contextmanager
    def _staged(self, df: DataFrame, target_table: str) -> Iterator[str]:
        """Load `df` into a temporary staging table in the target's database schema and yield its name.

        Each task commits independently, so a task retried after executor loss can write duplicate
        rows. A row count check detects this, and the load is retried with a new table.
        """
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            with self.temporary_table(
                re.sub(r"\w+$", "staging", target_table), df.schema
            ) as staging:
                self._write(df, staging, "append")
                staged_count = self.count(staging)
                if staged_count == expected_count:
                    yield staging
                    return
                log.warning(
                    "Staged %d rows for %s instead of %d",
                    staged_count,
                    target_table,
                    expected_count,
                )
        raise CopyMismatchError(
            f"could not stage exactly {expected_count} rows for {target_table}"
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        options = {"numPartitions": str(self.connections), **self._options()}
        df.write.jdbc(self.url, _validate_table_name(table), mode, options)

    def _options(self) -> dict[str, str]:
        return {
            "batchsize": str(_ROWS_PER_BATCH),
            "fetchsize": str(_ROWS_PER_BATCH),
            **self.properties,
        }

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _transaction(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


def _copy_statement(source: str, target: str, columns: list[str]) -> str:
    column_list = ", ".join(map(quoted_column, columns))
    return f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source}"


def _build_range_predicates(column: str, boundaries: list[int]) -> list[str]:
    """Build range predicates that together select every row exactly once."""
    if not boundaries:
        return [ALL_ROWS_PREDICATE]
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]
