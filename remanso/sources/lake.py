"""Lakes: Parquet datasets partitioned as `dt=YYYY-MM-DD/`, with the date stored only in the path.

Any Parquet reader can read a lake, because its metadata is kept in underscore-prefixed directories,
which readers skip. Concurrent writers are not supported.
"""

import datetime
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from remanso.errors import CopyMismatchError
from remanso.functions.frames import create_empty_df
from remanso.functions.salting import compute_salt
from remanso.functions.times import to_utc_date
from remanso.schemas import DATE, TEXT, TIMESTAMP, build_schema
from remanso.session import get_shuffle_partitions
from remanso.sources.files import FileStore, escape_glob
from remanso.sources.workspace import Workspace

log = logging.getLogger(__name__)

DAY_COLUMN = "dt"
FILE_NUMBER = "_file_number"

# Directory names of the data lake's two datasets: raw events and their windowed aggregates.
RAW_DATASET = "filas"
WINDOW_DATASET = "spark"

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SINK_LOG_DIR = "_spark_metadata"
_LOADS_DIR = "_loads"
_STAGING_DIR = "_staging"
_SPARK_STAGING_PREFIXES = ("_temporary", ".spark-staging-")
_MARKERS_DIR = "_marks"
_PLAN_FILE = "plan.json"
_PUBLISHED_FILE = "published.json"
_FILE_LISTING_SCHEMA = build_schema(path=TEXT, dt=DATE, bytes=LongType())


def with_partition_date(df: DataFrame, time_col: str = "data_venda") -> DataFrame:
    """Add `dt`, the UTC date of `time_col`. Dates and timezone-naive values are cast without UTC conversion."""
    is_tz_aware = df.select(time_col).schema[0].dataType == TIMESTAMP
    return df.withColumn(
        DAY_COLUMN, to_utc_date(time_col) if is_tz_aware else F.col(time_col).cast(DATE)
    )


def with_current_partition_date(df: DataFrame) -> DataFrame:
    """Add `dt`, today's date in UTC."""
    return df.withColumn(DAY_COLUMN, to_utc_date(F.current_timestamp()))


def _to_literal(value: Any) -> Column:
    """Build a literal. Dates are passed as strings because legacy Java dates use the Julian calendar before 1582."""
    return (
        F.lit(value.isoformat()).cast(DATE)
        if isinstance(value, datetime.date)
        else F.lit(value)
    )


@dataclass(frozen=True)
class Lake:
    """A Parquet dataset partitioned by one date or integer column.

    If `schema` is set, a lake with no files reads as an empty DataFrame. Otherwise the file schemas
    are merged, so columns can be added over time.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition: str = DAY_COLUMN

    @classmethod
    def create(
        cls,
        df: DataFrame,
        path: str,
        max_rows_per_file: int | None = None,
        order_by: Sequence[str] = (),
    ) -> "Lake":
        """Create a lake at an empty location from a DataFrame with a `dt` column."""
        lake = cls(df.sparkSession, path, df.schema)
        if lake._files.names(path):
            raise FileExistsError(f"{path} is not empty")
        lake.append(df, max_rows_per_file, order_by)
        return lake

    @cached_property
    def _files(self) -> FileStore:
        return FileStore(self.spark, self.path)

    def as_stored(self) -> "Lake":
        """Return a view of the lake that reads all stored columns, including any missing from `schema`."""
        return replace(self, schema=None)

    def folder(self, value: Any) -> str:
        """Return the directory name for a partition value."""
        return f"{self.partition}={NULL_PARTITION if value is None else value}"

    def folders(self) -> list[str]:
        """List the partition directory names."""
        return [
            name
            for name in self._files.names(self.path)
            if name.startswith(f"{self.partition}=")
        ]

    def days(self) -> list[datetime.date]:
        """List the partition dates in ascending order."""
        date_dirs = [name for name in self.folders() if name != self.folder(None)]
        return [
            datetime.date.fromisoformat(name.partition("=")[2]) for name in date_dirs
        ]

    def files(self) -> DataFrame:
        """Return the `path`, `dt` and `bytes` of every data file without reading its contents."""
        if not self.folders():
            return create_empty_df(self.spark, _FILE_LISTING_SCHEMA)
        files_df = self.spark.read.format("binaryFile").load(self.path)
        return files_df.select(
            "path", F.col(DAY_COLUMN).cast("date"), F.col("length").alias("bytes")
        )

    def read(self) -> DataFrame:
        """Read the entire dataset."""
        if self.schema is not None and not self._files.exists(self.path):
            return create_empty_df(self.spark, self.schema)
        return self._read(self.path)

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read the given data files without listing or opening any others."""
        if not paths:
            return create_empty_df(self.spark, self.schema or self.read().schema)
        return self._read(*map(escape_glob, paths))

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows added by a load. Fails if its files have since been rewritten."""
        return self.read_files(
            [
                f"{self.path}/{f}"
                for f in self._files.read_json(self._receipt(load_id))["files"]
            ]
        )

    def read_day(self, day: datetime.date | None = None) -> DataFrame:
        """Read one date partition, defaulting to today in UTC."""
        return self.read_partitions([day or datetime.datetime.now(datetime.UTC).date()])

    def read_partitions(self, values: Collection[Any]) -> DataFrame:
        """Read the given partitions without listing the others. None selects the null partition."""
        if self._has_sink_log():
            return self.read().filter(self.within(values))
        paths = list(
            filter(
                self._files.exists,
                {f"{self.path}/{self.folder(value)}" for value in values},
            )
        )
        return (
            self._read(*sorted(paths))
            if paths
            else create_empty_df(self.spark, self.schema or self.read().schema)
        )

    def within(self, values: Collection[Any]) -> Column:
        """Build a predicate that matches rows in the given partitions."""
        column = F.col(self.partition)
        predicate = column.isin(
            [_to_literal(value) for value in values if value is not None]
        )
        return predicate | column.isNull() if None in values else predicate

    def by_partition(self, values: Mapping[Any, Any], value_type: str) -> Column:
        """Build a column that looks up each row's partition value in a small mapping."""
        keys = F.lit([str(key) for key in values]).cast("array<string>")
        mapping = F.map_from_arrays(
            keys, F.lit(list(values.values())).cast(f"array<{value_type}>")
        )
        return mapping[
            F.coalesce(F.col(self.partition).cast("string"), F.lit(str(None)))
        ]

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Return the distinct partition values in `df`."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def row_counts(self, df: DataFrame) -> dict[Any, int]:
        """Count the rows per partition value."""
        return dict(df.groupBy(self.partition).count().collect())

    def append(
        self,
        df: DataFrame,
        max_rows_per_file: int | None = None,
        order_by: Sequence[str] = (),
    ) -> None:
        """Append rows. Large partitions are split across tasks and small ones are written as a single file.

        With `order_by`, reading a partition's new files in file name order returns the rows sorted.
        """
        self.recover()
        if order_by:
            sort_cols = [self.partition, *order_by]
            repartitioned_df = (
                df.withColumn(
                    "_tiebreak", compute_salt(df, get_shuffle_partitions(self.spark))
                )
                .repartitionByRange(*sort_cols, "_tiebreak")
                .drop("_tiebreak")
                .sortWithinPartitions(*sort_cols)
            )
        else:
            repartitioned_df = self._balanced(df)
        self._writer(repartitioned_df, max_rows_per_file).mode("append").parquet(
            self.path
        )

    def append_apart(self, df: DataFrame, group_col: str) -> None:
        """Append rows, writing separate files for each value of `group_col`. That column is not stored.

        This produces the same files as one append per group, but scans the input only once.
        """
        self.recover()
        staging = Workspace(self.spark, "load", f"{self.path}/{_STAGING_DIR}")
        staged_dir = staging.path("rows")
        df.hint("rebalance", group_col, self.partition).write.partitionBy(
            group_col, self.partition
        ).parquet(staged_dir)
        group_dirs = [
            name
            for name in self._files.names(staged_dir)
            if name.startswith(f"{group_col}=")
        ]
        for index, name in enumerate(group_dirs):
            self._move_in(f"{staged_dir}/{name}", prefix=f"group-{index:05d}-")
        staging.discard()

    def append_once(
        self,
        df: DataFrame,
        load_id: str,
        metadata: Mapping[str, Any] | None = None,
        max_rows_per_file: int | None = None,
    ) -> None:
        """Append a load exactly once, even if the call is interrupted or retried.

        The files are staged first, then committed by writing a manifest that lists them along with
        `metadata`. A retry that finds the manifest only moves the remaining staged files.
        """
        self.recover()
        manifest_path = self._receipt(load_id)
        if self._files.exists(manifest_path):
            self.finish_load(load_id)
            return
        staging = Workspace(self.spark, "load", f"{self.path}/{_STAGING_DIR}")
        self._writer(self._balanced(df), max_rows_per_file).parquet(
            staging.path("rows")
        )
        staged_lake = replace(self, path=staging.path("rows"))
        files = staged_lake._file_names(staged_lake.folders())
        self._files.write_json(
            manifest_path,
            {"staging": staging.name, "files": files, "note": dict(metadata or {})},
        )
        self.finish_load(load_id)
        staging.discard()
        log.info("Added load %s to %s", load_id, self.path)

    def loads(self) -> list[str]:
        """Return the sorted IDs of the loads that have a manifest."""
        names = self._files.names(f"{self.path}/{_LOADS_DIR}")
        return [name.removesuffix(".json") for name in names if name.endswith(".json")]

    def has_load(self, load_id: str) -> bool:
        return self._files.exists(self._receipt(load_id))

    def finish_load(self, load_id: str) -> dict[str, Any]:
        """Move a load's remaining staged files into the lake and return the load's metadata."""
        manifest = self._files.read_json(self._receipt(load_id))
        self._move_in(f"{self.path}/{_STAGING_DIR}/{manifest['staging']}/rows")
        return manifest["note"]

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others untouched.

        `df` must not be derived from this lake. Use `rewrite` in that case.
        """
        self.recover()
        self._overwrite(self._balanced(df))

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[Any],
        keeps_row_counts: bool = False,
        file_count: int | None = None,
        marks: Mapping[str, Collection[Any]] | None = None,
    ) -> None:
        """Overwrite the given partitions with rows derived from this lake. Call `recover` before reading.

        The existing files are the only source of those rows, so a full copy is staged before any file
        is replaced. `recover` uses that copy to complete an interrupted rewrite. Partitions with no
        new rows are truncated.

        Raises `CopyMismatchError` if the copy contains rows from other partitions or, with
        `keeps_row_counts`, changes a partition's row count. With `file_count`, the zero-based
        `_file_number` column assigns each row to an output file. `marks` maps each marker to the
        partitions whose new files are tagged with it; see `marked_files`.
        """
        if not partitions:
            return
        staging = Workspace(self.spark, "rewrite", f"{self.path}/{_STAGING_DIR}")
        staged_counts = self.row_counts(staging.store(df, "rows"))
        unexpected = staged_counts.keys() - set(partitions)
        if unexpected or (
            keeps_row_counts
            and staged_counts != self.row_counts(self.read_partitions(partitions))
        ):
            staging.discard()
            raise CopyMismatchError(
                f"the new copy of {self.path} has rows missing or misplaced; nothing was replaced"
            )
        emptied_dirs = [
            self.folder(value) for value in partitions if value not in staged_counts
        ]
        marked_dirs = {
            marker: list(map(self.folder, values))
            for marker, values in (marks or {}).items()
            if values
        }
        plan = {
            "schema": df.schema.jsonValue(),
            "emptied": emptied_dirs,
            "file_count": file_count,
            "marks": marked_dirs,
        }
        self._files.write_json(staging.path(_PLAN_FILE), plan)
        self._publish(staging.root)
        # Delete the plan first so that recovery never publishes a partially deleted copy.
        staging.remove(staging.path(_PLAN_FILE))
        staging.discard()
        log.info(
            "Rewrote %d partitions of %s, now %d rows",
            len(partitions),
            self.path,
            sum(staged_counts.values()),
        )

    def recover(self) -> None:
        """Prepare the lake for writing by completing any interrupted rewrites."""
        if self._has_sink_log():
            raise PermissionError(
                f"{self.path} belongs to a streaming file sink, which tracks its own files"
            )
        for name in self._files.names(f"{self.path}/{_STAGING_DIR}"):
            staging_dir = f"{self.path}/{_STAGING_DIR}/{name}"
            entries = self._files.names(staging_dir)
            if _PLAN_FILE in entries and _PUBLISHED_FILE not in entries:
                self._publish(staging_dir)
                self._files.write_json(f"{staging_dir}/{_PUBLISHED_FILE}", {})
                log.warning(
                    "Finished an interrupted rewrite; its copy %s is no longer needed",
                    staging_dir,
                )

    def marked_files(self, marker: str) -> DataFrame:
        """Return the files that rewrites tagged with `marker`, as a `file` column of lake-relative paths."""
        marker_dir = f"{self.path}/{_MARKERS_DIR}/{marker}"
        if not self._files.exists(marker_dir):
            return create_empty_df(self.spark, build_schema(file=TEXT))
        return (
            self.spark.read.schema("files array<string>")
            .json(marker_dir)
            .select(F.explode("files").alias("file"))
        )

    def leftovers(self) -> list[str]:
        """List staging directories left by interrupted runs. The lake's owner is responsible for deleting them."""
        lake_staging_dirs = [
            f"{_STAGING_DIR}/{name}"
            for name in self._files.names(f"{self.path}/{_STAGING_DIR}")
        ]
        spark_staging_dirs = [
            name
            for name in self._files.names(self.path)
            if name.startswith(_SPARK_STAGING_PREFIXES)
        ]
        return [
            f"{self.path}/{name}" for name in lake_staging_dirs + spark_staging_dirs
        ]

    def _move_in(self, staged_dir: str, prefix: str = "") -> None:
        """Move staged partitions into the lake: new ones as whole directories, existing ones file by file."""
        moves = []
        for partition_dir in Lake(
            self.spark, staged_dir, partition=self.partition
        ).folders():
            source, target = (
                f"{staged_dir}/{partition_dir}",
                f"{self.path}/{partition_dir}",
            )
            if self._files.exists(target):
                moves += [
                    (f"{source}/{name}", f"{target}/{prefix}{name}")
                    for name in self._files.names(source)
                ]
            else:
                moves.append((source, target))
        self._files.move_all(moves)

    def _publish(self, staging_dir: str) -> None:
        plan = self._files.read_json(f"{staging_dir}/{_PLAN_FILE}")
        df = self.spark.read.schema(StructType.fromJson(plan["schema"])).parquet(
            f"{staging_dir}/rows"
        )
        if plan["file_count"]:
            df = df.repartitionById(plan["file_count"], FILE_NUMBER).drop(FILE_NUMBER)
        else:
            df = self._balanced(df)
        self._overwrite(df)
        for name in set(plan["emptied"]).intersection(self.folders()):
            df.drop(self.partition).limit(0).write.mode("overwrite").parquet(
                f"{self.path}/{name}"
            )
        for marker, partition_dirs in plan.get("marks", {}).items():
            marker_path = f"{self.path}/{_MARKERS_DIR}/{marker}/{uuid.uuid4().hex}.json"
            self._files.write_json(
                marker_path, {"files": self._file_names(partition_dirs)}
            )

    def _file_names(self, folders: Collection[str]) -> list[str]:
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in self._files.data_files(f"{self.path}/{folder}")
        ]

    def _read(self, *paths: str) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            return reader.schema(self.schema).parquet(*paths)
        df = reader.option("mergeSchema", True).parquet(*paths)
        # Spark cannot infer the type of `dt` when only the null partition is read.
        return (
            df.withColumn(DAY_COLUMN, F.col(DAY_COLUMN).cast(DATE))
            if DAY_COLUMN in df.columns
            else df
        )

    def _has_sink_log(self) -> bool:
        return self._files.exists(f"{self.path}/{_SINK_LOG_DIR}")

    def _receipt(self, load_id: str) -> str:
        return f"{self.path}/{_LOADS_DIR}/{load_id}.json"

    def _balanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.partition)

    def _writer(
        self, df: DataFrame, max_rows_per_file: int | None = None
    ) -> DataFrameWriter:
        writer = df.write.partitionBy(self.partition)
        return (
            writer.option("maxRecordsPerFile", max_rows_per_file)
            if max_rows_per_file
            else writer
        )

    def _overwrite(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
