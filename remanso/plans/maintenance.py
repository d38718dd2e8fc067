"""Lake maintenance: compaction, erasure and retention. Jobs are safe to interrupt and can run in any order."""

import datetime
import uuid
from collections.abc import Collection
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remanso.errors import IncompleteErasureError
from remanso.functions.measures import sum_measures, aggregate_sale_measures
from remanso.operators.joins import lookup
from remanso.schemas import DATE, TEXT, TOTAL_FIELDS, build_schema
from remanso.sources.files import FileStore, escape_glob
from remanso.sources.lake import FILE_NUMBER, Lake
from remanso.sources.workspace import materialize, temporary_tables

TARGET_FILE_BYTES = 128 * 1024 * 1024

ARCHIVE_SCHEMA = build_schema(source_file=TEXT, categoria=TEXT, **TOTAL_FIELDS, dt=DATE)

# The file that records a lake's archive path, and the marker for rewritten files whose rows are already archived.
_ARCHIVE_METADATA_FILE = "_archive.json"
_ARCHIVED_MARKER = "archived"
# Compaction keeps chunks of this many consecutive rows together because adjacent rows compress well.
_RUN_LENGTH = 1_024


def compact(
    lake: Lake,
    target_bytes: int = TARGET_FILE_BYTES,
    before: datetime.date | None = None,
) -> list[datetime.date]:
    """Compact partitions that have more files than their size requires, and return their dates.

    Pass `before` to skip partitions that are still being ingested.
    """
    lake.recover()
    files_df = (
        lake.files() if before is None else lake.files().filter(F.col("dt") < before)
    )
    target_file_count = F.greatest(
        F.round(F.sum("bytes") / target_bytes), F.lit(1)
    ).cast("int")
    fragmented_df = (
        files_df.groupBy("dt")
        .agg(target_file_count.alias("needed"), F.count("*").alias("files"))
        .filter("files > needed")
    )
    file_counts_by_day = dict(fragmented_df.select("dt", "needed").collect())
    if not file_counts_by_day:
        return []

    # Assign each partition a range of file numbers and hash-distribute its row chunks across that range.
    days = list(file_counts_by_day)
    file_counts = list(file_counts_by_day.values())
    file_offset = lake.by_partition(
        dict(zip(days, accumulate([0, *file_counts]))), "int"
    )
    partition_file_count = lake.by_partition(file_counts_by_day, "int")
    chunk_hash = F.xxhash64(
        "_metadata.file_name", F.floor(F.col("_metadata.row_index") / _RUN_LENGTH)
    )
    file_number = file_offset + F.pmod(chunk_hash, partition_file_count).cast("int")
    df = lake.as_stored().read_partitions(days).withColumn(FILE_NUMBER, file_number)
    lake.rewrite(
        df,
        days,
        keeps_row_counts=True,
        file_count=sum(file_counts),
        marks=_prepare_archive_markers(lake, days),
    )
    return days


def erase_ids(lake: Lake, ids_df: DataFrame) -> list[datetime.date]:
    """Null out the IDs listed in the single-column `ids_df` in the lake column of the same name, keeping the rows.

    Rewrites only the affected partitions and returns their dates. Raises `IncompleteErasureError`, listing
    the folders to delete, if files left by an interrupted run may still contain any of the IDs.
    """
    (id_column,) = ids_df.columns
    lake.recover()
    with temporary_tables():
        erased_ids_df = materialize(
            ids_df.distinct().withColumn("_erased", F.lit(True))
        )
        days = lake.partitions_of(
            lookup(
                lake.read().select(id_column, lake.partition),
                erased_ids_df,
                id_column,
                "semi",
            )
        )
        if days:
            flagged_df = lookup(
                lake.as_stored().read_partitions(days), erased_ids_df, id_column
            )
            redacted_df = flagged_df.withColumn(
                id_column, F.when(F.isnull("_erased"), F.col(id_column))
            ).drop("_erased")
            lake.rewrite(
                redacted_df,
                days,
                keeps_row_counts=True,
                marks=_prepare_archive_markers(lake, days),
            )
        folders_to_delete = [
            folder
            for folder in lake.leftovers()
            if _may_contain_ids(folder, erased_ids_df.select(id_column))
        ]
    if folders_to_delete:
        raise IncompleteErasureError(
            f"finish the interrupted jobs, erase again, and delete {', '.join(folders_to_delete)}"
        )
    return days


def _may_contain_ids(folder: str, ids_df: DataFrame) -> bool:
    """Return whether any Parquet file under `folder` contains one of the IDs or is unreadable."""
    spark = ids_df.sparkSession
    paths = [
        escape_glob(path)
        for path in FileStore(spark, folder).files_below(folder)
        if path.endswith(".parquet")
    ]
    if not paths:
        return False
    try:
        return (
            not spark.read.schema(ids_df.schema)
            .parquet(*paths)
            .distinct()
            .join(ids_df, ids_df.columns, "semi")
            .isEmpty()
        )
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return True


def archive_days(lake: Lake, archive_path: str, cutoff: datetime.date) -> list[str]:
    """Archive category totals for dates before `cutoff`, and return the folders that are safe to delete.

    Totals are tracked per source file, so a rerun adds only unarchived data, even if a partition has
    since been partially deleted, been rewritten or received late files. A lake can have only one
    archive. Deleting the folders is the lake owner's responsibility.
    """
    lake.recover()
    days = [day for day in lake.days() if day < cutoff]
    if not days:
        return []
    archive_path = FileStore(lake.spark, archive_path).qualified(archive_path)
    registered_path = _archive_path(lake)
    if registered_path is None:
        FileStore(lake.spark, lake.path).write_json(
            f"{lake.path}/{_ARCHIVE_METADATA_FILE}", archive_path
        )
    elif registered_path != archive_path:
        raise ValueError(f"{lake.path} is archived in {registered_path}")
    _archive(lake, Lake(lake.spark, archive_path, ARCHIVE_SCHEMA), days)
    return [f"{lake.path}/{lake.folder(day)}" for day in days]


def category_totals_by_day(lake: Lake, archive_path: str) -> DataFrame:
    """Return daily category totals for the full history. `kept_as` is "summary" if archived, otherwise "detail"."""
    summary_df = Lake(lake.spark, archive_path, ARCHIVE_SCHEMA).read()
    detail_df = _unarchived_totals(lake, lake.read(), summary_df).withColumn(
        "kept_as", F.lit("detail")
    )
    combined_df = summary_df.withColumn("kept_as", F.lit("summary")).unionByName(
        detail_df
    )
    return combined_df.groupBy("dt", "categoria", "kept_as").agg(*sum_measures())


def _archive_path(lake: Lake) -> str | None:
    file_store = FileStore(lake.spark, lake.path)
    metadata_path = f"{lake.path}/{_ARCHIVE_METADATA_FILE}"
    return (
        file_store.read_json(metadata_path)
        if file_store.exists(metadata_path)
        else None
    )


def _archive(lake: Lake, archive: Lake, days: Collection[datetime.date]) -> None:
    new_totals_df = _unarchived_totals(
        lake, lake.read_partitions(days), archive.read_partitions(days)
    )
    archive.append_once(new_totals_df, f"until-{max(days)}-{uuid.uuid4().hex}")


def _unarchived_totals(
    lake: Lake, sales_df: DataFrame, archived_df: DataFrame
) -> DataFrame:
    totals_df = sales_df.groupBy(
        "dt", F.col("_metadata.file_name").alias("source_file"), "categoria"
    ).agg(*aggregate_sale_measures())
    is_marked = F.concat(F.lit("dt="), "dt", F.lit("/"), "source_file") == F.col("file")
    return totals_df.join(archived_df, ["dt", "source_file"], "anti").join(
        lake.marked_files(_ARCHIVED_MARKER), is_marked, "anti"
    )


def _prepare_archive_markers(
    lake: Lake, days: Collection[datetime.date]
) -> dict[str, set[datetime.date]]:
    """Finish archiving partially archived partitions and return the markers to apply when rewriting them.

    This must happen first because a rewrite mixes rows from archived and unarchived files.
    """
    if (path := _archive_path(lake)) is None:
        return {}
    archive = Lake(lake.spark, path, ARCHIVE_SCHEMA)
    if archived_days := set(archive.days()).intersection(days):
        _archive(lake, archive, archived_days)
    return {_ARCHIVED_MARKER: archived_days}
