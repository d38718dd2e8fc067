"""Lake inspection: file statistics, row previews and reconciliation between datasets."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remanso.functions.measures import MEASURES, sum_measures, aggregate_sale_measures
from remanso.functions.paths import percent_decoded
from remanso.operators.joins import join_null_safe
from remanso.sources.footers import with_parquet_schema
from remanso.sources.lake import RAW_DATASET, WINDOW_DATASET, Lake
from remanso.sources.workspace import materialize, temporary_tables


def file_inventory(lake: Lake) -> DataFrame:
    """Return the `path`, `dt`, `row_count` and `bytes` of each non-empty file without reading data columns."""
    return (
        lake.read()
        .groupBy("_metadata.file_path", "_metadata.file_size", "dt")
        .agg(F.count("*").alias("row_count"))
        .select(
            percent_decoded(F.col("file_path")).alias("path"),
            "dt",
            "row_count",
            F.col("file_size").alias("bytes"),
        )
    )


def layout_by_day(inventory_df: DataFrame) -> DataFrame:
    """Aggregate a file inventory by date partition."""
    return inventory_df.groupBy("dt").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.min("row_count").alias("smallest_file_rows"),
        F.max("row_count").alias("largest_file_rows"),
        F.sum("bytes").alias("total_bytes"),
    )


def preview_rows_by_day(lake: Lake, limit: int = 50) -> DataFrame:
    """Return the first `limit` rows of each date partition in file name order, numbered in `ordinal`.

    Reads only the first file of each partition, then doubles the number of files per iteration for
    partitions that still have too few rows.
    """
    with temporary_tables():
        file_rank = F.row_number().over(Window.partitionBy("dt").orderBy("path"))
        files_df = materialize(lake.files().withColumn("place", file_rank))
        path = F.col("_metadata.file_path")
        row_index = F.col("_metadata.row_index")
        selected_paths, row_counts, start_rank = [], Counter(), 1
        while batch_paths := [
            file.path
            for file in files_df.filter(
                F.col("place").between(start_rank, 2 * start_rank - 1)
            ).collect()
        ]:
            selected_paths, start_rank = selected_paths + batch_paths, 2 * start_rank
            row_counts.update(lake.row_counts(lake.read_files(batch_paths)))
            files_df = files_df.filter(
                ~lake.within(
                    [day for day in row_counts if row_counts[day] >= limit]
                ).eqNullSafe(True)
            )
    preview_df = lake.read_files(selected_paths)
    columns = ["dt", "ordinal", *preview_df.drop("dt").columns]
    if not selected_paths:
        return preview_df.withColumn("ordinal", F.lit(1)).select(*columns)
    ordinal = F.row_number().over(Window.partitionBy("dt").orderBy(path, row_index))
    return (
        preview_df.filter(row_index < limit)
        .withColumn("ordinal", ordinal)
        .filter(f"ordinal <= {limit}")
        .select(*columns)
    )


def daily_check(raw_lake: Lake, window_lake: Lake) -> DataFrame:
    """Reconcile the raw and window datasets, reporting columns, row count and measures per dataset and date.

    `agrees` is false if the measures differ, including for dates that are missing from one dataset
    or still have open windows.
    """
    summary_df = _describe_days(
        raw_lake, RAW_DATASET, aggregate_sale_measures()
    ).unionByName(_describe_days(window_lake, WINDOW_DATASET, sum_measures()))
    day_window = Window.partitionBy("dt")
    measures = F.struct(*MEASURES)
    totals_match = (F.count("*").over(day_window) == 2) & (
        F.min(measures).over(day_window) == F.max(measures).over(day_window)
    )
    return summary_df.withColumn("agrees", totals_match)


def _describe_days(lake: Lake, dataset: str, measures: list[Column]) -> DataFrame:
    totals_df = (
        lake.read().groupBy("dt").agg(F.count("*").alias("row_count"), *measures)
    )
    summary_df = join_null_safe(totals_df, _columns_by_day(lake), ["dt"], "left")
    return summary_df.select(
        F.lit(dataset).alias("dataset"), "dt", "column_names", "row_count", *MEASURES
    )


def _columns_by_day(lake: Lake) -> DataFrame:
    """List the columns in each date partition's files, by first appearance in file name order."""
    files_df = with_parquet_schema(lake.files(), lake.path).withColumn(
        "names", F.col("layout.name")
    )
    schemas_df = files_df.groupBy("dt", "names").agg(F.min("path").alias("path"))
    column_names = F.array_distinct(
        F.flatten(F.sort_array(F.collect_list(F.struct("path", "names")))["names"])
    )
    return schemas_df.groupBy("dt").agg(
        F.array_join(column_names, ",").alias("column_names")
    )
