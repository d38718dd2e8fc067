"""Data skew utilities for detecting hot keys and distributing their rows across tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.session import get_shuffle_partitions

# Sketches are merged in two stages so that no single task merges the sketches of all input partitions.
_SKETCH_MERGE_GROUPS = 256
# A sketch with k counters has an error below 4n/k rows; this value bounds it to a quarter of the share.
_COUNTERS_PER_SHARE = 16
# A key is hot if it would fill half a shuffle partition. The threshold is clamped to these shares of all rows.
_MIN_HOT_KEY_SHARE = 0.0005
_MAX_HOT_KEY_SHARE = 0.02
_REPEATS_PER_TASK = 65_536


def heavy_hitters(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Find non-null values with an estimated frequency of at least `share`. All columns must have the same type.

    Builds fixed-size frequent-item sketches in a single pass and shuffles only the sketches. Returns
    `column_name`, `value` and `estimated_rows`, whose error is below `share / 4` of the row count.
    """
    num_counters = F.lit(math.ceil(_COUNTERS_PER_SHARE / share))
    sketches = (
        df.select(
            *columns, (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("_merger")
        )
        .unpivot("_merger", list(columns), "column_name", "value")
        .groupBy("column_name", "_merger")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), num_counters
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), num_counters
            ).alias("sketch"),
            F.sum("rows").alias("rows"),
        )
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / share))
    )
    return (
        sketches.select(
            "column_name", "rows", F.inline(estimates).alias("value", "estimated_rows")
        )
        .filter(
            F.col("value").isNotNull()
            & (F.col("estimated_rows") >= F.col("rows") * share)
        )
        .drop("rows")
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, stored as hashes to support null and composite keys."""

    keys: Sequence[str]
    hashes: Sequence[int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in one scan of the key columns. The result has at most a few thousand entries."""
        share = min(
            max(0.5 / get_shuffle_partitions(df.sparkSession), _MIN_HOT_KEY_SHARE),
            _MAX_HOT_KEY_SHARE,
        )
        frequent_hashes = heavy_hitters(
            df.select(F.xxhash64(*keys).alias("key")), ["key"], share
        )
        return cls(keys, sorted(row.value for row in frequent_hashes.collect()))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def holds_row(self) -> Column:
        """Predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.keys).isin(*self.hashes) if self else F.lit(False)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times (at least once), adding a 1-based copy index as `index_col`.

    Large repeat counts are split into blocks that are exploded in separate tasks.
    """
    count = F.col(count_col).cast("long")
    one = F.lit(1).cast("long")
    small_repeats = df.filter(count <= _REPEATS_PER_TASK).withColumn(
        index_col, F.explode(F.sequence(one, count))
    )
    block_end = F.least(F.col("_block") + (_REPEATS_PER_TASK - 1), count)
    large_repeats = (
        df.filter(count > _REPEATS_PER_TASK)
        .withColumn(
            "_block", F.explode(F.sequence(one, count, one * _REPEATS_PER_TASK))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "_block", count_col)
        .withColumn(index_col, F.explode(F.sequence("_block", block_end)))
        .drop("_block")
    )
    return small_repeats.unionByName(large_repeats)
