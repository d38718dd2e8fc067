"""Running totals, row numbers and exact quantiles over window partitions too large for one task.

A plain window sorts each partition in a single task. Here rows are range-partitioned into slices. Each
slice is aggregated and gets a seed row holding the aggregate of all preceding slices. The window then
runs over each slice independently, starting from its seed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remanso.operators.skew import HotKeys
from remanso.session import get_shuffle_partitions

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 100
_MAX_SLICE_BOUNDARY = 2**63 - 1


@dataclass(frozen=True)
class Cuts:
    """Integer boundaries that split a numeric sort key into slices of roughly equal size, indexed from 0.

    A value that spans several slices appears as a repeated boundary.
    """

    points: Sequence[int]

    @classmethod
    def find(cls, df: DataFrame, sort_key: Column) -> "Cuts":
        """Estimate the boundaries from a sample. Their accuracy affects only load balance, not correctness."""
        num_slices = min(
            _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_SLICES
        )
        probabilities = [index / num_slices for index in range(1, num_slices)]
        values_df = df.select(sort_key.cast("double").alias("value"))
        sample_df = values_df.sample(
            min(1.0, _SAMPLES_PER_SLICE * num_slices / max(values_df.count(), 1)),
            seed=0,
        )
        quantiles = sample_df.approxQuantile("value", probabilities, 0.25 / num_slices)
        return cls(
            [
                max(-_MAX_SLICE_BOUNDARY, min(int(quantile), _MAX_SLICE_BOUNDARY))
                for quantile in quantiles
            ]
        )

    def first_slice(self, value: Column) -> Column:
        """Return the index of the first slice that may contain the value."""
        return self._count_leading(lambda boundary: boundary < value)

    def last_slice(self, value: Column) -> Column:
        """Return the index of the last slice that may contain the value."""
        return self._count_leading(lambda boundary: boundary <= value)

    def _count_leading(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading boundaries that satisfy `predicate`, using binary search."""
        if not self.points:
            return F.lit(0)
        boundaries = F.expr(
            f"array({', '.join(f'{boundary}L' for boundary in self.points)})"
        )
        steps = F.lit(
            [2**power for power in reversed(range(len(self.points).bit_length()))]
        )

        def advance(position: Column, step: Column) -> Column:
            return F.when(
                predicate(F.try_element_at(boundaries, position + step)),
                position + step,
            ).otherwise(position)

        return F.aggregate(steps, F.lit(0), advance)


def compute_balanced_slices(
    df: DataFrame, sort_key: Column, keys: Sequence[str] = ()
) -> Column:
    """Return a slice index that is non-decreasing in `sort_key`, or null for keys that fit in one task."""
    if not keys:
        return Cuts.find(df, sort_key).first_slice(sort_key)
    hot_keys = HotKeys.find(df, keys)
    if not hot_keys:
        return F.lit(None).cast("int")
    return F.when(
        hot_keys.holds_row,
        Cuts.find(df.filter(hot_keys.holds_row), sort_key).first_slice(sort_key),
    )


def add_preceding_aggregate(
    df: DataFrame,
    output_column: str,
    agg_func: Callable[[str], Column],
    value: Column,
    sort_key: Column,
    slice_index: Column,
    keys: Sequence[str] = (),
    ties: bool = False,
) -> DataFrame:
    """Add `output_column`, the aggregate of `value` over preceding rows with the same keys; null for the first row.

    `agg_func` must be `sum`, `min` or `max`. `sort_key` must be non-null, and `slice_index` must be
    non-decreasing in it. With `ties`, `sort_key` must be an integer, and tied rows are excluded from
    each other's window frame.
    """
    sliced_df = df.withColumns(
        {"_slice": slice_index, "_order": sort_key, "_value": value}
    )
    # This window processes only one row per slice.
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = (
        sliced_df.filter(F.col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(agg_func("_value").alias("_value"))
        .withColumn("_value", agg_func("_value").over(preceding_slices_window))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.asc_nulls_first("_order")
    )
    frame_between = slice_window.rangeBetween if ties else slice_window.rowsBetween
    return (
        sliced_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumn(
            output_column,
            agg_func("_value").over(frame_between(Window.unboundedPreceding, -1)),
        )
        .filter(F.col("_order").isNotNull())
        .drop("_slice", "_order", "_value")
    )


def add_row_numbers(
    df: DataFrame,
    output_column: str,
    sort_key: Column,
    keys: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers per key, starting at 1. `sort_key` must be numeric and non-null."""
    slice_index = compute_balanced_slices(df, sort_key, keys)
    full_sort_key = F.struct(sort_key, *tiebreak) if tiebreak else sort_key
    counted_df = add_preceding_aggregate(
        df,
        output_column,
        F.sum,
        F.lit(1).cast("long"),
        full_sort_key,
        slice_index,
        keys,
    )
    return counted_df.withColumn(output_column, F.zeroifnull(output_column) + 1)


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1. Spark applies the limit before the shuffle."""
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_column) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the greatest row by `order_by`, then by the other columns (nulls lowest).

    Uses an aggregation, so hot keys are partially aggregated before the shuffle.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    if not sort_columns:
        return df.distinct()
    latest_df = df.groupBy(*keys).agg(F.max(F.struct(*sort_columns)).alias("_latest"))
    return latest_df.select(
        *[name if name in keys else f"_latest.{name}" for name in df.columns]
    )
