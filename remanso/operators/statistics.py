"""Exact quantiles, and sketch-based estimates of quantiles and distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remanso.operators.joins import lookup
from remanso.operators.ordering import compute_balanced_slices, add_preceding_aggregate
from remanso.schemas import MONEY
from remanso.sources.workspace import materialize

# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 2_048
# A HyperLogLog sketch of 2**14 registers takes at most 16 kB and has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def exact_quantiles(
    df: DataFrame, value_col: str, num_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Compute the exact quantiles that split each group's non-null values into equal-sized buckets.

    For `part` from 1 to `num_buckets - 1`, returns the value at rank ceil(n * part / num_buckets).
    Two buckets give the lower median.
    """
    counts = materialize(
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    sort_key = F.col(value_col)
    slices = compute_balanced_slices(counts, sort_key, keys)
    ranked = add_preceding_aggregate(
        counts, "_before", F.sum, F.col("_rows"), sort_key, slices, keys
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("_rows").alias("_size"))
    rows_before = F.zeroifnull("_before")
    scaled_rank = F.col("part") * F.col("_size")
    return (
        lookup(ranked, group_sizes, keys, "inner", keys_like=counts)
        .withColumn("part", F.explode(F.lit(list(range(1, num_buckets)))))
        .filter(
            (rows_before * num_buckets < scaled_rank)
            & (scaled_rank <= (rows_before + F.col("_rows")) * num_buckets)
        )
        .select(*keys, "part", value_col)
    )


def approximate_amount_quantiles(
    df: DataFrame, amount_col: str, quantiles: Mapping[str, float], keys: Sequence[str]
) -> DataFrame:
    """Estimate the named quantiles of a monetary column per group, along with `value_count`.

    The sketches store integer cents, so every estimate is an amount that occurs in its group.
    """
    cents = (F.col(amount_col) * 100).cast("long")
    sketch = F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(quantiles.values()))
    )
    quantile_cols = [
        (F.col("_cents")[index].cast("decimal(18,0)") / 100).cast(MONEY).alias(name)
        for index, name in enumerate(quantiles)
    ]
    return (
        df.dropna(subset=amount_col)
        .groupBy(*keys)
        .agg(F.count("*").alias("value_count"), estimates.alias("_cents"))
        .select(*keys, "value_count", *quantile_cols)
    )


def daily_distinct_sketches(
    df: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build a bounded-size HyperLogLog `sketch` of the distinct non-null values per group and `dt`."""
    sketch = F.hll_sketch_agg(value_col, _DISTINCT_SKETCH_BITS)
    return df.dropna(subset=value_col).groupBy(*keys, "dt").agg(sketch.alias("sketch"))


def rolling_distinct(sketches: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Estimate distinct counts for each sketch's date (`in_day`) and the `days` days ending on it (`in_period`)."""
    window_end_dates = F.posexplode(F.sequence("dt", F.date_add("dt", days - 1))).alias(
        "_age", "dt"
    )
    daily_estimate = F.when(F.col("_age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.select(*keys, "sketch", window_end_dates)
        .groupBy(*keys, "dt")
        .agg(
            F.max(daily_estimate).alias("in_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("in_period"),
        )
        .filter(F.col("in_day").isNotNull())
        .withColumn("in_period", F.greatest("in_day", "in_period"))
    )
