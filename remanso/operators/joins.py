"""Skew-aware joins that keep tasks balanced when the facts have hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remanso.functions.salting import compute_salt
from remanso.functions.sizing import can_broadcast
from remanso.operators.ordering import Cuts
from remanso.operators.skew import HotKeys
from remanso.session import get_shuffle_partitions

_SALT_BUCKETS_PER_PARTITION = 4
_MAX_SALT_BUCKETS = 4_096
_STREAM_SALT_BUCKETS = 16
_MIN_TIME_SENTINEL = -(2**62)


def lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table with one or a few rows per key. Fact columns come first in the result.

    Spark broadcasts a lookup table within the session's broadcast threshold, avoiding a shuffle. For a
    larger table, hot keys are salted across tasks and only their lookup rows are replicated.

    Hot keys are detected in `keys_like`, which defaults to `facts_df`. Pass a DataFrame that is cheaper
    to scan and has a similar key distribution, or historical data if the facts are streaming.
    A stream without historical data has all its keys salted, using fewer buckets.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_columns = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup_df.columns if name not in join_keys]
    )
    output_columns = [*facts_df.columns, *lookup_columns]
    keys_like = facts_df if keys_like is None else keys_like
    if can_broadcast(lookup_df):
        return facts_df.join(lookup_df, join_keys, how).select(*output_columns)
    if keys_like.isStreaming:
        is_hot = F.lit(True)
        num_buckets = _STREAM_SALT_BUCKETS
    elif hot_keys := HotKeys.find(keys_like, join_keys):
        is_hot = hot_keys.holds_row
        num_buckets = min(
            _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(facts_df.sparkSession),
            _MAX_SALT_BUCKETS,
        )
    else:
        return facts_df.join(lookup_df, join_keys, how).select(*output_columns)

    salted_df = facts_df.withColumn(
        "_lane", F.when(is_hot, compute_salt(facts_df, num_buckets)).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_lane",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*join_keys, "_lane"], how).select(
        *output_columns
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality. Only the left side's key columns are kept."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate matching nulls and the key range of `df`, so Parquet statistics can be used to skip files."""
    min_key, max_key = df.select(F.min(key), F.max(key)).first()
    return F.col(key).between(min_key, max_key) | F.isnull(key)


def join_as_of(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
) -> DataFrame:
    """Join each fact to its key's latest version at or before the fact's timestamp; unmatched facts get nulls.

    `versions_df` must have at most one row per key and timestamp. Facts and versions are sorted together
    and versions are forward-filled, so the work is linear regardless of the number of versions per key.
    Hot keys are range-partitioned into time slices, and a heavily skewed timestamp is salted across several.
    """
    attributes = [name for name in versions_df.columns if name != key]
    probe_df = facts_df.withColumn(
        "_time", F.coalesce(F.unix_micros(fact_time), F.lit(_MIN_TIME_SENTINEL))
    )
    changes_df = versions_df.dropna(subset=[key, version_time]).select(
        key,
        F.unix_micros(version_time).alias("_time"),
        F.struct(*attributes).alias("_version"),
    )

    timestamp = F.col("_time")
    timeline_df = probe_df.select(key, timestamp).unionByName(
        changes_df.select(key, timestamp)
    )
    hot_keys = HotKeys.find(timeline_df, [key])
    boundaries = (
        Cuts.find(timeline_df.filter(hot_keys.holds_row), timestamp)
        if hot_keys
        else Cuts([])
    )
    first_slice = boundaries.first_slice(timestamp)
    last_slice = boundaries.last_slice(timestamp)
    probe_df = probe_df.withColumn(
        "_slice",
        F.when(
            hot_keys.holds_row,
            first_slice + compute_salt(facts_df, last_slice - first_slice + 1),
        ),
    )
    changes_df = changes_df.withColumn(
        "_slice", F.when(hot_keys.holds_row, first_slice)
    )
    seeds_df = _forward_fill_slices(
        changes_df.filter(hot_keys.holds_row), key, len(boundaries.points)
    )

    running_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(timestamp, F.col("_version").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        probe_df.unionByName(changes_df.unionByName(seeds_df), allowMissingColumns=True)
        .withColumn(
            "_current", F.last("_version", ignorenulls=True).over(running_window)
        )
        .filter(F.col("_version").isNull())
        .select(*facts_df.columns, "_current.*")
    )


def _forward_fill_slices(changes_df: DataFrame, key: str, last_slice: int) -> DataFrame:
    """Forward-fill each slice's latest version into later slices, up to and including the next with a version."""
    next_versioned_slice = F.lead("_slice", default=last_slice).over(
        Window.partitionBy(key).orderBy("_slice")
    )
    return (
        changes_df.groupBy(key, "_slice")
        .agg(
            F.max("_time").alias("_time"),
            F.max_by("_version", "_time").alias("_version"),
        )
        .withColumn("_until", next_versioned_slice)
        .filter(F.col("_slice") < F.col("_until"))
        .withColumn("_slice", F.explode(F.sequence(F.col("_slice") + 1, "_until")))
        .drop("_until")
    )
