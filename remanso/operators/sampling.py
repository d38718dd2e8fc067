"""Exact-size random sampling."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remanso.operators.joins import lookup
from remanso.operators.skew import repeat_rows
from remanso.session import get_shuffle_partitions
from remanso.sources.workspace import materialize

# The candidate count is expected to exceed the sample size by this many standard deviations.
_SAFETY_MARGIN = 8


def stratified_sample(
    rows: DataFrame, stratum_col: str, share: float, seed: int = 0
) -> DataFrame:
    """Sample exactly `share` of each non-null stratum's rows, rounded up, and add `stratum_rows`.

    Each row gets a sample key hashed from the seed, its values and its index among duplicate rows,
    and the lowest keys are selected. The sample is therefore independent of row order and storage
    layout. Only candidates with low keys are kept, falling back to all keys if there are too few.
    Selection runs on 128-bit row hashes, and values are joined back only for the sampled rows.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    stratum_size = F.col("stratum_rows")
    sample_size = F.col("_places")
    strata = materialize(
        rows.dropna(subset=stratum_col)
        .groupBy(stratum_col)
        .agg(F.count("*").alias("stratum_rows"))
        .withColumn("_places", _sample_size(stratum_size, Fraction(str(share))))
    )
    hashed = rows.withColumn("_row", _row_hash(rows))
    sample_keys = lookup(
        _assign_sample_keys(hashed.select(stratum_col, "_row"), seed),
        strata,
        stratum_col,
        "inner",
        keys_like=rows,
    )
    oversample_fraction = (
        sample_size + _SAFETY_MARGIN * (F.sqrt(sample_size) + _SAFETY_MARGIN)
    ) / stratum_size
    for is_candidate in (
        F.col("_ticket") / 2.0**64 + 0.5 <= oversample_fraction,
        F.lit(True),
    ):
        candidates = materialize(sample_keys.filter(is_candidate))
        cutoffs = materialize(_find_cutoff_buckets(candidates, stratum_col))
        if cutoffs.count() == strata.count():
            break
    sampled = materialize(
        _select_sampled_keys(
            lookup(candidates, cutoffs, stratum_col, "inner"), stratum_col
        ).select("_row", stratum_size)
    )

    # For nearly all sampled rows, the first copy has a low sample key, so a filter finds them without a join.
    passes_prefilter = _ticket(seed, F.lit(1).cast("long")) / 2.0**64 + 0.5 <= 2 * share
    missed_rows = lookup(
        hashed,
        materialize(sampled.filter(~passes_prefilter).select("_row").distinct()),
        "_row",
        "semi",
    )
    row_values = (
        hashed.filter(passes_prefilter).union(missed_rows).dropDuplicates(["_row"])
    )
    return lookup(sampled, row_values, "_row").select(*rows.columns, stratum_size)


def _row_hash(rows: DataFrame) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*rows.columns, *map(F.isnull, rows.columns)]
    return F.struct(
        F.xxhash64(F.lit(1), *hash_inputs).alias("high"),
        F.xxhash64(F.lit(2), *hash_inputs).alias("low"),
    )


def _ticket(seed: int, copy_index: Column) -> Column:
    return F.xxhash64(F.lit(seed), copy_index, "_row")


def _assign_sample_keys(hashes: DataFrame, seed: int) -> DataFrame:
    """Assign sample keys and bucket them by their leading bits, keeping each bucket a small part of a task."""
    bucket_bits = 4 + math.ceil(math.log2(get_shuffle_partitions(hashes.sparkSession)))
    hash_counts = hashes.groupBy(*hashes.columns).agg(F.count("*").alias("_copies"))
    return (
        repeat_rows(hash_counts, "_copies", "_copy")
        .withColumn("_ticket", _ticket(seed, F.col("_copy")))
        .withColumn("_band", F.shiftright("_ticket", 64 - bucket_bits))
    )


def _find_cutoff_buckets(candidates: DataFrame, stratum_col: str) -> DataFrame:
    """Return the last sampled bucket and its remaining quota for each stratum with enough candidates."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(stratum_col).orderBy("_band")
    ) - F.col("count")
    return (
        candidates.groupBy(stratum_col, "_places", "_band")
        .count()
        .withColumn("_places_left", F.col("_places") - preceding_count)
        .filter(F.col("_places_left").between(1, F.col("count")))
        .select(stratum_col, F.col("_band").alias("_last_band"), "_places_left")
    )


def _select_sampled_keys(candidates: DataFrame, stratum_col: str) -> DataFrame:
    """Select the lowest keys per stratum. Only the cutoff bucket is sorted, as lower buckets are kept in full."""
    cutoff_rows = (
        candidates.filter(F.col("_band") == F.col("_last_band"))
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy(stratum_col).orderBy("_ticket", *candidates.columns)
            ),
        )
        .filter(F.col("_place") <= F.col("_places_left"))
        .drop("_place")
    )
    return candidates.filter(F.col("_band") < F.col("_last_band")).unionByName(
        cutoff_rows
    )


def _sample_size(count: Column, share: Fraction) -> Column:
    """Compute ceil(count * share) using exact arithmetic."""
    scaled = count.cast("decimal(38,0)") * share.numerator + (share.denominator - 1)
    return F.call_function("div", scaled, F.lit(share.denominator))
