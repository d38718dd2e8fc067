"""Data integration: union sources and enrich facts from lookup tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remanso.operators.joins import lookup


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per `key`, used to enrich facts with `columns`.

    `found` optionally names a boolean output column indicating whether a fact's key matched.
    """

    table: DataFrame
    key: str
    columns: Sequence[str]
    found: str | None = None

    def check_unique(self) -> None:
        """Raise `ValueError` on a duplicate key, which would fan out the matching facts in a join."""
        duplicate = (
            self.table.dropna(subset=self.key)
            .groupBy(self.key)
            .count()
            .filter("count > 1")
            .first()
        )
        if duplicate:
            raise ValueError(
                f"{self.key} {duplicate[0]} appears {duplicate[1]} times in its register"
            )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def enrich(
    facts_df: DataFrame,
    lookup_tables: Iterable[LookupTable],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join each lookup table's columns. Unmatched facts get nulls. See `lookup` for `keys_like`."""
    keys_like = facts_df if keys_like is None else keys_like
    for lookup_table in lookup_tables:
        lookup_df = lookup_table.table.select(lookup_table.key, *lookup_table.columns)
        if lookup_table.found:
            lookup_df = lookup_df.withColumn(lookup_table.found, F.lit(True))
        key_sample_df = keys_like if lookup_table.key in keys_like.columns else facts_df
        facts_df = lookup(
            facts_df, lookup_df, lookup_table.key, keys_like=key_sample_df
        )
        if lookup_table.found:
            facts_df = facts_df.fillna({lookup_table.found: False})
    return facts_df
