"""Infer foreign key relationships between tables from their values alone."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.functions.text import quoted
from remanso.operators.integration import union_by_name
from remanso.sources.workspace import materialize


def infer_foreign_keys(
    tables: Mapping[str, DataFrame], min_coverage: float = 0.5
) -> DataFrame:
    """Find id columns with at least `min_coverage` of their distinct values present in a key column.

    An id column is any `bigint` column, and a key column is one with no duplicate values. To avoid
    pairwise joins, each value is mapped once to the set of columns containing it, and coverage for all
    pairs is computed from the few distinct sets (Kruse, Papenbrock and Naumann, 2015).
    """
    column_sets_df = materialize(
        _collect_columns_by_id(tables).groupBy("holders").count()
    )
    exploded_df = column_sets_df.select("count", "holders", F.inline("holders"))
    column_stats_df = exploded_df.groupBy("name").agg(
        F.sum("count").alias("distinct_values"), F.max("repeats").alias("repeats")
    )
    candidate_keys_df = column_stats_df.filter("NOT repeats").select(
        F.col("name").alias("key_column")
    )
    return (
        exploded_df.select(
            "name",
            "count",
            F.explode(F.array_remove("holders.name", F.col("name"))).alias(
                "key_column"
            ),
        )
        .groupBy("name", "key_column")
        .agg(F.sum("count").alias("matched_values"))
        .join(candidate_keys_df, "key_column")
        .join(column_stats_df, "name")
        .select(
            F.col("name").alias("id_column"),
            "key_column",
            "distinct_values",
            "matched_values",
        )
        .withColumn("coverage", F.col("matched_values") / F.col("distinct_values"))
        .filter(F.col("coverage") >= min_coverage)
    )


def _collect_columns_by_id(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per distinct id, with each containing column's `name` and a `repeats` flag for duplicates."""
    id_dfs = [
        df.select(
            [
                F.col(quoted(name)).alias(f"{table_name}.{name}")
                for name, dtype in df.dtypes
                if dtype == "bigint"
            ]
        )
        for table_name, df in tables.items()
    ]
    qualified_names = [name for id_df in id_dfs for name in id_df.columns]
    values_df = union_by_name(
        id_df.unpivot([], None, "name", "value") for id_df in id_dfs if id_df.columns
    )

    def build_column_entry(name: str) -> Column:
        row_count = F.count_if(F.col("name") == name)
        return F.when(
            row_count > 0,
            F.struct(F.lit(name).alias("name"), (row_count > 1).alias("repeats")),
        )

    return (
        values_df.dropna()
        .groupBy("value")
        .agg(
            F.array_compact(F.array(*map(build_column_entry, qualified_names))).alias(
                "holders"
            )
        )
    )
