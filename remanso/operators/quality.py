"""Data quality: column profiling, rule checks, orphan keys, duplicate events and source reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.functions.measures import aggregate_sale_measures
from remanso.functions.text import concat_matching_names, quoted
from remanso.functions.times import to_utc_date
from remanso.operators.integration import LookupTable, enrich, union_by_name
from remanso.operators.joins import lookup
from remanso.schemas import SALE_COLUMNS
from remanso.sources.workspace import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in order: row count, null count, distinct count and count of the most frequent value.

    Each column is scanned separately; with a columnar format, no data is read twice.
    """
    return union_by_name(
        _profile_column(df, name, ordinal) for ordinal, name in enumerate(df.columns, 1)
    )


def _profile_column(df: DataFrame, name: str, ordinal: int) -> DataFrame:
    count, is_null = F.col("count"), F.isnull("value")
    return (
        df.groupBy(F.col(quoted(name)).alias("value"))
        .count()
        .select(
            F.lit(ordinal).alias("ordinal"),
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.sum(count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(is_null, count))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.zeroifnull(F.max(F.when(~is_null, count))).alias("top_count"),
        )
    )


def build_rule_report(
    df: DataFrame,
    group_column: str,
    failure_conditions: Mapping[str, Column],
    tolerance: float,
) -> DataFrame:
    """Report checked and failed row counts per group and rule, and whether the failure rate is at most `tolerance`.

    `failure_conditions` maps each rule name to a condition that is true for failing rows.
    """
    failure_counts = [
        F.count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    max_failures = F.col("rows_checked") * F.lit(str(tolerance)).cast("decimal(17,16)")
    return (
        df.groupBy(group_column)
        .agg(F.count("*").alias("rows_checked"), *failure_counts)
        .unpivot(
            [group_column, "rows_checked"],
            list(failure_conditions),
            "rule_name",
            "rows_failed",
        )
        .select(group_column, "rule_name", "rows_checked", "rows_failed")
        .withColumn("passed", F.col("rows_failed") <= max_failures)
    )


def check_arrivals(
    events_df: DataFrame, categories_df: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Run the standard quality rules on sale events, per arrival day. Nulls fail only the `complete` rule."""
    required_columns = ("categoria", "quantidade", "valor_total", "data_venda")
    failure_conditions = {
        "complete": F.greatest(*[F.isnull(name) for name in required_columns]),
        "positive_quantity": F.col("quantidade") <= 0,
        "non_negative_value": F.col("valor_total") < 0,
        "not_in_future": F.col("data_venda") > F.col("recebido_em"),
        "known_category": F.isnotnull("categoria") & ~F.col("_is_official"),
    }
    enriched_df = enrich(
        events_df, [LookupTable(categories_df, "categoria", (), found="_is_official")]
    )
    arrivals_df = enriched_df.withColumn("arrival_day", to_utc_date("recebido_em"))
    return build_rule_report(arrivals_df, "arrival_day", failure_conditions, tolerance)


def find_orphan_keys(
    events_df: DataFrame, lookup_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign key values missing from their lookup table, with measures of the affected sales.

    `lookup_tables` maps each key column name to its lookup table.
    """
    return union_by_name(
        events_df.dropna(subset=key)
        .groupBy(key)
        .agg(
            *aggregate_sale_measures(),
            *_aggregate_arrival_range("recebido_em", "recebido_em"),
        )
        .join(lookup_df, key, "anti")
        .withColumnRenamed(key, "missing_id")
        .select(F.lit(key).alias("column_name"), "*")
        for key, lookup_df in lookup_tables.items()
    )


def find_duplicate_events(events_df: DataFrame) -> DataFrame:
    """Return events received more than once, with their copy count, version count and conflicting columns."""
    version_count = F.count("*")
    conflict_flags = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, version_count - 1)
        for name in SALE_COLUMNS
        if name != "evento_id"
    }
    duplicate_ids_df = materialize(
        events_df.groupBy("evento_id").count().filter(F.col("count") > 1).drop("count")
    )
    return (
        lookup(events_df, duplicate_ids_df, "evento_id", "semi")
        .groupBy(*SALE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            *_aggregate_arrival_range("recebido_em", "recebido_em"),
        )
        .groupBy("evento_id")
        .agg(
            F.sum("copies").alias("copies"),
            version_count.alias("versions"),
            *_aggregate_arrival_range("first_received", "last_received"),
            concat_matching_names(conflict_flags).alias("differing_columns"),
        )
    )


def _aggregate_arrival_range(start_column: str, end_column: str) -> list[Column]:
    return [
        F.min(start_column).alias("first_received"),
        F.max(end_column).alias("last_received"),
    ]


def reconcile(feed_df: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Return sales that appear in only one source, or whose latest versions differ in `valor_total`."""
    version = F.struct("data_venda", "valor_total")
    sources = {"_feed": feed_df, "_extract": extract_df}
    latest_df = (
        union_by_name(
            df.select("evento_id", version.alias(name)) for name, df in sources.items()
        )
        .dropna(subset="evento_id")
        .groupBy("evento_id")
        .agg(*[F.max(name).alias(name) for name in sources])
    )
    feed_value = F.col("_feed.valor_total")
    extract_value = F.col("_extract.valor_total")
    status = (
        F.when(F.isnull("_extract"), "only_feed")
        .when(F.isnull("_feed"), "only_extract")
        .when(~feed_value.eqNullSafe(extract_value), "value_differs")
    )
    return latest_df.select(
        "evento_id",
        status.alias("status"),
        feed_value.alias("feed_value"),
        extract_value.alias("extract_value"),
    ).dropna(subset="status")
