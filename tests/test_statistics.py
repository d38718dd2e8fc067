import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from remanso.operators import sampling
from remanso.operators.sampling import stratified_sample
from remanso.operators.statistics import exact_quantiles
from remanso.queries import lake, reports
from remanso.queries.sql_fragments import DATED_SALES, SALE
from tests.support import (
    assert_rows,
    connect_duckdb,
    make_df,
    collect_rows,
    collect_sql_rows,
)


def test_exact_quantiles_match_sorted_reference(spark, large_tables):
    rng = random.Random(3)
    groups = {
        "hot": [rng.randrange(-500, 500) for _ in range(3_001)],
        "one": [4],
        "pair": [9, 2],
        "same": [1] * 7,
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    expected = [
        (key, quintile, sorted(values)[math.ceil(len(values) * quintile / 5) - 1])
        for key, values in groups.items()
        for quintile in range(1, 5)
    ]
    assert_rows(
        exact_quantiles(
            make_df(spark, "key string, value int", rows), "value", 5, ["key"]
        ),
        expected,
    )


def test_sample_is_subset_of_population_with_exact_stratum_sizes(spark, any_dir):
    sample = lake.lake_stratified_sample(spark, any_dir)
    population = collect_sql_rows(
        any_dir,
        f"SELECT dt, count(*) OVER (PARTITION BY dt), {SALE} FROM ({DATED_SALES})",
    )
    assert not collect_rows(sample) - population
    assert collect_rows(sample, "dt", "day_rows") == {
        row[:2]: -(-row[1] // 100) for row in population
    }


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5_000).selectExpr("id % 3 AS day", "id % 900 AS value")
    sample = collect_rows(stratified_sample(df, "day", 0.1, seed=1))
    assert sample == collect_rows(
        stratified_sample(df.repartition(5, "value"), "day", 0.1, seed=1)
    )
    assert sample != collect_rows(stratified_sample(df, "day", 0.1, seed=2))


def test_sample_is_unchanged_when_candidate_set_is_too_small(spark, monkeypatch):
    df = spark.range(5_000).selectExpr("id % 20 AS day", "id AS value")
    expected = collect_rows(stratified_sample(df, "day", 0.1))
    monkeypatch.setattr(sampling, "_SAFETY_MARGIN", 0)
    assert collect_rows(stratified_sample(df, "day", 0.1)) == expected


def test_duplicate_rows_are_sampled_individually(spark):
    df = spark.range(300_000).selectExpr("0 AS day", "if(id % 3 = 0, -1, id) AS value")
    sample = stratified_sample(df, "day", 0.07)
    sample_size, duplicate_count, lower_half_count = sample.agg(
        F.count("*"),
        F.count_if(F.col("value") == -1),
        F.count_if(F.col("value").between(0, 150_000)),
    ).first()
    assert sample_size == 21_000
    assert (duplicate_count, lower_half_count) == pytest.approx(
        (7_000, 7_000), rel=0.05
    )


def test_approx_distinct_customers_are_within_tolerance(spark, any_dir):
    exact_counts_sql = f"""
        WITH sales AS (FROM ({DATED_SALES}) WHERE cliente_id IS NOT NULL)
        SELECT days.categoria, days.dt,
            count(DISTINCT cliente_id) FILTER (sales.dt = days.dt), count(DISTINCT cliente_id)
        FROM (SELECT DISTINCT categoria, dt FROM sales) days
        JOIN sales ON sales.categoria IS NOT DISTINCT FROM days.categoria AND sales.dt BETWEEN days.dt - 6 AND days.dt
        GROUP BY ALL"""
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(reports.approx_distinct_customers(spark, any_dir))
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2)
        for row in collect_sql_rows(any_dir, exact_counts_sql)
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    grouped_values_sql = f"SELECT categoria, dt, list(valor_total) FROM ({DATED_SALES}) WHERE valor_total NOT NULL GROUP BY ALL"
    groups = {
        row[:2]: row[2]
        for row in connect_duckdb(any_dir).sql(grouped_values_sql).fetchall()
    }
    estimates = reports.approx_sale_value_quantiles(spark, any_dir).collect()
    assert Counter(row[:3] for row in estimates) == {
        (*key, len(values)): 1 for key, values in groups.items()
    }
    for row in estimates:
        values = groups[row[:2]]
        for probability, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert sum(value <= estimate for value in values) >= (
                probability - 0.005
            ) * len(values)
            assert sum(value < estimate for value in values) <= (
                probability + 0.005
            ) * len(values)


def test_approx_hot_keys_include_all_frequent_keys_and_no_rare_keys(spark, any_dir):
    ((total,),) = collect_sql_rows(any_dir, "SELECT count(*) FROM eventos_venda")
    exact_counts_sql = "SELECT name, value, count(*) FROM (UNPIVOT eventos_venda ON cliente_id, produto_id) GROUP BY ALL"
    exact_counts = {
        row[:2]: row[2] for row in collect_sql_rows(any_dir, exact_counts_sql)
    }
    estimates = {
        row[:2]: row[2] for row in collect_rows(reports.approx_hot_keys(spark, any_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= total * 0.01
    } <= estimates.keys()
    assert all(exact_counts[key] >= total * 0.005 for key in estimates)
    assert all(
        abs(exact_counts[key] - estimate) <= total * 0.0025
        for key, estimate in estimates.items()
    )
