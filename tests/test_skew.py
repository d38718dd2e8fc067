"""Test that join and ordering operators return exact results and spread hot keys across partitions."""

import bisect
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from remanso.operators.joins import join_as_of, lookup
from remanso.operators.ordering import (
    Cuts,
    compute_balanced_slices,
    get_latest_per_key,
    add_row_numbers,
    add_preceding_aggregate,
)
from remanso.operators.skew import heavy_hitters, repeat_rows
from remanso.session import session_settings
from tests.support import assert_rows, at, make_df, collect_rows

ROW_COUNT = 30_000


@pytest.fixture
def fixed_partitions(spark, large_tables):
    """Disable adaptive query execution so that partition balance depends only on the operator under test."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def get_largest_partition_share(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def make_skewed_df(spark, hot_key="7"):
    return spark.range(ROW_COUNT).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id % 1000) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, large_tables, how):
    facts = (
        make_skewed_df(spark)
        .union(make_skewed_df(spark, "NULL"))
        .union(make_skewed_df(spark, "-1"))
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS twice")
    joined = lookup(facts, lookup_df, "key", how)
    assert collect_rows(joined) == collect_rows(
        facts.join(lookup_df, "key", how), *joined.columns
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_lookup_spreads_hot_key_across_partitions(spark, fixed_partitions, hot):
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS twice")
    assert (
        get_largest_partition_share(
            make_skewed_df(spark, hot).join(lookup_df, "key", "left")
        )
        > 0.5
    )
    assert (
        get_largest_partition_share(
            lookup(make_skewed_df(spark, hot), lookup_df, "key")
        )
        < 0.25
    )


def test_small_table_lookup_does_not_shuffle_facts(spark):
    plan = (
        lookup(make_skewed_df(spark), spark.range(500).toDF("key"), "key")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "hashpartitioning" not in plan.toString()


def test_as_of_join_matches_reference_implementation(spark):
    rng = random.Random(2)
    keys = [1] * 100 + [None] * 20 + list(range(100))
    seconds = [50] * 150 + [None] * 20 + list(range(-5, 205))
    versions = {
        (rng.choice(keys), rng.randrange(200)): rng.choice([None, 1, 2, 3])
        for _ in range(200)
    }
    versions[1, 50] = 9
    facts = [(row_id, rng.choice(keys), rng.choice(seconds)) for row_id in range(4_000)]

    def get_version_as_of(key, second):
        times = sorted(time for version_key, time in versions if version_key == key)
        index = 0 if None in (key, second) else bisect.bisect_right(times, second)
        return (
            (at(times[index - 1]), versions[key, times[index - 1]])
            if index
            else (None, None)
        )

    joined = join_as_of(
        make_df(
            spark,
            "number int, key long, time timestamp",
            [(row_id, key, at(second)) for row_id, key, second in facts],
        ),
        make_df(
            spark,
            "key long, since timestamp, value int",
            [(key, at(t), v) for (key, t), v in versions.items()],
        ),
        "key",
        "time",
        "since",
    )
    assert_rows(
        joined,
        [
            (row_id, key, at(second), *get_version_as_of(key, second))
            for row_id, key, second in facts
        ],
    )


@pytest.mark.parametrize("second", ["id", "5"], ids=["over time", "at one instant"])
def test_as_of_join_spreads_hot_key_across_partitions(spark, fixed_partitions, second):
    facts = make_skewed_df(spark).withColumn(
        "time", F.timestamp_seconds(F.expr(second))
    )
    versions = spark.range(100).selectExpr(
        "7L AS key", "timestamp_seconds(id * 100) AS since"
    )
    assert (
        get_largest_partition_share(join_as_of(facts, versions, "key", "time", "since"))
        < 0.25
    )


def test_row_numbering_balances_partitions_with_skewed_ids(spark, fixed_partitions):
    ids = [
        -(2**63),
        *range(5_000),
        *(2**62 + step * 10**9 for step in range(5_000)),
        2**63 - 1,
    ]
    numbered = add_row_numbers(
        make_df(spark, "id long", [(key,) for key in reversed(ids)]),
        "place",
        F.col("id"),
    )
    assert_rows(numbered, [(key, row_number) for row_number, key in enumerate(ids, 1)])
    assert get_largest_partition_share(numbered) < 0.3


def test_numbering_restarts_for_each_key(spark):
    df = make_skewed_df(spark).union(
        make_skewed_df(spark, "NULL").filter("key IS NULL")
    )
    expected = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id DESC)"
    )
    assert collect_rows(
        add_row_numbers(df, "place", -F.col("id"), ["key"])
    ) == collect_rows(expected)


def test_preceding_aggregate_excludes_tied_rows(spark):
    df = spark.range(1_000).selectExpr("id div 3 AS time", "id AS value")
    order_col = F.col("time")
    sums = add_preceding_aggregate(
        df,
        "before",
        F.sum,
        F.col("value"),
        order_col,
        compute_balanced_slices(df, order_col),
        ties=True,
    )
    assert_rows(
        sums,
        [(n // 3, n, sum(range(n // 3 * 3)) if n >= 3 else None) for n in range(1_000)],
    )


@pytest.mark.parametrize("points", [[], [3], [-2, 1, 1, 1], [0, 2, 2, 4, 5, 6, 6]])
def test_slice_indices_match_binary_search(spark, points):
    cuts, value = Cuts(points), F.col("id")
    slices_df = spark.range(-4, 9).select(
        value, cuts.first_slice(value), cuts.last_slice(value)
    )
    assert_rows(
        slices_df,
        [
            (n, bisect.bisect_left(points, n), bisect.bisect_right(points, n))
            for n in range(-4, 9)
        ],
    )


def test_get_latest_per_key_breaks_ties_by_greatest_value(spark):
    rows = [
        (1, 5, None),
        (1, 5, "\uffee"),
        (1, 5, "😀"),
        (1, 4, "🙂"),
        (None, None, "a"),
        (None, 0, None),
    ]
    latest = get_latest_per_key(
        make_df(spark, "key int, time int, text string", rows), ["key"], ["time"]
    )
    assert_rows(latest, [(1, 5, "😀"), (None, 0, None)])


def test_repeat_rows_emits_all_copies_and_spreads_large_counts_across_partitions(spark):
    repeated = repeat_rows(
        make_df(spark, "times long", [(1,), (3,), (1_000_000,)]), "times", "copy"
    )
    grouped = repeated.withColumn("task", F.spark_partition_id()).groupBy("times")
    assert_rows(
        grouped.agg(
            F.count("*"),
            F.count_distinct("copy"),
            F.max("copy"),
            F.count_distinct("task") > 1,
        ),
        [(1, 1, 1, 1, False), (3, 3, 3, 3, False), (*[1_000_000] * 4, True)],
    )


def test_heavy_hitters_are_found_among_many_rare_values(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id < 4000 THEN -1 WHEN id % 100 = 1 THEN -2 "
        "WHEN id % 250 = 2 THEN -3 WHEN id % 5 > 0 THEN id END AS key"
    )
    estimated_counts = dict(
        heavy_hitters(df, ["key"], 0.0075).drop("column_name").collect()
    )
    assert estimated_counts == {
        -1: pytest.approx(4_000, abs=750),
        -2: pytest.approx(3_960, abs=750),
    }
