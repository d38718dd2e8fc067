from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from remanso import schemas
from remanso.operators.windows import window_totals
from remanso.plans.merging import CurrentSales, KeyedTable, merge_latest_records
from remanso.plans.publishing import WindowStore, append_populated_columns, republish
from remanso.plans.star_schema import build_star_schema, check_foreign_keys
from remanso.sources.lake import Lake
from tests.support import (
    DAY,
    assert_rows,
    at,
    data_files,
    day,
    make_event,
    events,
    make_df,
    interrupted,
    collect_rows,
)

VERSION_SCHEMA = "id long, version int"


def adjustments(spark, *entries):
    rows = [
        {**sale, "ajuste_id": second, "operacao": operation, "ajustado_em": at(second)}
        for operation, second, sale in entries
    ]
    return make_df(spark, schemas.SALE_ADJUSTMENT_SCHEMA, rows)


def test_adjustment_merge_handles_out_of_order_batches_and_interruption(spark, path):
    table = CurrentSales(spark, path)
    resent_event = make_event(3, sold=DAY, received=2 * DAY, quantidade=3)
    table.load(
        events(
            spark, [make_event(1), make_event(2), make_event(3, sold=DAY), resent_event]
        )
    )
    newer = adjustments(
        spark,
        ("D", 9, {"evento_id": 1}),
        ("U", 8, make_event(2, sold=5 * DAY, quantidade=8)),
    )
    older = adjustments(
        spark,
        ("U", 1, make_event(1)),
        ("U", 2, make_event(2, quantidade=2)),
        ("I", 3, make_event(4)),
    )
    with interrupted(Lake, "_overwrite"):
        table.merge(newer)
    for batch in (newer, older, newer):
        table.merge(batch)
    assert_rows(
        table.read().select("evento_id", "quantidade", "ajuste_id"),
        [(2, 8, 8), (3, 3, None), (4, 1, 3)],
    )


@pytest.fixture
def keyed(spark, path):
    """Return a KeyedTable with 20,000 keys plus a null key, all at version 1."""
    table = KeyedTable(
        spark, path, StructType.fromDDL(VERSION_SCHEMA), ["id"], ["version"]
    )
    table.merge(
        spark.range(-1, 20_000).selectExpr("nullif(id, -1) AS id", "1 AS version")
    )
    return table


def test_keyed_table_defers_rewrite_until_enough_upserts_accumulate(spark, keyed, path):
    versions = dict.fromkeys([None, *range(20_000)], 1)
    initial_files = data_files(path)
    with keyed.merging() as merge_batch:

        def merge_and_verify(changes):
            merge_batch(make_df(spark, VERSION_SCHEMA, changes.items()))
            versions.update(
                {
                    key: max(version, versions.get(key, 0))
                    for key, version in changes.items()
                }
            )
            assert_rows(keyed.read(), versions.items())

        merge_and_verify({7: 3, None: 2, 50_000: 1})
        merge_and_verify({7: 2, None: 2, 8: 0})
        assert data_files(path) == initial_files
        merge_and_verify(dict.fromkeys(range(5, 9_000), 2))
        assert_rows(spark.read.parquet(path).select("id", "version"), versions.items())
        merge_and_verify({1: 9})
    assert_rows(spark.read.parquet(path).select("id", "version"), versions.items())


def test_next_merge_applies_pending_changes_from_interrupted_job(spark, keyed, path):
    with interrupted(KeyedTable, "_fold_in"):
        keyed.merge(make_df(spark, VERSION_SCHEMA, [(1, 5)]))
    keyed.merge(make_df(spark, VERSION_SCHEMA, [(2, 6)]))
    assert_rows(
        spark.read.parquet(path).filter("id < 3").select("id", "version"),
        [(0, 1), (1, 5), (2, 6)],
    )


def test_merge_latest_records_scans_stored_rows_once(spark, keyed):
    merged = merge_latest_records(
        keyed.read(), make_df(spark, VERSION_SCHEMA, [(1, 5)]), ["id"], ["version"]
    )
    assert merged._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_window_refresh_is_idempotent(spark, path):
    late_events = [
        make_event(received=90.000001),
        make_event(sold=DAY, received=2 * DAY, categoria=None),
    ]
    events_df = events(
        spark, [make_event(received=90), make_event(sold=60), *late_events]
    )
    expected_df = window_totals(events_df)
    store = WindowStore(spark, path)
    store.store_on_time(events_df)
    for batch_df in (events(spark, late_events), events_df):
        store.refresh(batch_df)
        assert collect_rows(store.read(), *expected_df.columns) == collect_rows(
            expected_df
        )
        assert_rows(
            store.read().select("window_start", "late_rows", "was_missing"),
            [(at(0), 1, False), (at(60), 0, False), (at(DAY), 1, True)],
        )


def test_republish_rewrites_only_partitions_with_new_events(spark, path):
    initial_events = [make_event(1), make_event(2, sold=DAY)]
    republish(events(spark, initial_events), path, ["evento_id"])
    unchanged_files = {
        name: mtime for name, mtime in data_files(path).items() if "03-11" in name
    }
    for _ in range(2):
        published = republish(
            events(spark, [*initial_events, make_event(3, received=5 * DAY)]),
            path,
            ["evento_id"],
            at(5 * DAY),
        )
    assert_rows(published.read(), [(1, day(0)), (3, day(0)), (2, day(1))])
    assert unchanged_files.items() <= data_files(path).items()


def test_schema_evolution_adds_columns_without_rewriting_files(spark, path):
    lake = Lake(spark, path)
    schema = "id int, canal string, dt date"
    append_populated_columns(
        make_df(spark, schema, [(1, None, day(0))]), lake, "first", ["canal"]
    )
    initial_files = data_files(path)
    append_populated_columns(
        make_df(spark, schema, [(2, "web", day(0))]), lake, "second", ["canal"]
    )
    assert [pq.read_schema(f"{path}/{name}").names for name in initial_files] == [
        ["id"]
    ]
    assert initial_files.items() <= data_files(path).items()
    assert_rows(lake.read().select("id", "canal"), [(1, None), (2, "web")])


def test_star_schema_dimensions_include_unknown_member(spark, path):
    customers = make_df(
        spark, schemas.CUSTOMER_SCHEMA, [{"cliente_id": 10}, {"cliente_id": -4}]
    )
    sales = events(spark, [make_event(1), make_event(2, sold=None, cliente_id=None)])
    facts = build_star_schema(
        sales, customers, make_df(spark, schemas.PRODUCT_SCHEMA, []), path
    )
    assert_rows(
        facts, [(1, 2, 0, 20250310, 1, Decimal(5)), (2, 0, 0, 0, 1, Decimal(5))]
    )
    dim_customer = spark.read.parquet(f"{path}/dim_customer")
    assert_rows(
        dim_customer.select("customer_key", "cliente_id"), [(0, None), (1, -4), (2, 10)]
    )
    assert_rows(
        spark.read.parquet(f"{path}/dim_date").select("date_key", "iso_weekday"),
        [(0, None), (20250310, 1)],
    )
    with pytest.raises(ValueError, match="customer_key 2 is not"):
        check_foreign_keys(
            facts, {"customer_key": dim_customer.filter("customer_key < 2")}
        )
