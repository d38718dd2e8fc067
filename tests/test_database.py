"""These tests use embedded Derby, so they need no database server."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from remanso.schemas import ID, MONEY, TEXT, TIMESTAMP, build_schema
from remanso.session import session_settings
from remanso.sources.database import URL_SETTING, Database
from tests.support import assert_rows, at, make_df, collect_rows

ENTRY_SCHEMA = build_schema(id=ID, text=TEXT, amount=MONEY, time=TIMESTAMP)


@pytest.fixture
def database(spark):
    return Database.of_session(spark)


@pytest.fixture
def table(database):
    with database.temporary_table("entries", ENTRY_SCHEMA) as name:
        yield name


def test_read_partitions_are_balanced_despite_outlier_key(spark, database, table):
    database.append(
        make_df(
            spark, ENTRY_SCHEMA, [{"id": key} for key in [2**62, *range(399, 0, -1)]]
        ),
        table,
    )
    assert (
        list(
            collect_rows(
                database.read(table, "id", slices=4), F.spark_partition_id()
            ).values()
        )
        == [100] * 4
    )


def test_read_partitions_are_capped_at_connection_limit(spark, database, table):
    database.append(
        make_df(spark, ENTRY_SCHEMA, [{"id": key} for key in range(100)]), table
    )
    assert (
        len(collect_rows(database.read(table, "id", slices=50), F.spark_partition_id()))
        == database.connections
    )


def test_failed_replace_leaves_table_unchanged(spark, database, table):
    database.replace(make_df(spark, ENTRY_SCHEMA, [{"id": 1}]), table)
    with pytest.raises(Py4JJavaError):
        database.replace(make_df(spark, "unknown_column int", [(2,)]), table)
    assert_rows(database.read(table, "id").select("id"), [(1,)])


def test_merge_is_idempotent(spark, database, table):
    database.append(
        make_df(spark, ENTRY_SCHEMA, [{"id": key, "text": "old"} for key in (1, 2, 3)]),
        table,
    )
    changes = [(1, None, True), (2, "new", False), (4, None, False), (5, None, True)]
    for _ in range(2):
        database.merge(
            make_df(spark, "id long, text string, deleted boolean", changes),
            table,
            "id",
        )
        assert_rows(
            database.read(table, "id").select("id", "text"),
            [(2, "new"), (3, "old"), (4, None)],
        )


def test_task_retry_does_not_duplicate_rows_in_target_table(
    spark, database, table, monkeypatch
):
    original_write = Database._write
    repeat_counts = iter([2])

    def write_first_load_twice(self, df, name, mode):
        for _ in range(next(repeat_counts, 1) if mode == "append" else 1):
            original_write(self, df, name, mode)

    monkeypatch.setattr(Database, "_write", write_first_load_twice)
    database.replace(make_df(spark, ENTRY_SCHEMA, [{"id": 1}, {"id": 1}]), table)
    assert database.count(table) == 2


def test_jdbc_url_is_read_from_session_config(spark):
    with session_settings(spark, {URL_SETTING: "jdbc:derby:memory:other;create=true"}):
        assert "other" in Database.of_session(spark).url


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="not a plain table name"):
        database.count("a; DROP TABLE b")


def test_replace_copies_rows_only_to_preserve_table_definition(
    spark, database, table, monkeypatch
):
    statements = []
    original_transaction = Database._transaction
    monkeypatch.setattr(
        Database,
        "_transaction",
        lambda self, *sql: (statements.extend(sql), original_transaction(self, *sql)),
    )
    database.replace(make_df(spark, ENTRY_SCHEMA, [{"id": 1}]), table)
    assert not any("INSERT" in statement for statement in statements)
    assert_rows(database.read(table, "id").select("id"), [(1,)])

    database.create_index(table, "id")
    definition = database._definition(table)
    database.replace(make_df(spark, ENTRY_SCHEMA, [{"id": 2}]), table)
    assert database._definition(table) == definition and ("id",) in definition
    assert_rows(database.read(table, "id").select("id"), [(2,)])


def test_driver_and_credentials_are_configured_separately_from_url(
    spark, database, monkeypatch
):
    # The username and password are dummy values.
    monkeypatch.setenv("ETL_PASSWORD", "not-a-secret")
    driver = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    custom_db = Database.of_session(
        spark, "jdbc:derby:memory:own;create=true", driver, "loader", "ETL_PASSWORD"
    )
    custom_db.replace(make_df(spark, ENTRY_SCHEMA, [{"id": 1}]), "entries")
    assert custom_db.count("loader.entries") == 1 and "not-a-secret" not in repr(
        custom_db
    )
