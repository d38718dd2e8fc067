"""Test helpers for building small inputs and comparing results."""

import datetime
import itertools
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from remanso.schemas import SALE_EVENT_SCHEMA
from remanso.sources.lake import with_partition_date
from remanso.sources.retail import INPUT_TABLES

START = datetime.datetime(2025, 3, 10, tzinfo=datetime.UTC)
DAY = 86_400
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def at(seconds):
    """Return the timestamp `seconds` after START, or None if `seconds` is None."""
    return None if seconds is None else START + datetime.timedelta(seconds=seconds)


def day(offset):
    return at(offset * DAY).date()


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts; columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_event(evento_id=1, sold=0, received=None, **overrides):
    """Build a sale event; `sold` and `received` are offsets in seconds from START."""
    defaults = {
        "cliente_id": 10,
        "produto_id": 20,
        "categoria": "Livros",
        "quantidade": 1,
        "valor_total": Decimal(5),
    }
    arrival_offset = (sold or 0) if received is None else received
    return {
        "evento_id": evento_id,
        **defaults,
        "data_venda": at(sold),
        "recebido_em": at(arrival_offset),
        **overrides,
    }


def events(spark, rows):
    return make_df(spark, SALE_EVENT_SCHEMA, rows)


def make_raw_lake_df(spark, rows):
    """Create a DataFrame of events with the raw lake schema."""
    return with_partition_date(events(spark, rows).drop("recebido_em"))


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(df, *columns):
    """Collect a DataFrame as a multiset of tuples, with timestamps in UTC."""
    return Counter(
        to_tuples(cast_to_utc((df.select(*columns) if columns else df).toArrow()))
    )


def cast_to_utc(table):
    fields = [
        pa.field(
            field.name,
            (
                pa.timestamp("us", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def assert_rows(df, expected):
    assert collect_rows(df) == Counter(expected)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        path = Path(table.path(data_dir))
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{file_pattern}'")
    return connection


def collect_sql_rows(data_dir, sql):
    return Counter(
        to_tuples(cast_to_utc(connect_duckdb(data_dir).sql(sql).to_arrow_table()))
    )


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same schema and rows as the DuckDB query result, ignoring row order."""
    actual = cast_to_utc(df.toArrow())
    expected = cast_to_utc(connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert actual.schema == expected.schema
    actual_rows = Counter(to_tuples(actual))
    expected_rows = Counter(to_tuples(expected))
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}; {len(missing)} lacking {missing[:3]}"


def data_files(directory):
    """Map the relative path of each Parquet file visible to readers of `directory` to its modification time."""
    root = Path(str(directory).removeprefix("file:"))
    mtimes = {
        path.relative_to(root): path.stat().st_mtime_ns
        for path in root.rglob("*.parquet")
    }
    return {
        str(path): mtime
        for path, mtime in mtimes.items()
        if not path.parts[0].startswith(("_", "."))
    }


@contextmanager
def shuffle_writes(spark):
    """Yield shuffle write metrics (`rows` and `bytes`) for the jobs in the block, populated when it exits."""
    spark_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = spark_context.dagScheduler().nextStageId()
    yield metrics
    spark_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, spark_context.dagScheduler().nextStageId()):
        stage = spark_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )


class SimulatedCrash(Exception):
    """Raised to simulate an abrupt job failure."""


@contextmanager
def interrupted(owner, method, after=0, seen_as=SimulatedCrash):
    """Patch a method to crash once `after` calls have gone through, and expect the block to raise `seen_as`."""
    original = getattr(owner, method)
    call_counter = itertools.count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(seen_as):
        patch.setattr(owner, method, call_or_crash)
        yield
