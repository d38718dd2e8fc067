"""Incremental updates that keep published datasets in sync with their sources."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from remanso.functions.measures import MEASURES, add_null_safe
from remanso.functions.times import MICROS_PER_SECOND
from remanso.operators.joins import join_null_safe
from remanso.operators.windows import (
    ALLOWED_DELAY_SECONDS,
    WINDOW_SECONDS,
    window_end,
    window_totals,
)
from remanso.plans.merging import upsert
from remanso.schemas import DATE, TEXT, TIMESTAMP, TOTAL_FIELDS, build_schema
from remanso.sources.lake import Lake, with_partition_date
from remanso.sources.workspace import materialize, temporary_tables

_STORED_WINDOW_SCHEMA = build_schema(
    categoria=TEXT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    **TOTAL_FIELDS,
    late_rows=LongType(),
    on_time=build_schema(**TOTAL_FIELDS),
    dt=DATE,
)


def republish(
    events_df: DataFrame,
    path: str,
    columns: Sequence[str],
    since: datetime.datetime | None = None,
) -> Lake:
    """Fully overwrite each sale date partition that received a row at or after `since`.

    Other partitions are left untouched. If `since` is None, all dates are published.
    """
    dated_df = with_partition_date(events_df.filter(F.isnotnull("data_venda")))
    lake = Lake(events_df.sparkSession, path, dated_df.select(*columns, "dt").schema)
    if since is not None:
        changed_days = lake.partitions_of(
            dated_df.filter(F.col("recebido_em") >= since)
        )
        dated_df = dated_df.filter(lake.within(changed_days))
    lake.replace_partitions(dated_df.select(*columns, "dt"))
    return lake


def append_populated_columns(
    df: DataFrame, lake: Lake, load_id: str, optional_columns: Sequence[str]
) -> None:
    """Append a load idempotently, dropping any `optional_columns` that are entirely null.

    The lake's schema gains a column once producers start populating it. Existing files are not rewritten.
    """
    with temporary_tables():
        df = materialize(df)
        non_null_counts = df.agg(
            *[F.count(name).alias(name) for name in optional_columns]
        ).first()
        lake.append_once(
            df.drop(*[name for name in optional_columns if not non_null_counts[name]]),
            load_id,
        )


class WindowStore:
    """Persisted window totals per category that can be updated with late-arriving sales.

    A sale is late if it arrives more than `delay_seconds` after its window ends. `late_rows` counts
    the late sales included in a row, and `was_missing` flags rows that had no on-time sales.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seconds: int = WINDOW_SECONDS,
        delay_seconds: int = ALLOWED_DELAY_SECONDS,
    ):
        self._lake = Lake(spark, path, _STORED_WINDOW_SCHEMA)
        self._seconds = seconds
        deadline = (
            F.unix_micros(window_end(seconds)) + delay_seconds * MICROS_PER_SECOND
        )
        self._is_late = F.unix_micros("recebido_em") > deadline

    def store_on_time(self, events_df: DataFrame) -> None:
        """Initialize the store from the on-time events."""
        totals_df = self._totals(events_df.filter(~self._is_late))
        initial_df = totals_df.withColumns(
            {"late_rows": F.lit(0).cast("long"), "on_time": F.struct(*MEASURES)}
        )
        Lake.create(initial_df.select(*_STORED_WINDOW_SCHEMA.names), self._lake.path)

    def refresh(self, events_df: DataFrame) -> None:
        """Update each window that has late events. `events_df` must contain all late events for those windows.

        Only late events are aggregated. Their totals are added to the on-time measures, which are stored
        separately so that repeating a refresh does not double-count.
        """
        self._lake.recover()
        key = ["categoria", "window_start"]
        with temporary_tables():
            late_df = materialize(self._totals(events_df.filter(self._is_late)))
            on_time_df = self._lake.read_partitions(
                self._lake.partitions_of(late_df)
            ).select(*key, "on_time")
            sums = {
                name: add_null_safe(F.col(name), F.col("on_time")[name]).cast(data_type)
                for name, data_type in TOTAL_FIELDS.items()
            }
            corrected_df = join_null_safe(late_df, on_time_df, key, "left").withColumns(
                {"late_rows": late_df.qtd_eventos, **sums}
            )
            upsert(
                self._lake,
                materialize(corrected_df.select(*_STORED_WINDOW_SCHEMA.names)),
                key,
                order=["qtd_eventos"],
            )

    def read(self) -> DataFrame:
        return (
            self._lake.read()
            .withColumn("was_missing", F.isnull("on_time"))
            .drop("on_time")
        )

    def _totals(self, events_df: DataFrame) -> DataFrame:
        return with_partition_date(
            window_totals(events_df, self._seconds), "window_start"
        )
