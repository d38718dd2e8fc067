"""End-to-end streaming job for a data lake: ingestion, window aggregation, late data merging and maintenance.

Each batch is appended to the raw dataset. The window stage then reads only the files committed by that write,
so compacting or deleting from the raw dataset can never double-count a sale. Open windows are stored in a
small table in the checkpoint directory rather than in Spark's state store, because late sales must update the
stored totals instead of being dropped, and the window dataset must remain rewritable.
"""

import datetime
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from remanso.functions.frames import create_empty_df
from remanso.functions.measures import (
    TOTAL_DECIMAL_TYPE,
    cast_amounts_to_double,
    sum_measures,
)
from remanso.functions.times import MICROS_PER_SECOND
from remanso.operators.joins import join_null_safe
from remanso.operators.windows import (
    ALLOWED_DELAY_SECONDS,
    WINDOW_SECONDS,
    window_totals,
)
from remanso.plans.maintenance import compact
from remanso.plans.merging import upsert
from remanso.schemas import (
    DATE,
    LAKE_SALE_SCHEMA,
    TEXT,
    TIMESTAMP,
    TOTAL_FIELDS,
    build_schema,
)
from remanso.session import run_concurrently
from remanso.sources.files import FileStore
from remanso.sources.lake import RAW_DATASET, WINDOW_DATASET, Lake, with_partition_date
from remanso.sources.workspace import Workspace, materialize
from remanso.streaming.dead_letters import DeadLetterStore
from remanso.streaming.landing import land_event_batch, land_message_batch
from remanso.streaming.runs import StreamRun

log = logging.getLogger(__name__)

DEAD_LETTER_DATASET = "dead_letters"

_WINDOW_FIELDS = {"categoria": TEXT, "window_start": TIMESTAMP, "window_end": TIMESTAMP}
_KEY_COLUMNS = ("categoria", "window_start")
_TOTALS_SCHEMA = build_schema(
    **_WINDOW_FIELDS,
    **TOTAL_FIELDS | {"faturamento": TOTAL_DECIMAL_TYPE},
    late_rows=LongType(),
    dt=DATE,
)
_MIN_EVENT_TIME = -(2**62)


@dataclass(frozen=True)
class MaintenanceConfig:
    """Late data, compaction and retention options for the job.

    With `merge_late`, late sales are merged into their closed windows and counted in a `late_rows`
    column; otherwise they are only written to the raw dataset. Both datasets are compacted every
    `compact_every` batches. The path of each window partition dated before `keep_from` is passed to
    `expire`, which by default only logs that it can be deleted.
    """

    merge_late: bool = False
    compact_every: int | None = None
    keep_from: datetime.date | None = None
    expire: Callable[[str], None] = partial(
        log.warning, "%s has expired and may be deleted"
    )


class DataLakeJob:
    """Ingests sales into `<path>/filas` and maintains their totals per category and window in `<path>/spark`.

    A window closes when the maximum event time across all batches so far is `delay_seconds` past its end.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        run: StreamRun,
        seconds: int = WINDOW_SECONDS,
        delay_seconds: int = ALLOWED_DELAY_SECONDS,
        upkeep: MaintenanceConfig = MaintenanceConfig(),
        max_rows_per_file: int | None = None,
    ):
        late_fields = {"late_rows": LongType()} if upkeep.merge_late else {}
        window_schema = build_schema(
            **_WINDOW_FIELDS,
            **TOTAL_FIELDS | {"faturamento": DoubleType()},
            **late_fields,
            dt=DATE,
        )
        self.raw = Lake(spark, f"{path}/{RAW_DATASET}", LAKE_SALE_SCHEMA)
        self.windows = Lake(spark, f"{path}/{WINDOW_DATASET}", window_schema)
        self._spark = spark
        self._path = path
        self._run = run
        self._upkeep = upkeep
        self._seconds = seconds
        self._delay_seconds = delay_seconds
        self._max_rows_per_file = max_rows_per_file
        self._steps = f"{run.checkpoint}/windows"
        self._files = FileStore(spark, run.checkpoint)
        self._own_tables: list[Workspace] = []

    def follow_events(self, events: DataFrame) -> Lake:
        """Process a stream of typed sale events and return the window dataset. Sales without a timestamp are dropped."""
        return self._follow(
            events.filter(F.isnotnull("data_venda")),
            partial(land_event_batch, self.raw),
        )

    def follow_queue(self, messages: DataFrame) -> Lake:
        """Process a stream of queue messages, routing invalid ones to `<path>/dead_letters`."""
        dead_letters = DeadLetterStore(
            self._spark, f"{self._path}/{DEAD_LETTER_DATASET}", messages.schema
        )
        return self._follow(
            messages, partial(land_message_batch, self.raw, dead_letters)
        )

    def _follow(
        self,
        stream: DataFrame,
        land_batch: Callable[[DataFrame, str, int | None], DataFrame],
    ) -> Lake:
        def process_batch(batch: DataFrame, load: str) -> None:
            batch_id = StreamRun.batch_number(load)
            is_replay = self.raw.has_load(load)
            sales = land_batch(batch, load, self._max_rows_per_file)
            self.windows.recover()
            if not self._files.exists(self._step_note(batch_id)):
                # On replay, use the batch itself: files committed before the restart may have been rewritten.
                self._record_step(
                    batch_id, sales if is_replay else self.raw.read_load(load)
                )
            self._publish_step(batch_id, load)
            self._keep_up(batch_id)

        self._run.into_function(stream, process_batch)
        return self.windows

    def _step_note(self, batch_id: int) -> str:
        return f"{self._steps}/{batch_id}.json"

    def _closed_until(self, batch_id: int) -> int:
        """Return the watermark after a batch, in microseconds. Windows ending at or before it are closed."""
        return (
            self._files.read_json(self._step_note(batch_id))["closed_until"]
            if batch_id >= 0
            else _MIN_EVENT_TIME
        )

    def _step_totals(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return create_empty_df(self._spark, _TOTALS_SCHEMA)
        table_name = self._files.read_json(self._step_note(batch_id))["table"]
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._steps}/{table_name}/totals"
        )

    def _record_step(self, batch_id: int, sales: DataFrame) -> None:
        """Checkpoint the cumulative totals of every window that was open or is updated by the batch.

        Totals are computed once. A replayed batch only republishes them, which is idempotent.
        """
        watermark = self._closed_until(batch_id - 1)
        is_late = F.unix_micros("window_end") <= watermark
        watermark_expr = (
            F.max(F.unix_micros("data_venda")) - self._delay_seconds * MICROS_PER_SECOND
        ).alias("closes")
        totals = materialize(
            with_partition_date(
                window_totals(sales, self._seconds, extra=[watermark_expr]),
                "window_start",
            )
        )
        with_late_counts = totals.withColumn(
            "late_rows", F.when(is_late, F.col("qtd_eventos")).otherwise(0)
        )
        deltas = with_late_counts.filter(~is_late | F.lit(self._upkeep.merge_late)).to(
            _TOTALS_SCHEMA
        )
        prior_totals = self._step_totals(batch_id - 1).filter(~is_late)
        if self._upkeep.merge_late:
            stored_totals = self.windows.read_partitions(
                self.windows.partitions_of(deltas.filter(is_late))
            )
            prior_totals = prior_totals.union(
                join_null_safe(
                    stored_totals, deltas.filter(is_late), _KEY_COLUMNS, "semi"
                ).to(_TOTALS_SCHEMA)
            )
        agg_exprs = [*sum_measures(), F.sum("late_rows").alias("late_rows")]

        workspace = Workspace(self._spark, "step", self._steps)
        workspace.store(
            deltas.union(prior_totals).groupBy(*_WINDOW_FIELDS, "dt").agg(*agg_exprs),
            "totals",
        )
        watermark = totals.select(
            F.greatest(F.max("closes"), F.lit(watermark))
        ).first()[0]
        self._files.write_json(
            self._step_note(batch_id),
            {"table": workspace.name, "closed_until": watermark},
        )
        for stale_workspace in self._own_tables:
            stale_workspace.discard()
        self._own_tables = [workspace]

    def _publish_step(self, batch_id: int, load: str) -> None:
        totals = cast_amounts_to_double(self._step_totals(batch_id)).select(
            *self.windows.schema.names
        )
        was_closed, is_closed = (
            F.unix_micros("window_end") <= self._closed_until(n)
            for n in (batch_id - 1, batch_id)
        )
        self.windows.append_once(totals.filter(is_closed & ~was_closed), load)
        if self._upkeep.merge_late:
            within_retention = F.col("dt") >= str(
                self._upkeep.keep_from or datetime.date.min
            )
            upsert(
                self.windows,
                totals.filter(was_closed & within_retention),
                _KEY_COLUMNS,
                order=["qtd_eventos"],
            )

    def _keep_up(self, batch_id: int) -> None:
        config = self._upkeep
        for day in self.windows.days():
            if config.keep_from and day < config.keep_from:
                config.expire(f"{self.windows.path}/{self.windows.folder(day)}")
        if config.compact_every and (batch_id + 1) % config.compact_every == 0:
            run_concurrently(
                self._spark,
                [partial(compact, self.raw), partial(compact, self.windows)],
            )
