"""Run checkpointed streaming queries with a file sink or a `foreachBatch` handler."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from remanso.session import session_settings
from remanso.sources.files import FileStore
from remanso.sources.lake import DAY_COLUMN, Lake
from remanso.sources.workspace import is_local_session, temporary_tables

log = logging.getLogger(__name__)

# Applied unless already set on the session: keep state off-heap with changelog checkpointing, and merge
# a high-volume customer's session windows within each input partition before the shuffle.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# A no-data micro-batch must run after the watermark advances, to emit the windows that it closed.
_REQUIRED_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location, trigger and lifetime of a streaming job.

    By default the job processes all available input and stops, which suits a scheduler. With
    `every_seconds` it polls at that interval until stopped. `attend` is called with the running query,
    and the job ends when that callback returns.
    """

    checkpoint: str
    every_seconds: int | None = None
    attend: Callable[[StreamingQuery], object] = StreamingQuery.awaitTermination

    def into_lake(self, stream: DataFrame, path: str) -> Lake:
        """Append rows, partitioned by their `dt` column, to a lake owned by this stream."""
        writer = (
            stream.writeStream.format("parquet")
            .partitionBy(DAY_COLUMN)
            .option("path", path)
        )
        self._run(stream.sparkSession, writer)
        return Lake(stream.sparkSession, path, stream.schema)

    def into_function(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> None:
        """Call `handler` with each micro-batch and a unique load name that is stable across replays."""
        spark = stream.sparkSession
        # Stateful streams disable adaptive query execution, but the handler's batch jobs rely on it.
        aqe_settings = {_ADAPTIVE_SETTING: spark.conf.get(_ADAPTIVE_SETTING)}

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            stream_id = FileStore(spark, self.checkpoint).read_json(
                f"{self.checkpoint}/metadata"
            )["id"]
            with session_settings(batch.sparkSession, aqe_settings), temporary_tables():
                handler(batch, f"{stream_id}-{batch_id:010d}")

        self._run(
            spark, stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
        )

    def look_ahead(
        self, stream: DataFrame, build_plan: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Call `build_plan` with this run's pending input as one scannable batch, and return the result.

        A second query with its own checkpoint reads the input, so the main run still processes all of it. If
        nothing is pending, or the run will also process other rows because it is long-running or has a batch
        to replay, `build_plan` receives the stream itself.
        """
        spark, plans = stream.sparkSession, []
        if not self.every_seconds and not self._has_batch_to_replay(spark):
            writer = stream.writeStream.foreachBatch(
                lambda batch, _: plans.append(build_plan(batch))
            )
            # Unlike `availableNow`, this trigger produces a single batch even if the source limits batch size.
            writer = writer.trigger(once=True).option(
                "checkpointLocation", f"{self.checkpoint}/look-ahead"
            )
            with session_settings(spark, _resolve_settings(spark)):
                query = writer.start()
                try:
                    query.awaitTermination()
                finally:
                    query.stop()
        return plans[0] if plans else build_plan(stream)

    @staticmethod
    def batch_number(load: str) -> int:
        """Parse the zero-based batch id from a load name generated by `into_function`."""
        return int(load.rpartition("-")[2])

    def _has_batch_to_replay(self, spark: SparkSession) -> bool:
        files = FileStore(spark, self.checkpoint)
        started, committed = (
            set(files.data_files(f"{self.checkpoint}/{name}"))
            for name in ("offsets", "commits")
        )
        return bool(started - committed)

    def _run(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": f"{self.every_seconds} seconds"}
            if self.every_seconds
            else {"availableNow": True}
        )
        with session_settings(spark, _resolve_settings(spark)):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
            try:
                self.attend(query)
            finally:
                query.stop()
        for progress in query.recentProgress:
            num_dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            log.info(
                "Batch %d read %d rows and dropped %d late groups",
                progress.batchId,
                progress.numInputRows,
                num_dropped,
            )


def process_available_input(query: StreamingQuery) -> None:
    """Block until a running query has processed all input that was available before this call."""
    # The first call can return early because of a source poll that was already in progress.
    for _ in range(2):
        query.processAllAvailable()


def _resolve_settings(spark: SparkSession) -> dict[str, str]:
    cores = str(spark.sparkContext.defaultParallelism)
    # Without this limit, file listing launches one task per file in the batch.
    defaults = _DEFAULT_SETTINGS | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores
    }
    if is_local_session(spark):
        # Each shuffle partition has its own state store, so Spark's default of 200 is wasteful in local mode.
        defaults["spark.sql.shuffle.partitions"] = cores
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    } | _REQUIRED_SETTINGS
