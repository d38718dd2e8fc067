"""Upserts into lake tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from remanso.functions.sizing import estimate_size_bytes
from remanso.operators.joins import build_key_range_filter, join_null_safe
from remanso.operators.ordering import get_latest_per_key
from remanso.schemas import (
    DATE,
    DELETE,
    ID,
    SALE_SCHEMA,
    SALE_COLUMNS,
    TIMESTAMP,
    extend_schema,
)
from remanso.sources.files import FileStore
from remanso.sources.lake import Lake, with_partition_date
from remanso.sources.workspace import Workspace, materialize

# Keyed tables are hash-partitioned by key. A large bucket is still written by multiple tasks.
NUM_BUCKETS = 8

_PENDING_DIR = "_pending"
_COMPACTION_METADATA_FILE = "_folded.json"
_MAX_PENDING_SHARE = 0.1
_MAX_PENDING_FILES = 1_000
_ADJUSTMENT_ORDER = ("ajustado_em", "ajuste_id")
_CURRENT_SALE_SCHEMA = extend_schema(
    SALE_SCHEMA, ajuste_id=ID, ajustado_em=TIMESTAMP, deleted=BooleanType(), dt=DATE
)


def upsert(
    table: Lake,
    changes_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    keys_move: bool = False,
    changes_win_ties: bool = False,
) -> None:
    """Upsert changes into a table with unique keys, keeping the latest row by `order`, existing or incoming.

    Ties are broken by the greatest values in the remaining columns, making the result independent of
    merge order. With `changes_win_ties`, the incoming row is kept instead. The operation is idempotent
    and rewrites only the affected partitions. Set `keys_move` if a key can change partition, so that its
    previous partition is also looked up. `changes_df` is scanned more than once, so materialize it first
    if it is expensive to compute.
    """
    table.recover()
    latest_df = get_latest_per_key(changes_df, key, order)
    if not table.folders():
        table.replace_partitions(latest_df)
        return
    affected_partitions_df = changes_df.select(table.partition)
    if keys_move:
        candidates_df = table.read().filter(build_key_range_filter(changes_df, key[0]))
        matched_df = join_null_safe(
            candidates_df, changes_df.select(*key).distinct(), key, "semi"
        )
        affected_partitions_df = affected_partitions_df.union(
            matched_df.select(table.partition)
        )
    partitions = table.partitions_of(affected_partitions_df)
    table.rewrite(
        merge_latest_records(
            table.read_partitions(partitions), latest_df, key, order, changes_win_ties
        ),
        partitions,
    )


def merge_latest_records(
    existing_df: DataFrame,
    changes_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    changes_win_ties: bool = False,
) -> DataFrame:
    """Return the latest row per key across two DataFrames with unique keys, scanning each once."""
    rank_columns = [
        *order,
        *(
            name
            for name in existing_df.columns
            if not changes_win_ties and name not in (*key, *order)
        ),
    ]

    def pack_version(df: DataFrame, alias: str) -> DataFrame:
        version = F.struct(
            F.struct(F.lit(0), *rank_columns).alias("rank"),
            F.struct(*existing_df.columns).alias("row"),
        )
        return df.select(*key, version.alias(alias))

    joined_df = join_null_safe(
        pack_version(existing_df, "_stored"),
        pack_version(changes_df, "_change"),
        key,
        "full",
    )
    keep_existing = F.isnull("_change") | (
        F.col("_stored.rank") > F.col("_change.rank")
    )
    return joined_df.select(
        F.when(keep_existing, F.col("_stored.row"))
        .otherwise(F.col("_change.row"))
        .alias("row")
    ).select("row.*")


class KeyedTable:
    """A merge-on-read table that keeps the latest row per key by `order`, optimized for frequent upserts.

    Changed keys are spread across all buckets, so applying each batch directly would rewrite the whole
    table. Inside a `merging` block, changes that are small relative to the table are buffered in a folder
    that Parquet readers ignore. They are compacted into the table when they reach a size or file count
    threshold, and when the block exits. The base files always contain one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        order: Sequence[str],
    ):
        self._lake = Lake(
            spark, path, extend_schema(schema, bucket=IntegerType()), "bucket"
        )
        self._files = FileStore(spark, path)
        self._pending = f"{path}/{_PENDING_DIR}"
        self._key, self._order = key, order

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert a batch of changes. Merges are idempotent and order-independent."""
        with self.merging() as merge_batch:
            merge_batch(changes_df)

    @contextmanager
    def merging(self) -> Iterator[Callable[[DataFrame], None]]:
        """Yield a function that upserts a batch. Changes left pending by a failed block are compacted by the next."""
        workspace = Workspace(self._lake.spark, "changes", self._pending)
        bucket = F.pmod(F.xxhash64(*self._key), F.lit(NUM_BUCKETS)).cast("int")

        def merge_batch(changes_df: DataFrame) -> None:
            latest_df = get_latest_per_key(
                changes_df, self._key, self._order
            ).withColumn("bucket", bucket)
            if not self._lake.folders():
                self._lake.replace_partitions(latest_df)
                return
            latest_df.write.mode("append").parquet(workspace.root)
            pending_df = self._read(self._waiting())
            exceeds_size_limit = estimate_size_bytes(
                pending_df
            ) > _MAX_PENDING_SHARE * estimate_size_bytes(self._lake.read())
            if exceeds_size_limit or len(pending_df.inputFiles()) >= _MAX_PENDING_FILES:
                self._fold_in(workspace)

        yield merge_batch
        self._fold_in(workspace)

    def read(self) -> DataFrame:
        """Return one row per key, with any pending changes applied."""
        df = self._lake.read()
        if pending_folders := self._waiting():
            changes_df = materialize(
                get_latest_per_key(self._read(pending_folders), self._key, self._order)
            )
            df = merge_latest_records(df, changes_df, self._key, self._order)
        return df.drop("bucket")

    def _waiting(self) -> list[str]:
        file_store = self._files
        folders = (
            f"{self._pending}/{name}" for name in file_store.names(self._pending)
        )
        return [
            folder
            for folder in folders
            if file_store.holds_data(folder)
            and not file_store.exists(f"{folder}/{_COMPACTION_METADATA_FILE}")
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        return self._lake.spark.read.schema(self._lake.schema).parquet(*folders)

    def _fold_in(self, workspace: Workspace) -> None:
        if pending_folders := self._waiting():
            upsert(self._lake, self._read(pending_folders), self._key, self._order)
        for folder in pending_folders:
            self._files.write_json(f"{folder}/{_COMPACTION_METADATA_FILE}", {})
        workspace.discard()


class CurrentSales:
    """A table with the current version of each sale, partitioned by sale date.

    Cancelled sales are kept as tombstones so that an older correction merged later cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Lake(spark, path, _CURRENT_SALE_SCHEMA)

    def load(self, events_df: DataFrame) -> None:
        """Initialize the table with the most recently received record for each event."""
        sales_df = get_latest_per_key(events_df, ["evento_id"], ["recebido_em"]).select(
            *SALE_COLUMNS
        )
        adjustment_defaults = {
            "ajuste_id": F.lit(None).cast(ID),
            "ajustado_em": F.lit(None).cast(TIMESTAMP),
            "deleted": F.lit(False),
        }
        Lake.create(
            with_partition_date(sales_df.withColumns(adjustment_defaults)),
            self._table.path,
        )

    def merge(self, adjustments_df: DataFrame) -> None:
        """Apply late inserts, corrections and cancellations, keeping only the latest adjustment per sale."""
        is_deleted = (F.col("operacao") == DELETE).alias("deleted")
        changes_df = with_partition_date(
            adjustments_df.select(*SALE_COLUMNS, *_ADJUSTMENT_ORDER, is_deleted)
        )
        upsert(
            self._table, changes_df, ["evento_id"], _ADJUSTMENT_ORDER, keys_move=True
        )

    def read(self) -> DataFrame:
        """Return the non-cancelled sales, each with the `ajuste_id` applied to it, if any."""
        return (
            self._table.read().filter("NOT deleted").select(*SALE_COLUMNS, "ajuste_id")
        )
