"""Scratch directories on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from remanso.session import session_settings
from remanso.sources.files import FileStore

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session gets one made for it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_session(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="remanso-"))
    return sc.getCheckpointDir()


class Workspace:
    """A new scratch directory owned by the current run.

    This is the only code in the library that deletes by path, and it never deletes outside its own root.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent_dir: str | None = None):
        parent_dir = parent_dir or get_checkpoint_dir(spark)
        self._files = FileStore(spark, parent_dir)
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.root = self._files.qualified(f"{parent_dir}/{self.name}")
        self._files.make_folder(self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write a DataFrame to the workspace as Parquet and read it back."""
        return store(df, self.path(name))

    def remove(self, path: str) -> None:
        """Delete a file or directory inside the workspace."""
        target = self._files.qualified(path)
        if not f"{target}/".startswith(f"{self.root}/"):
            raise PermissionError(f"{path} was not made by this run")
        self._files.system.delete(self._files.to_path(target), True)

    def discard(self) -> None:
        self.remove(self.root)

    def discard_at_exit(self) -> None:
        self._files.system.deleteOnExit(self._files.to_path(self.root))


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_scoped_workspaces: ContextVar[list[Workspace] | None] = ContextVar(
    "scoped_workspaces", default=None
)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary table in the checkpoint directory.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics. The table is deleted when the enclosing `temporary_tables` block exits or, if
    there is none, when the application exits.
    """
    workspace = Workspace(df.sparkSession, "table")
    scope = _scoped_workspaces.get()
    if scope is None:
        workspace.discard_at_exit()
    else:
        scope.append(workspace)
    return workspace.store(df, "rows")


def materialize_in_buckets(df: DataFrame, join_key: str, num_buckets: int) -> DataFrame:
    """Like `materialize`, but bucket the table so that a join on `join_key` does not shuffle it.

    Each task writes one file per bucket it has rows for, so tasks should hold few keys. Spark reads bucketing
    metadata only from a catalog, so the table is registered in the default database until it is loaded.
    """
    spark = df.sparkSession
    workspace = Workspace(df.sparkSession, "table")
    workspace.discard_at_exit()
    if (scope := _scoped_workspaces.get()) is not None:
        scope.append(workspace)
    table_name = f"spark_catalog.default.{workspace.name.replace('-', '_')}"
    # Concurrent output writers let a task skip sorting its rows by bucket before writing.
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        df.write.bucketBy(num_buckets, join_key).saveAsTable(
            table_name, format="parquet", path=workspace.path("rows")
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that `materialize` created inside the block."""
    workspaces: list[Workspace] = []
    token = _scoped_workspaces.set(workspaces)
    try:
        yield
    finally:
        _scoped_workspaces.reset(token)
        for workspace in workspaces:
            workspace.discard()
