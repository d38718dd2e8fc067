"""Versioned table snapshots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from remanso.sources.files import FileStore

_VERSION_PREFIX = "version="
_COMPLETION_MARKER = "_complete.json"


@dataclass(frozen=True)
class SnapshotStore:
    """Full snapshots of a table, stored under `version=1/`, `version=2/` and so on.

    A snapshot is visible only once it is complete. Version numbers of interrupted writes are not reused.
    """

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        fs = FileStore(self.spark, self.path)
        return [
            version
            for version in self._begun()
            if fs.exists(f"{self._folder(version)}/{_COMPLETION_MARKER}")
        ]

    def add(self, df: DataFrame) -> int:
        """Write a new snapshot and return its version number. Earlier versions are unchanged."""
        version = max(self._begun(), default=0) + 1
        df.write.parquet(self._folder(version))
        FileStore(self.spark, self.path).write_json(
            f"{self._folder(version)}/{_COMPLETION_MARKER}", {}
        )
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot, defaulting to the latest version."""
        versions = self.versions()
        version = max(versions, default=1) if version is None else version
        if version not in versions:
            raise LookupError(f"{self.path} has no version {version}")
        return self.spark.read.parquet(self._folder(version))

    def _begun(self) -> list[int]:
        names = FileStore(self.spark, self.path).names(self.path)
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version}"
