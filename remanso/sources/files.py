"""Directory listings and small JSON metadata files on any file system Spark can access."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

_CONCURRENT_MOVES = 16


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def case_insensitive_glob(*extensions: str) -> str:
    """Build a case-insensitive glob pattern that matches any of the given file extensions."""
    patterns = (
        re.sub("[a-z]", lambda match: f"[{match[0]}{match[0].upper()}]", ext)
        for ext in extensions
    )
    return "*.{" + ",".join(patterns) + "}"


def arrow_uri(qualified_path: str) -> str:
    """Convert a fully qualified Hadoop path to an Arrow file system URI."""
    return quote(re.sub(r"\As3a:", "s3:", qualified_path), safe=":/@")


class FileStore:
    """Wrapper around the Hadoop FileSystem for a location."""

    def __init__(self, spark: SparkSession, location: str):
        self.to_path = spark._jvm.org.apache.hadoop.fs.Path
        self.system = self.to_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the absolute, normalised path, including its scheme."""
        return self.system.makeQualified(self.to_path(path)).toString()

    def exists(self, path: str) -> bool:
        return self.system.exists(self.to_path(path))

    def is_file(self, path: str) -> bool:
        return self.system.isFile(self.to_path(path))

    def holds_data(self, path: str) -> bool:
        """Return whether the path is a file or contains one at any depth, ignoring hidden entries."""
        if self.is_file(path):
            return True
        return any(self.holds_data(f"{path}/{name}") for name in self.data_files(path))

    def make_folder(self, path: str) -> None:
        if not self.system.mkdirs(self.to_path(path)):
            raise OSError(f"cannot create {path}")

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self.system.listStatus(self.to_path(directory))
        )

    def data_files(self, directory: str) -> list[str]:
        """Return the entry names in a directory, excluding the hidden ones that readers skip."""
        return [
            name for name in self.names(directory) if not name.startswith(("_", "."))
        ]

    def files_below(self, directory: str) -> Iterator[str]:
        """Recursively yield the path of every file in a directory, including hidden files."""
        for name in self.names(directory):
            path = f"{directory}/{name}"
            yield from [path] if self.is_file(path) else self.files_below(path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self.system.rename(self.to_path(source), self.to_path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Run the moves concurrently, skipping those whose target already exists."""
        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            for future in [
                pool.submit(self.move, src, dst)
                for src, dst in moves
                if not self.exists(dst)
            ]:
                future.result()

    def read_json(self, path: str) -> Any:
        stream = self.system.open(self.to_path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Atomically write a new JSON file."""
        self.write_bytes(path, json.dumps(value).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically write a small new file."""
        directory, name = path.rsplit("/", 1)
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
        stream = self.system.create(self.to_path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)
