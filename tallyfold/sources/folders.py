"""File operations for stored tables on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tallyfold.sources.scratch import hadoop_path


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._file_system, self._root = hadoop_path(spark, location)

    def address(self) -> str:
        """Return the folder's fully qualified path, independent of the working directory."""
        return self._file_system.makeQualified(self._root).toString()

    def has(self, path: str = "") -> bool:
        """Return whether ``path`` exists. By default, check the folder itself."""
        return self._file_system.exists(self._path(path))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in ``subfolder``, or an empty list if it does not exist."""
        statuses = (
            self._file_system.listStatus(self._path(subfolder))
            if self.has(subfolder)
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def move(self, source: str, destination: str) -> None:
        """Move a file or folder to ``destination``, which must not already exist."""
        target_path = self._path(destination)
        if not self._file_system.exists(target_path.getParent()):
            self._file_system.mkdirs(target_path.getParent())
        if not self._file_system.rename(self._path(source), target_path):
            raise OSError(f"{self._path(source)} could not be moved to {target_path}")

    def remove(self, path: str) -> None:
        """Recursively delete ``path``. Use only on paths that the caller created."""
        self._file_system.delete(self._path(path), True)

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        with closing(self._file_system.open(self._path(path))) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, path: str, value: Any) -> None:
        """Write a small JSON file to a temporary path, then rename it once complete."""
        temp_path = f"{path}.{uuid.uuid4().hex}.part"
        with closing(self._file_system.create(self._path(temp_path), False)) as stream:
            stream.write(json.dumps(value).encode())
        self.move(temp_path, path)

    def _path(self, path: str) -> JavaObject:
        return self._root.suffix(f"/{path}")
