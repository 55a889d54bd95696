"""Path utilities for the Hadoop file systems configured in Spark."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Location:
    """A file or folder, accessed with the session's Hadoop configuration and credentials.

    Used for paths, renames and small JSON metadata files. Rows are always read and written by tasks.
    """

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def __repr__(self) -> str:
        return self.uri

    def __truediv__(self, name: object) -> Location:
        return self._at(f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._at(self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def glob(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths that match, or an empty list if the folder is missing."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus((self / pattern)._path) or []
        paths = (status.getPath().toString() for status in statuses)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``. The target must not exist, but its parent folder must."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def write_json(self, value: dict) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f"_draft-{unique_name()}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> dict:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def new_folder(self) -> ManagedFolder:
        """Create a uniquely named subfolder owned by the current run."""
        return ManagedFolder(self)

    @cached_property
    def _path(self):
        return self._new_path(self.uri)

    def _at(self, uri: str) -> Location:
        location = Location.__new__(Location)
        location.spark, location._fs, location._new_path = (
            self.spark,
            self._fs,
            self._new_path,
        )
        location.uri = uri
        return location


class ManagedFolder(Location):
    """A folder created by the current run. The library never deletes any other kind of path."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, parent / unique_name())
        self.make_folder()

    def discard(self) -> None:
        self._fs.delete(self._path, True)
