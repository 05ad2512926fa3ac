"""Read and write small control files on any file system that Spark can write to."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from stocktide.errors import ConcurrentRunError, MissingOutputError


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(path)
        self._fs = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

    def paths(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths of entries matching the glob ``pattern``."""
        return [
            f"{self.path}/{entry.getPath().getName()}"
            for entry in self._fs.globStatus(self._child(pattern)) or []
        ]

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches the glob ``pattern``. A literal name needs no directory listing."""
        return bool(self._fs.globStatus(self._child(pattern)))

    def require_data(self) -> None:
        """Raise ``MissingOutputError`` unless the directory has an entry that Spark does not treat as hidden."""
        if not self.has("[^_.]*"):
            raise MissingOutputError(
                f"{self.path} holds no data file; run the step that writes it first"
            )

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Return False and change nothing if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        return False

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._child(f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return self._fs.makeQualified(temp_dir).toString()

    @contextmanager
    def child_for_block(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        temp_dir = self._child(f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)


class Journal:
    """An append-only log of numbered, write-once JSON records in a directory. The latest is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> tuple[int, dict]:
        """Return the latest ``(number, record)``, or ``(0, {})`` if the journal is empty.

        Record numbers are contiguous, so an exponential search finds the latest without listing the directory.
        """
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=self._lacks)
            - 1
        )
        return number, self.read(number)

    def read(self, number: int) -> dict:
        """Return record ``number``, or an empty dict if it does not exist."""
        return (
            {}
            if self._lacks(number)
            else json.loads(self._folder.read_text(_format_record_filename(number)))
        )

    def write(self, number: int, record: dict) -> None:
        """Write record ``number``, or raise ``ConcurrentRunError`` if another writer already did."""
        if not self._folder.publish(
            _format_record_filename(number), json.dumps(record)
        ):
            raise ConcurrentRunError(
                f"another run wrote record {number} of {self._folder.path} first"
            )

    def _lacks(self, number: int) -> bool:
        return not self._folder.has(_format_record_filename(number))


def _format_record_filename(number: int) -> str:
    return f"{number:012d}.json"
