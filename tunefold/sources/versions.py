"""States of stored tables, published one after the other.

A state is a small file that names the folders that belong together. It appears
under its final name in one step, when all of them have been written, so a
reader always finds a complete state, and a job that fails leaves the last one
in force. Nothing is overwritten: folders of earlier states stay for those who
still read them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Conflict(RuntimeError):
    """Another job published a state since this one was read."""


class Versions:
    """The states below one folder of a file system or object store."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def number(self) -> int:
        """Number of the state in force, 0 if there is none yet."""
        states = self._path(f"{self.folder}/states")
        if not self._fs.exists(states):
            return 0
        names = [status.getPath().getName() for status in self._fs.listStatus(states)]
        return max((int(name.removesuffix(".json")) for name in names if name.endswith(".json") and not name.startswith((".", "_"))), default=0)

    def read(self, number: int | None = None) -> dict:
        """A state, by default the one in force; empty if there is none."""
        number = self.number() if number is None else number
        if not number:
            return {}
        stream = self._fs.open(self._path(f"{self.folder}/states/{number:09d}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def new_folder(self, name: str) -> str:
        """An unused folder for data of the next state."""
        return f"{self.folder}/data/{name}-{uuid.uuid4().hex[:12]}"

    def publish(self, state: dict, after: int | None = None) -> int:
        """Put ``state`` in force in place of state ``after`` (by default the one in force); return its number."""
        number = (self.number() if after is None else after) + 1
        final, draft = self._path(f"{self.folder}/states/{number:09d}.json"), self._path(f"{self.folder}/drafts/{uuid.uuid4().hex}")
        self._fs.mkdirs(final.getParent())
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(state, sort_keys=True).encode()))
        finally:
            stream.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise Conflict(f"state {number} of {self.folder} was published by another job")
        return number
