"""Manage small control files and work folders on the session's configured file system."""

import re
import tempfile
from collections.abc import Iterable
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. The folder need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def create(self) -> Self:
        self._fs.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries."""
        if not self._fs.exists(self._location):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._location, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f".{name}.{uuid4().hex}"
        stream = self._fs.create(self._new_path(self._location, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a completed file or folder to its final name, failing if that already exists."""
        src, dst = (
            self._new_path(self._location, entry) for entry in (temp_name, name)
        )
        if self.holds(name) or not self._fs.rename(src, dst):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape characters that Spark's readers would interpret as glob patterns."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. On a cluster that would lose
    data with every executor, so there the setting is required.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/martwright/{purpose}-{uuid4().hex}"
