"""Directory operations through the Hadoop FileSystem API, which PySpark does not expose."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark supports. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own: set[str] = set()

    def names(self, pattern: re.Pattern) -> list[re.Match]:
        """Return all matches of ``pattern`` in the directory listing."""
        if not self._files.exists(self._path):
            return []
        # Fetch the listing as one string to avoid three JVM calls per entry.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        return list(
            pattern.finditer(self._apache.commons.lang3.ArrayUtils.toString(paths))
        )

    def holds(self, name: str) -> bool:
        """Check whether the relative path ``name`` exists."""
        return self._files.exists(self._path.suffix(f"/{name}"))

    def claim(self, name: str) -> None:
        """Record ownership of ``name``, a randomly named entry that the caller is about to create."""
        self._own.add(name)

    def discard(self, name: str) -> bool:
        """Delete the entry ``name`` if this instance claimed it, and return whether it was deleted."""
        return name in self._own and self._files.delete(
            self._path.suffix(f"/{name}"), True
        )
