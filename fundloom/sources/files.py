"""Metadata file I/O on any Hadoop-compatible file system (HDFS, object storage, local disk)."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Deletes and overwrites are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(location).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths matching a glob pattern, in sorted order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def below(self, name: str, depth: int) -> list[str]:
        """Return the relative paths of the partition directories ``depth`` levels under ``name``."""
        paths = (
            status.getPath().toString()
            for status in self._matches(name + "/*=*" * depth)
        )
        return ["/".join(path.split("/")[-depth - 1 :]) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    @staticmethod
    def fresh_name() -> str:
        return uuid.uuid4().hex

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Write a JSON file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{self.fresh_name()}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []
