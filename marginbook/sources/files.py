"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import json
import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. Names are relative to it, and existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` is a file rather than a directory."""
        return self._system.getFileStatus(self._at(name)).isFile()

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the base names of the paths matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._at(pattern)) or ()
        ]

    def make(self, name: str = "") -> None:
        """Create a subdirectory and any missing parents."""
        self._system.mkdirs(self._at(name))

    def move(self, name: str, target: str) -> None:
        """Rename a file or directory. The target must not exist, but its parent directory must."""
        if self.exists(target) or not self._system.rename(
            self._at(name), self._at(target)
        ):
            raise OSError(f"cannot move {name} to {target} in {self.path}")

    def remove(self, name: str) -> None:
        """Delete a subdirectory recursively."""
        self._system.delete(self._at(name), True)

    def write_json(self, name: str, value: dict) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_json(self, name: str) -> dict:
        """Read a JSON file written by :meth:`write_json`."""
        stream = self._system.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the URIs of the files Spark would read under a directory."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).inputFiles()


def path_of(uri: str) -> str:
    """Convert a file URI to a Spark reader path by decoding percent-encoding and escaping glob characters."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


def read_tail(spark: SparkSession, uri: str, length: int) -> bytes:
    """Read the last ``length`` bytes of a file, or the whole file if it is shorter."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    offset = max(fs.getFileStatus(path).getLen() - length, 0)
    stream = fs.open(path)
    try:
        stream.seek(offset)
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
