"""Directory operations on any file system Spark supports, using the Hadoop FileSystem API."""

import re
from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A Hadoop path wrapper with metadata operations that Spark readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, matching how Spark reports input files."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of directory entries that start with ``prefix``."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def move_to(self, destination: "Folder") -> None:
        """Rename the directory, raising ``FileExistsError`` if the destination exists."""
        if destination.exists():
            raise FileExistsError(destination.path)
        self._files.mkdirs(destination._path.getParent())
        if not self._files.rename(self._path, destination._path):
            raise OSError(f"could not rename {self.path} to {destination.path}")


class TextHeadReader:
    """Reader for just the start of plain or compressed text files, where a scan cannot stop."""

    def __init__(self, spark: SparkSession):
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._decoder = getattr(spark._jvm, "java.io.InputStreamReader")
        self._lines = getattr(spark._jvm, "java.io.BufferedReader")
        factory_cls = getattr(
            spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        self._codecs = factory_cls(self._settings)

    def read(self, path: str) -> tuple[str, str]:
        """Return a size and mtime fingerprint, and the first non-blank line (``''`` if none)."""
        file_path = self._path(path)
        fs = file_path.getFileSystem(self._settings)
        codec = self._codecs.getCodec(file_path)
        status = fs.getFileStatus(file_path)
        fingerprint = f"{status.getLen()} bytes at {status.getModificationTime()}"
        with closing(fs.open(file_path)) as raw_stream:
            stream = (
                raw_stream if codec is None else codec.createInputStream(raw_stream)
            )
            with closing(self._lines(self._decoder(stream, "UTF-8"))) as reader:
                lines = (
                    line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
                )
                return fingerprint, next(
                    (line for line in lines if max(line, default="") > " "), ""
                )
