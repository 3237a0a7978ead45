"""Lightweight file operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import lru_cache
from itertools import count

from pyspark import SparkContext
from pyspark.sql import SparkSession

_GLOB_ESCAPES = str.maketrans({character: "\\" + character for character in "\\*?[]{}"})


class Location:
    """A file or directory path, used for markers, listings and reports. Bulk data I/O goes through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    @property
    def pattern(self) -> str:
        """This path with glob characters escaped, so that Spark readers match it literally."""
        return self.path.translate(_GLOB_ESCAPES)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match ``pattern``."""
        statuses = self._file_system().globStatus(
            (Location(self.spark, self.pattern) / pattern)._hadoop_path()
        )
        if not statuses:
            return []
        # Fetch all paths from the JVM in a single Py4J call.
        paths = _jvm_class(
            self.spark.sparkContext, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(statuses)
        joined_paths = (
            _jvm_class(self.spark.sparkContext, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def walk(self) -> Iterator[str]:
        """Recursively yield the relative paths of all files and directories, including hidden ones."""
        for depth in count(1):
            if not (paths := self.glob("/".join("*" * depth))):
                return
            yield from paths

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._file_system().getContentSummary(self._hadoop_path()).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in any process."""
        return (
            self._file_system()
            .makeQualified(self._hadoop_path())
            .toUri()
            .toASCIIString()
        )

    def read_bytes(self) -> bytes:
        with closing(self._file_system().open(self._hadoop_path())) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, *parts: "str | Location") -> None:
        """Concatenate strings and the contents of other files into this file. Source files are streamed."""
        io_utils = _jvm_class(self.spark.sparkContext, "org.apache.hadoop.io.IOUtils")
        with closing(self._file_system().create(self._hadoop_path(), True)) as target:
            for part in parts:
                if isinstance(part, str):
                    target.write(part.encode())
                    continue
                with closing(part._file_system().open(part._hadoop_path())) as source:
                    io_utils.copyBytes(source, target, 1 << 16)

    @contextmanager
    def drafted(self) -> Iterator["Location"]:
        """Yield a hidden staging location, and rename it to this path only if the block succeeds."""
        parent, _, name = self.path.rpartition("/")
        staging = Location(self.spark, f"{parent}/.{name}.{uuid.uuid4().hex}")
        yield staging
        staging.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory; the target must not exist."""
        file_system = self._file_system()
        file_system.mkdirs(target._hadoop_path().getParent())
        if target.exists() or not file_system.rename(
            self._hadoop_path(), target._hadoop_path()
        ):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def new_folder(self) -> "OwnFolder":
        """Create this directory, which must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system().mkdirs(self._hadoop_path())
        return OwnFolder(self.spark, self.path)

    def _hadoop_path(self):
        return _jvm_class(self.spark.sparkContext, "org.apache.hadoop.fs.Path")(
            self.path
        )

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Location):
    """A directory created by this run with ``new_folder``. A run may only delete directories it created."""

    def discard(self) -> None:
        self._file_system().delete(self._hadoop_path(), True)

    def discard_on_exit(self) -> None:
        self._file_system().deleteOnExit(self._hadoop_path())


@lru_cache(maxsize=8)
def _jvm_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)
