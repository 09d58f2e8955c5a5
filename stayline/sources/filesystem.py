"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they can access the same file systems as Spark.
"""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_input(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` unless `path` exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in `path`, counted from the file system root."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, with the scheme and authority that other libraries need."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, which supports `*` wildcards and `{a,b}` alternation."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM to fetch a long listing in a single Py4J call.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fails if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the suffix of a folder's files from `old` to `new`, since Spark's writers hard-code it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        path = statuses.next().getPath()
        if (path_str := path.toString()).endswith(old):
            if not fs.rename(
                path,
                _get_filesystem_and_path(spark, path_str.removesuffix(old) + new)[1],
            ):
                raise OSError(f"cannot rename {path_str}")


class TemporaryFolder:
    """A uniquely named temporary folder, deleted when Spark exits if not removed earlier.

    These folders are the only paths that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._spark = spark
        self._store, self._location = _get_filesystem_and_path(spark, self.path)
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._store.delete(self._location, True)
        self._store.cancelDeleteOnExit(self._location)

    def keep_as(self, path: str) -> None:
        """Make the folder permanent by renaming it to `path`, which must not exist."""
        _, target = _get_filesystem_and_path(self._spark, path)
        if self._store.exists(target) or not self._store.rename(self._location, target):
            raise OSError(f"cannot publish {self.path} as {path}")
        self._store.cancelDeleteOnExit(self._location)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
