"""File utilities for any Hadoop-compatible file system accessible to Spark."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    if not fs.isDirectory(hadoop_path):
        raise FileNotFoundError(f"No such folder: {path}")


def split_qualified_path(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Qualify ``path`` and return its URI scheme, authority and absolute path."""
    fs, hadoop_path = _resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, since a catalog resolves relative paths against its warehouse."""
    return "{}://{}{}".format(*split_qualified_path(spark, path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def entries(spark: SparkSession, path: str) -> Iterator[tuple[str, bool, int, int]]:
    """Yield ``(name, is_directory, size_bytes, modification_time_ms)`` for each entry in a folder, or for
    ``path`` itself if it is a file."""
    fs, hadoop_path = _resolve(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        yield status.getPath().getName(), status.isDirectory(), status.getLen(), status.getModificationTime()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    return (
        [child.getPath().getName() for child in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def has_subfolders(spark: SparkSession, folder: str) -> bool:
    fs, hadoop_path = _resolve(spark, folder)
    return fs.exists(hadoop_path) and any(
        child.isDirectory() for child in fs.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


class UniqueFolder:
    """A newly generated, unique folder path that its creator can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def publish(self, path: str, archive_folder: str) -> None:
        """Move this folder to ``path``, first moving any existing data to a new subfolder of ``archive_folder``."""
        if exists(self._spark, path):
            _move(
                self._spark,
                path,
                UniqueFolder(self._spark, archive_folder, path.rpartition("/")[2]).path,
            )
        _move(self._spark, self.path, path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")
