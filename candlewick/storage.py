"""Helpers for Spark's configured Hadoop file system and for shared scratch space."""

import tempfile
import uuid
from collections.abc import Mapping
from contextlib import closing
from functools import cache

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URI."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems, failing if the target already exists."""
    path_args = (*_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target))
    delete_source = overwrite = False
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(*path_args, delete_source, overwrite, spark._jsc.hadoopConfiguration())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if the target already exists."""
    file_system, src_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        src_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")


class OwnFolder:
    """A new, uniquely named folder. It is the only kind of path this library ever deletes.

    When used as a context manager, the folder is deleted if the block raises an exception.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:16]}"
        self._file_system, self._located = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._located)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is not None:
            self.remove()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._located, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._located)


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return a local scratch directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="candlewick-", ignore_cleanup_errors=True)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_local_root().name}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    folder = OwnFolder(spark, _shared_root(spark), prefix)
    folder.remove_at_exit()
    return folder.path


def materialize(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, to avoid recomputing it.

    Unlike a cache, the table survives executor loss, and each scan reads only the columns it needs.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, prefix)}/rows"
    df.write.options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
