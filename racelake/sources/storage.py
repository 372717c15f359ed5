"""Utilities for Hadoop-compatible file systems and the work directory shared by all executors."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="racelake-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named shared directory that persists after the application exits."""
    folder = f"{shared_root(spark)}/racelake/{label}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder


def create_session_folder(spark: SparkSession, label: str) -> str:
    """Create a shared directory that is deleted when the application exits."""
    folder = create_work_folder(spark, label)
    fs, path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary shared directory that is deleted when the context exits."""
    folder = create_work_folder(spark, label)
    try:
        yield folder
    finally:
        delete_folder(spark, folder)


def delete_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Use only on directories created by the current run."""
    fs, path = _get_fs_and_path(spark, own_folder)
    fs.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, as required by non-JVM libraries."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def is_local_path(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is on a local or mounted disk rather than in HDFS or an object store."""
    fs, _ = _get_fs_and_path(spark, location)
    return fs.getUri().getScheme() == "file"


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(path):
        raise OSError(f"Cannot make the folder {folder}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark hides, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_partition_values(spark: SparkSession, table: str) -> list[int]:
    """Return the sorted partition values of a table partitioned by a single integer column."""
    return sorted(int(name.partition("=")[2]) for name in list_names(spark, table))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def set_modification_time(
    spark: SparkSession, location: str, epoch_millis: int
) -> None:
    """Set a file's modification time."""
    fs, path = _get_fs_and_path(spark, location)
    fs.setTimes(path, epoch_millis, -1)


def write_json(spark: SparkSession, location: str, value: object) -> None:
    """Write a small JSON metadata file from the driver, avoiding the overhead of a Spark job."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(json.dumps(value).encode())


def read_json(spark: SparkSession, location: str) -> object:
    """Read a JSON file written by ``write_json``."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location. PySpark has no file system API of its own."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
