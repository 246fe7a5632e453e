"""Hadoop FileSystem utilities for local, HDFS and object store paths."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    jpath = _hadoop_path(spark, path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jpath = _get_fs_and_path(spark, path)
    return fs.exists(jpath)


def filter_existing_paths(spark: SparkSession, *paths: str) -> list[str]:
    """Return the paths that exist. A reader with an explicit schema treats an empty list as an empty table."""
    return [path for path in paths if exists(spark, path)]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, jpath = _get_fs_and_path(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, jpath = _get_fs_and_path(spark, path)
    fs.mkdirs(jpath)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, jpath = _get_fs_and_path(spark, path)
    return fs.makeQualified(jpath).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, jpath = _get_fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(jpath))
    # Format as "{path,path}" in the JVM so that a long listing takes one Py4J call instead of several per entry.
    listing = apache.commons.lang3.ArrayUtils.toString(paths)
    names = (entry[:-1] for entry in listing.split(f"{fs.makeQualified(jpath)}/")[1:])
    return sorted(name for name in names if not name.startswith("."))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, jpath = _get_fs_and_path(spark, path)
    return fs.getContentSummary(jpath).getLength()


def count_files(spark: SparkSession, folder: str) -> int:
    """Return the number of files under a directory, as reported by the file system."""
    fs, jpath = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(jpath).getFileCount()


def write_marker(
    spark: SparkSession, path: str, text: str = "", replace: bool = False
) -> None:
    """Atomically create a small marker file containing ``text``.

    With ``replace``, the file is overwritten in place instead, so an interrupted write may leave it truncated.
    """
    fs, jpath = _get_fs_and_path(spark, path)
    write_path = (
        jpath
        if replace
        else _hadoop_path(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    )
    stream = fs.create(write_path, replace)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not replace:
        _commit_by_rename(fs, write_path, jpath)


def _commit_by_rename(
    fs: JavaObject, temp_path: JavaObject, target_path: JavaObject
) -> None:
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{target_path.toString()} was written by another job")


def read_marker(spark: SparkSession, path: str) -> str:
    """Read the contents of a file created by :func:`write_marker`."""
    fs, jpath = _get_fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A new temporary directory under ``parent``. Only this directory is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/quayside-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def keep_as(self, path: str) -> None:
        """Rename the directory to ``path``, which must not exist, and cancel its deletion on exit."""
        _commit_by_rename(self._system, self._location, _hadoop_path(self._spark, path))
        self._system.cancelDeleteOnExit(self._location)

    def move_data_files(self, subdir: str, target: str) -> None:
        """Move Spark data files from ``subdir`` to ``target``, where they persist after the application exits."""
        for name in list_names(self._spark, f"{self.path}/{subdir}"):
            if not name.startswith("_"):
                temp_path = _hadoop_path(self._spark, f"{self.path}/{subdir}/{name}")
                _commit_by_rename(
                    self._system,
                    temp_path,
                    _hadoop_path(self._spark, f"{target}/{name}"),
                )
