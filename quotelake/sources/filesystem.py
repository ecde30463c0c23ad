"""Directory and marker file helpers built on the session's Hadoop file systems."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, matching how Spark reports file paths."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted URIs matching a glob pattern. Intended for run directories and markers, not data files."""
    filesystem, path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def make_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = _resolve(spark, location)
    filesystem.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file. This is atomic even on object stores, which makes it a safe marker."""
    filesystem, path = _resolve(spark, location)
    filesystem.createNewFile(path)


def set_flag(spark: SparkSession, location: str, value: bool) -> None:
    """Persist a boolean as a file: one byte for true, empty for false. An interrupted write reads as false."""
    filesystem, path = _resolve(spark, location)
    with closing(filesystem.create(path, True)) as stream:
        if value:
            stream.write(1)


def is_flag_set(spark: SparkSession, location: str) -> bool:
    """Return the value last written by :func:`set_flag`, or false if the flag was never written."""
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).getLen() > 0
