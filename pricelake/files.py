"""Directory listing and small metadata file I/O on any file system that Spark supports."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists at a location."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and directories that match a glob pattern."""
    file_system, path = resolve_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = resolve_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a new text file, creating parent directories. Fail if the file already exists."""
    file_system, path = resolve_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    file_system, path = resolve_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()
