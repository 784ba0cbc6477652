"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, which other tools can resolve without Spark's default file system."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith("."))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not already exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def delete(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this application."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.delete(hadoop_path, True)


def delete_at_exit(spark: SparkSession, folder: str) -> None:
    """Register a folder that this application has just created for deletion on exit."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within the same file system."""
    file_system, source_path = _get_filesystem_and_path(spark, source)
    if not file_system.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")
