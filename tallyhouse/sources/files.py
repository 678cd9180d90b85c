"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file; fail if the file already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a folder that match a glob, or ``[]`` if the folder is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    entries = file_system.listStatus(
        hadoop_path, _hadoop_class(spark._jvm, "GlobFilter")(pattern)
    )
    return sorted(entry.getPath().getName() for entry in entries)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, own_folder: str) -> None:
    """Delete a folder recursively. Use only on folders created by this process."""
    file_system, hadoop_path = resolve_hadoop_path(spark, own_folder)
    file_system.delete(hadoop_path, True)


def same_location(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    return resolve_hadoop_path(spark, first)[1].equals(
        resolve_hadoop_path(spark, second)[1]
    )


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = _hadoop_class(spark._jvm, "Path")(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


@cache
def _hadoop_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, f"org.apache.hadoop.fs.{name}")
