"""File and folder operations that the DataFrame API lacks, for any file system that Spark supports."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import lru_cache
from urllib.parse import quote

from py4j.java_gateway import JavaClass, JavaObject
from pyarrow import NativeFile, fs
from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI. A path with no scheme uses the default file system, not a task's local disk."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from `to_qualified_uri`."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="%/:@"))


@contextmanager
def open_atomic_writer(base_uri: str, path: str) -> Iterator[NativeFile]:
    """Open a file under `base_uri` (see `to_qualified_uri`) for writing from a Spark task.

    Data goes to a temporary file that is renamed on completion, so failed or duplicate tasks expose no partial file.
    """
    file_system, base_path = resolve_arrow_path(base_uri)
    folder, name = posixpath.split(posixpath.join(base_path, path))
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(temp_path, buffer_size=2**16) as file:
        yield file
    file_system.move(temp_path, f"{folder}/{name}")


def list_folders_containing(spark: SparkSession, parent: str, pattern: str) -> set[str]:
    """Return the names of the immediate subfolders of `parent` that contain a match for the glob `pattern`."""
    escaped_parent = re.sub(r"([*?\[\]{}\\])", r"\\\1", parent)
    file_system, glob = resolve_hadoop_path(spark, f"{escaped_parent}/*/{pattern}")
    depth = pattern.count("/") + 2
    return {
        path.split("/")[-depth]
        for path in _extract_paths(spark, file_system.globStatus(glob))
    }


def _extract_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Return the paths in a FileStatus array, fetched as one string since a JVM call costs more than listing a file."""
    if statuses is None:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    separator = "////"
    return list(
        filter(
            None,
            spark._jvm.scala.Predef.genericWrapArray(paths)
            .mkString(separator)
            .split(separator),
        )
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return sorted(
        map(
            posixpath.basename,
            _extract_paths(spark, file_system.listStatus(hadoop_path)),
        )
    )


def get_folder_stats(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's total size in bytes and its file count, including subfolders."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing to a temporary file and renaming it."""
    file_system, temp_path = resolve_hadoop_path(
        spark, f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.open"
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"{path} could not be written")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
