"""File system operations missing from the DataFrame API. They work on any Hadoop URI."""

import re
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject, is_instance_of
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_URI = re.compile(r"([^:]+):(?://([^/]*))?(.*)", re.DOTALL)
_PYARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def join(folder: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (absolute, with a scheme), as the catalog requires."""
    system, hadoop_path = _resolve(spark, path)
    return system.makeQualified(hadoop_path).toString()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return join(qualify_path(spark, path), "").startswith(
        join(qualify_path(spark, folder), "")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    system, hadoop_path = _resolve(spark, path)
    return system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    system, hadoop_path = _resolve(spark, path)
    return system.getFileStatus(hadoop_path).isDirectory()


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` if the path is missing, using ``what`` in the error message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found at {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    system, hadoop_path = _resolve(spark, folder)
    if not system.exists(hadoop_path):
        return []
    # Fetch the listing as a single "{path,path}" string to avoid several Py4J calls per entry.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        system.listStatus(hadoop_path)
    )
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(
        entry[:-1] for entry in listing.split(join(qualify_path(spark, folder), ""))[1:]
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. The destination must not already exist."""
    system, hadoop_path = _resolve(spark, path)
    if not system.rename(hadoop_path, _resolve(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    require_exists(spark, path, "file")
    system, hadoop_path = _resolve(spark, path)
    with closing(_without_checksums(spark, system).open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    system, hadoop_path = _resolve(spark, path)
    with closing(_without_checksums(spark, system).create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def get_pyarrow_filesystem(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return a PyArrow file system and the path within it, for use in Python tasks."""
    scheme, authority, uri_path = _URI.fullmatch(qualify_path(spark, path)).groups("")
    system, root = FileSystem.from_uri(
        f"{_PYARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return system, root.rstrip("/") + uri_path


def create_transient_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a directory that is deleted on exit, and return a callback to delete it earlier.

    The path must not already exist, so cleanup can never delete pre-existing data.
    """
    system, hadoop_path = _resolve(spark, path)
    if system.exists(hadoop_path):
        raise FileExistsError(path)
    system.mkdirs(hadoop_path)
    system.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        system.delete(hadoop_path, True)
        system.cancelDeleteOnExit(hadoop_path)

    return cleanup


def _without_checksums(spark: SparkSession, system: JavaObject) -> JavaObject:
    """Bypass sidecar checksum files, which cannot be updated atomically with the data."""
    has_checksums = is_instance_of(
        spark._sc._gateway, system, "org.apache.hadoop.fs.ChecksumFileSystem"
    )
    return system.getRawFileSystem() if has_checksums else system


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
