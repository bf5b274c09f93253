"""Filesystem operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any storage that the session can access.
"""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.exists(path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    filesystem, path = _get_fs_and_path(spark, pattern)
    return bool(filesystem.globStatus(path))


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it doesn't exist."""
    filesystem, path = _get_fs_and_path(spark, folder)
    entries = filesystem.listStatus(path) if filesystem.exists(path) else []
    return [entry.getPath().getName() for entry in entries]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme, so that equivalent paths compare equal."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toString().rstrip("/")


def is_inside(spark: SparkSession, location: str, folder: str) -> bool:
    """Return whether ``location`` is a descendant of ``folder``."""
    return qualify_path(spark, location).startswith(f"{qualify_path(spark, folder)}/")


def read_state_file(spark: SparkSession, location: str) -> str:
    """Read a small state file as text, or return an empty string if it doesn't exist."""
    filesystem, path = _get_fs_and_path(spark, location)
    if not filesystem.exists(path):
        return ""
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small state file with ``text``."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create or overwrite a small file with ``content``."""
    filesystem, path = _get_fs_and_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same filesystem. Fails if the target exists."""
    (filesystem, src), (_, dst) = _get_fs_and_path(spark, source), _get_fs_and_path(
        spark, target
    )
    filesystem.mkdirs(dst.getParent())
    if filesystem.exists(dst) or not filesystem.rename(src, dst):
        raise OSError(f"Can't move {source} to {target}")


def create_temp_folder(spark: SparkSession, location: str) -> None:
    """Create a directory that is deleted on application exit. Fails if it already exists."""
    filesystem, path = _get_fs_and_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
