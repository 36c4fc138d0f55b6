"""File system helpers for output folders that are committed with a completion marker.

Each attempt writes to a unique folder and creates the marker last. Interrupted attempts are ignored rather than
cleaned up, so nothing relies on renames or deletes, which are not atomic on object stores.
"""

import re
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_COMPLETE"


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority Spark would use."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a manifest, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file without starting a Spark job."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``parent`` that match a glob pattern, on any file system Spark can access."""
    fs, hadoop_path = locate(spark, f"{escape_glob(parent)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the completed folders directly under ``parent``, sorted by name."""
    return [
        path.removesuffix(f"/{COMPLETION_MARKER}")
        for path in glob_paths(spark, parent, f"*/{COMPLETION_MARKER}")
    ]


def write_folder(
    spark: SparkSession, parent: str, prefix: str, write_fn: Callable[[str], object]
) -> str:
    """Call ``write_fn`` on a new folder whose name starts with ``prefix``, mark it complete and return its path."""
    folder = f"{parent}/{prefix}.{uuid.uuid4().hex}"
    write_fn(folder)
    write_text(spark, f"{folder}/{COMPLETION_MARKER}", "")
    return folder


def run_once(
    spark: SparkSession, parent: str, write_fn: Callable[[str], object]
) -> str:
    """Return the completed folder under ``parent``, writing it first if no earlier attempt completed."""
    completed_folders = list_completed_folders(spark, parent)
    return (
        completed_folders[0]
        if completed_folders
        else write_folder(spark, parent, "attempt", write_fn)
    )
