"""File utilities built on the Hadoop FileSystem API, so paths resolve as in `spark.read`."""

import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Used as `maxFileAge` so that streams do not skip files with old modification times.
MAX_FILE_AGE = "36500d"
_MAX_CONCURRENT_REQUESTS = 8


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def iter_names(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Lazily yield the names in a folder that match a glob pattern, in descending order."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    for status in reversed(fs.globStatus(glob_path) or []):
        yield status.getPath().getName()


def is_small(spark: SparkSession, path: str, n_bytes: int, n_files: int) -> bool:
    """Return whether a path is under both the byte and file limits. Listing stops at either limit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    file_statuses = fs.listFiles(hadoop_path, True)
    while n_bytes > 0 and n_files > 0 and file_statuses.hasNext():
        n_bytes = n_bytes - file_statuses.next().getLen()
        n_files = n_files - 1
    return n_bytes > 0 and n_files > 0


def sizes(spark: SparkSession, folder: str, names: list[str]) -> dict[str, int | None]:
    """Return the total size in bytes of each path relative to `folder`, or None if it is missing."""
    fs, parent = _resolve_hadoop_path(spark, folder)

    def get_size(name: str) -> int | None:
        child = parent.suffix(f"/{name}")
        return fs.getContentSummary(child).getLength() if fs.exists(child) else None

    if len(names) < _MAX_CONCURRENT_REQUESTS:
        return {name: get_size(name) for name in names}
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return dict(zip(names, pool.map(get_size, names)))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise FileExistsError if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{path} was written by someone else in the meantime")


def remove_own(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder named and created by this run. Never pass a user-supplied path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
