"""Helpers for directory listings and small metadata files on any Hadoop-compatible file system."""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

MEBIBYTE = 1024 * 1024

# Marks a location as the name of a catalog table rather than a path.
CATALOG_PREFIX = "table:"

# By default, a file stream silently skips files more than a week older than the newest one it has seen.
ANY_FILE_AGE = "36500d"

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def join_path(folder: str, *names: str) -> str:
    """Join path components onto a directory."""
    return "/".join((folder.rstrip("/"), *names))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def has_content(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory exists and is non-empty. Unlike ``list_names``, this is cheap for a large one."""
    fs, hadoop_path = get_file_system(spark, folder)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder; none if it does not exist."""
    fs, hadoop_path = get_file_system(spark, folder)
    paths = (
        _sorted_paths(spark, fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )
    return [path.rpartition("/")[2] for path in paths]


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def parse_size(text: str) -> int:
    """Parse a Spark size string such as ``-1``, ``10485760b`` or ``64m`` into a byte count."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", text.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def file_sizes(spark: SparkSession, pattern: str) -> Iterator[int]:
    """Lazily yield the size of each file under a path or glob pattern.

    Metadata files in underscore-prefixed directories, which Spark's readers skip, are excluded.
    """
    fs, hadoop_path = get_file_system(spark, pattern)
    for match in fs.globStatus(hadoop_path) or ():
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            file_status = files.next()
            if not file_status.getPath().getParent().getName().startswith("_"):
                yield file_status.getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def from_uri(uri: str) -> str:
    """Decode a percent-encoded URI reported by Spark into a path."""
    return unquote(uri)


def base_folder(spark: SparkSession, pattern: str) -> str:
    """Return the deepest directory containing everything matched by a file path, directory path or glob pattern."""
    path = qualify_path(spark, pattern)
    wildcard = _GLOB_CHARACTER.search(path)
    if wildcard:
        return path[: wildcard.start()].rpartition("/")[0]
    return path if is_folder(spark, path) else path.rpartition("/")[0]


def to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Build a glob pattern that matches only ``path``. File streams accept a single file only in this form."""
    folder, _, name = qualify_path(spark, path).rpartition("/")
    escape = r"\\\g<0>"
    return join_path(
        _GLOB_CHARACTER.sub(escape, folder), "{" + re.sub(r"\W", escape, name) + "}"
    )


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if the output path equals, is inside or contains the input path."""
    if source.startswith(CATALOG_PREFIX) or target.startswith(CATALOG_PREFIX):
        return
    source_prefix, target_prefix = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"The output {target} overlaps the input {source}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_file_system(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Fails if the file already exists."""
    folder = path.rpartition("/")[0]
    temp_path = join_path(folder, f".draft-{uuid4().hex}")
    with new_file(spark, temp_path) as write:
        write(text.encode())
    fs, source = get_file_system(spark, temp_path)
    target = get_file_system(spark, path)[1]
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"Cannot create {path}; is another job writing there?")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def get_or_create_json(
    spark: SparkSession, path: str, decide: Callable[[], Any]
) -> Any:
    """Read a JSON file, creating it from ``decide()`` if it is missing, so that reruns reuse the same value."""
    if not exists(spark, path):
        create_text(spark, path, json.dumps(decide()))
    return read_json(spark, path)


class Journal:
    """An append-only log of small files numbered consecutively from 1.

    The latest entry holds the current state and is found without listing the directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._seen = (0, "")

    def latest(self) -> tuple[int, str]:
        """Return the number and text of the latest entry, or ``(0, "")`` if the journal is empty."""
        lower_bound, step = self._seen[0], 1
        while not self._lacks(lower_bound + step):
            lower_bound, step = lower_bound + step, 2 * step
        entry_no = lower_bound + bisect_left(
            range(lower_bound + 1, lower_bound + step), True, key=self._lacks
        )
        if entry_no != self._seen[0]:
            self._seen = entry_no, read_text(self._spark, self._path(entry_no))
        return self._seen

    def add(self, entry_no: int, text: str) -> None:
        """Write the next entry. Fails if a concurrent job has already written it."""
        create_text(self._spark, self._path(entry_no), text)

    def _lacks(self, entry_no: int) -> bool:
        return not exists(self._spark, self._path(entry_no))

    def _path(self, entry_no: int) -> str:
        return join_path(self._folder, f"{entry_no:010d}.json")


@contextmanager
def new_file(spark: SparkSession, path: str) -> Iterator[Callable[[bytes], None]]:
    """Create a file and yield a function that writes bytes to it. Fails if the file already exists."""
    fs, hadoop_path = get_file_system(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        yield stream.write
    finally:
        stream.close()


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    if path.startswith(CATALOG_PREFIX):
        raise ValueError(
            f"A folder or file is needed here, not the catalog table {path}"
        )
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _sorted_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Return sorted paths, fetched as one string because per-entry Py4J calls would take minutes on a large table."""
    if not statuses:
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = _java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return sorted(path_seq.mkString("\0").split("\0"))


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
