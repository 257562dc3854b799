"""File operations that PySpark has no API for, using Hadoop on the driver and Arrow in tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession

from arrearflow.session import new_folder_uri

FILES_PER_PAGE = 100_000


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder in shared storage and delete it on exit."""
    folder = new_folder_uri(spark, purpose)
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists at `location`."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def list_entry_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield a folder's entry names, including hidden ones, or nothing if it is missing."""
    file_system, path = _resolve(spark, folder)
    if file_system.exists(path):
        entries = file_system.listStatusIterator(path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def list_file_pages(spark: SparkSession, folder: str) -> Iterator[pa.Table]:
    """List a folder's files, including hidden and empty ones, in one or more pages of bounded size.

    Each row has `stored_name` (URI-encoded), `length` and `written_at` (modification time).
    """
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        raise FileNotFoundError(folder)
    commons = spark._jvm.org.apache.commons.collections4
    statuses = commons.IteratorUtils.getIterator(file_system.listStatus(path))
    entries = commons.IteratorUtils.toList(statuses)

    def fetch_column(page, *getters: str) -> pa.Array:
        """Fetch one property for a whole page, avoiding a JVM round trip per file."""
        for getter in getters:
            transformer = commons.TransformerUtils.invokerTransformer(getter)
            page = commons.CollectionUtils.collect(page, transformer)
        joined = spark._jvm.org.apache.hadoop.util.StringUtils.join(" ", page)
        return pc.split_pattern(
            pa.array([joined] if joined else [], pa.string()), " "
        ).flatten()

    for start in range(0, max(entries.size(), 1), FILES_PER_PAGE):
        page = entries.subList(start, min(start + FILES_PER_PAGE, entries.size()))
        modified_at_ms = fetch_column(page, "getModificationTime").cast(pa.int64())
        columns = {
            "stored_name": pc.replace_substring_regex(
                fetch_column(page, "getPath", "toUri"), ".*/", ""
            ),
            "length": fetch_column(page, "getLen").cast(pa.int64()),
            "written_at": modified_at_ms.cast(pa.timestamp("ms", "UTC")),
        }
        yield pa.table(columns).filter(fetch_column(page, "isFile").cast(pa.bool_()))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves identically on executors."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style location to an Arrow file system and path."""
    scheme = urlsplit(location).scheme
    if scheme in ("", "file"):
        path = "/" + location.removeprefix("file:").lstrip("/") if scheme else location
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, path = _resolve(spark, location)
    file_system.createNewFile(path)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def _resolve(spark: SparkSession, location: str):
    """Resolve a location to a Hadoop file system and path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
