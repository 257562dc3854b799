"""Run this library's Python code on executors that do not have it installed."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arrearflow.file_system import write_file
from arrearflow.session import new_folder_uri

_ARCHIVE_NAME = "arrearflow.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `function` with `mapInArrow`, making this library importable on the executors."""
    _distribute_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def _distribute_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to executors, once per application."""
    with _DISTRIBUTION_LOCK:
        if any(
            name.endswith(f"/{_ARCHIVE_NAME}") for name in spark.sparkContext.listFiles
        ):
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        archive_uri = f"{new_folder_uri(spark, 'library')}/{_ARCHIVE_NAME}"
        write_file(spark, archive_uri, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_uri)
