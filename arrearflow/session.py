"""Shared storage, checkpointing and configuration helpers for the caller's SparkSession."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Optional settings recommended for these jobs. They can only be set before the session starts.
STARTUP_SETTINGS = {
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a table's monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A load runs many small jobs, which would overflow the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the URI of this application's directory under `spark.checkpoint.dir`.

    Only a local session may omit the setting, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or f"{urlsplit(configured_dir).path.rstrip('/')}/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="arrearflow-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def new_folder_uri(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory URI in shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
