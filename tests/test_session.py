"""Tests for shared storage and temporary Spark configuration overrides."""

import sys
import zipfile
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest

from arrearflow.file_system import scratch_folder
from arrearflow.session import CHECKPOINT_SETTING, settings, get_shared_folder
from arrearflow.tasks import map_batches


def make_session_stub(master, conf, checkpoint_dir=None):
    """Return a mock session whose SparkContext reports `checkpoint_dir` as its checkpoint directory."""
    context = Mock(master=master, **{"getCheckpointDir.return_value": checkpoint_dir})
    return Mock(sparkContext=context, conf=conf)


@pytest.mark.parametrize("current", [None, "file:/elsewhere/1"])
def test_cluster_uses_configured_checkpoint_dir(current):
    spark = make_session_stub("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}, current)
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_shared_folder_is_reused_across_sessions(spark):
    assert get_shared_folder(spark) == get_shared_folder(spark.newSession())


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_session_stub("yarn", {}))


def test_scratch_folder_uses_shared_storage_and_is_removed_on_exit(spark):
    with scratch_folder(spark, "test") as folder:
        path = Path(folder.removeprefix("file:"))
        assert folder.startswith(get_shared_folder(spark)) and path.is_dir()
    assert not path.exists() and path.parent.exists()


def test_settings_are_restored_after_a_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(KeyError), settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf


def test_package_is_shipped_to_executors(spark):
    def list_archive_files(batches):
        paths = [path for path in sys.path if path.endswith("arrearflow.zip")]
        yield pa.record_batch({"name": zipfile.ZipFile(paths[0]).namelist()})

    for _ in range(2):
        shipped_files = map_batches(
            spark.range(1, numPartitions=1), list_archive_files, "name string"
        )
        assert shipped_files.where("name = 'arrearflow/tasks.py'").count() == 1
