"""A folder of many small files needs few Spark tasks and Py4J calls. All files are synthetic."""

from py4j.java_gateway import GatewayClient

from arrearflow.functions.file_names import ANY_FILE_PATTERN
from arrearflow.loads.records import load_record_files
from arrearflow.loads.unreadable import run_on_readable_files
from arrearflow.plans.workspace import LOAD_TIME
from arrearflow.session import settings
from arrearflow.sources.folder import LandingFolder
from tests.support import record, collect_sorted_rows, shuffled_rows, write_files


def test_file_selection_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    min_file_id = -(2**63)
    files = {f"{file_id}@a.txt": ["x"] for file_id in (min_file_id, 1, 5000)}
    folder = LandingFolder.open(spark, write_files(tmp_path, files), tagged=True)
    calls = []
    original_send = GatewayClient.send_command

    def spy_send_command(client, command, *args, **kwargs):
        calls.append(command.startswith("c\n"))
        return original_send(client, command, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(GatewayClient, "send_command", spy_send_command)
        selected, remaining = (
            select([min_file_id, *range(2000)])
            for select in (folder.only, folder.skipping)
        )
    assert 0 < sum(calls) < 2000
    selections = [
        (selected, [(min_file_id,), (1,)]),
        (remaining, [(5000,)]),
        (folder.only([]), []),
    ]
    for selection, file_ids in selections:
        assert collect_sorted_rows(selection.lines(), "file_id") == file_ids
        assert collect_sorted_rows(selection.listing, "file_id") == file_ids


def test_many_small_files_are_read_in_one_partition(spark, tmp_path):
    files = {f"{number}.txt": ["x"] for number in range(300)}
    folder = LandingFolder.open(spark, write_files(tmp_path, files))
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        num_partitions, _ = run_on_readable_files(
            lambda f: f.lines().rdd.getNumPartitions(), folder, ANY_FILE_PATTERN
        )
    assert num_partitions == 1


def test_staged_rows_are_published_without_a_shuffle(
    spark, workspace, tmp_path, monkeypatch
):
    files = {
        "EACEMEX_202301.txt": [record(credito=str(number)) for number in range(500)]
    }
    folder = LandingFolder.open(spark, write_files(tmp_path, files))
    with shuffled_rows(monkeypatch, "dataSize") as shuffle_bytes:
        load_record_files(
            folder, workspace.staging("moves"), workspace.audit_trail(), LOAD_TIME
        )
    assert spark.table(workspace.final("moves")).count() == 500
    assert max(shuffle_bytes) < 250 * 500
