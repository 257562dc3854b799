"""Read listed files directly on executors to work around two limitations of Spark file scans.

A scan skips hidden files and fails on the first file that it cannot open.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.file_system import resolve_arrow_path
from arrearflow.tasks import map_batches

# File names that Spark treats as hidden.
HIDDEN_NAME_PATTERN = r"^(\.|_[^=]*$)"

_LINES_PER_BATCH = 10_000
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()


def read_lines(listing: DataFrame, folder: str) -> DataFrame:
    """Read the listed files into (file_id, row, line), splitting lines as a Spark scan would."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_id, name in _iter_listed_files(batches):
            try:
                for chunk in batched(
                    enumerate(_iter_file_lines(folder, name)), _LINES_PER_BATCH
                ):
                    row_indices, lines = zip(*chunk)
                    file_ids = [file_id] * len(row_indices)
                    yield pa.record_batch(
                        {"file_id": file_ids, "row": row_indices, "line": lines}
                    )
            except (OSError, pa.ArrowException) as error:
                raise OSError(
                    f"[FAILED_READ_FILE] in file {folder}/{name}. {error}"
                ) from error

    lines = map_batches(listing, read_files, "file_id bigint, row bigint, line binary")
    return lines.withColumn("line", F.col("line").cast("string"))


def find_open_errors(listing: DataFrame, folder: str) -> DataFrame:
    """Return the `file_id` and error `cause` for each listed file that cannot be opened.

    If only Spark can access the storage, the result is empty and errors surface during the scan.
    """

    def probe_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            file_system, root = resolve_arrow_path(folder)
            file_system.get_file_info(root)
        except (OSError, pa.ArrowException):
            return
        for file_id, name in _iter_listed_files(batches):
            try:
                with file_system.open_input_file(f"{root}/{unquote(name)}") as file:
                    file.read(1)
            except OSError as error:
                cause = (
                    f"{type(error).__name__}: {str(error).rpartition('Detail: ')[2]}"
                )
                yield pa.record_batch({"file_id": [file_id], "cause": [cause]})

    return map_batches(listing, probe_files, "file_id bigint, cause string")


def _iter_listed_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
    for batch in batches:
        yield from zip(batch["file_id"].to_pylist(), batch["stored_name"].to_pylist())


def _iter_file_lines(folder: str, stored_name: str) -> Iterator[bytes]:
    file_system, root = resolve_arrow_path(folder)
    stream = file_system.open_input_stream(
        f"{root}/{unquote(stored_name)}", compression=None
    )
    # Latin-1 round-trips every byte, and universal newlines mode handles LF, CR and CRLF.
    with io.TextIOWrapper(stream, "latin-1") as reader:
        for index, line in enumerate(reader):
            content = line.removesuffix("\n").encode("latin-1")
            yield content if index else content.removeprefix(_BYTE_ORDER_MARK)
