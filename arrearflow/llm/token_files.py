"""Write a corpus as token files (see `token_format`) and read them from Spark or a training loop.

    <folder>/tokens/*.arrow    the token files; a document never spans files
    <folder>/manifest/         a Parquet table that records the files and their order

Each task attempt writes unique file names. The manifest is written last and lists only successful
attempts, so a lost executor may leave an orphaned file, but readers never see it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.file_system import resolve_arrow_path, exists
from arrearflow.llm.batches import slice_by_text_size
from arrearflow.llm.frames import get_shuffle_partitions, sanitize_text
from arrearflow.llm.token_format import TokenFile, TokenFileWriter, token_schema
from arrearflow.llm.tokenizing import Encoder
from arrearflow.operators.ordered import with_running_total
from arrearflow.session import checkpoint
from arrearflow.tasks import map_batches

SEQUENCE_LENGTH = 2048
TOKENS_PER_FILE = 2**27

_MAX_OPEN_FILES = 64


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    sequence_length: int = SEQUENCE_LENGTH,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each full text and write the token ids to `folder` in ascending `doc_id` order.

    The folder must be accessible to all executors. Raises `FileExistsError` if it already has a
    manifest. The writer rolls over to a new file soon after reaching `tokens_per_file` tokens.

    A null or empty text is encoded as just the end id. Null ids sort first. Rows with duplicate
    ids are all written, ordered by text hash. Empty input produces an empty manifest.
    """
    if exists(docs.sparkSession, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    schema = token_schema(sequence_length, encoder.greatest_id())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        slices = slice_by_text_size(batches)
        for part, first_batch in enumerate(slices):
            name = f"tokens/{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}.arrow"
            writer = TokenFileWriter(f"{folder}/{name}", schema)
            for batch in chain([first_batch], slices):
                writer.append(batch["doc_id"], encoder.encode(batch["text"]))
                if writer.n_tokens >= tokens_per_file:
                    break
            writer.close()
            entry = {
                "task": partition_id,
                "part": part,
                "file": name,
                "n_tokens": writer.n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = ["doc_id", F.xxhash64("text")]
    files = checkpoint(
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .transform(
            map_batches,
            write_partition,
            "task bigint, part bigint, file string, n_tokens bigint",
        )
    )
    n_tokens = F.col("n_tokens")
    with_running_total(
        files, [], ["part"], n_tokens, "end", block=F.col("task")
    ).select(
        "file",
        (F.col("end") - n_tokens).alias("first_token"),
        n_tokens,
        F.ceil(n_tokens / sequence_length).alias("n_sequences"),
    ).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset) and `ids`.

    `ids` is binary, with one little-endian unsigned 32-bit integer per id.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_ids, starts, ids in TokenFile(
                f"{folder}/{entry['file']}"
            ).documents():
                starts = starts + entry["first_token"]
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": starts, "ids": ids.to_bytes()}
                )

    manifest = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    return map_batches(
        manifest, read_partition, "doc_id bigint, start bigint, ids binary"
    )


class TokenDataset:
    """Random access to a folder's sequences for a training loop. No Spark session is required."""

    def __init__(self, folder: str):
        file_system, path = resolve_arrow_path(f"{folder}/manifest")
        manifest = pq.read_table(path, filesystem=file_system).sort_by("first_token")
        self._locations = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._first_sequences = np.cumsum([0, *manifest["n_sequences"].to_pylist()])
        self._open = lru_cache(_MAX_OPEN_FILES)(TokenFile)

    def __len__(self) -> int:
        return int(self._first_sequences[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at `index`."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_index = np.searchsorted(self._first_sequences, index, "right") - 1
        return self._open(self._locations[file_index])[
            int(index - self._first_sequences[file_index])
        ]
