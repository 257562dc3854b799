"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost (the sum of its squared chunk
lengths). In descending order of length, each chunk is assigned to the best-fitting sequence with
enough remaining capacity in all three. Both selection heuristics are from Panigrahy et al.,
"Heuristics for Vector Bin Packing" (2011).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.llm.batches import RaggedArray, slice_by_text_size
from arrearflow.llm.frames import sanitize_text
from arrearflow.llm.tokenizing import Encoder
from arrearflow.tasks import map_batches

# Chunks are hash-partitioned into pools of up to about this size, each packed by one task.
# A pool wastes about one sequence, and is small enough to score all its sequences for each chunk.
DOCUMENTS_PER_POOL = 8192
TEXT_BYTES_PER_POOL = 128 * 1024**2

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class PackingRule:
    """Sequence capacity limits and the heuristic used to select a sequence.

    `max_attention` caps attention cost as a fraction of `max_tokens` squared. At 1 it adds no
    constraint and only affects selection. A chunk that alone exceeds it gets its own sequence.

    `residual_norm` minimizes the weighted capacity left after placement, which packs most tightly.
    `dot_product` picks the sequence whose remaining capacity best aligns with the chunk's demand.
    `weights` apply to tokens, documents and attention cost, each normalized by its capacity.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    max_attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    choice: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self):
        if min(self.capacities()) < 1:
            raise ValueError("every capacity must allow at least one token")
        if self.choice not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown choice {self.choice!r}")

    def capacities(self) -> tuple[int, int, int]:
        """Return the per-sequence limits on tokens, documents and attention cost."""
        return (
            self.max_tokens,
            self.max_documents,
            int(self.max_attention * self.max_tokens**2),
        )


class OpenSequences:
    """Tracks the sequences in one pool that have remaining capacity."""

    def __init__(self, rule: PackingRule):
        self._rule = rule
        self._capacities = np.array(rule.capacities(), np.float64)
        self._weights = np.array(rule.weights) / self._capacities**2
        self._room = np.empty((3, 0))
        self._numbers: list[int] = []
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the pool-local sequence id and token offset."""
        demand = np.array([[length], [1], [length**2]], np.float64)
        candidates = np.flatnonzero((self._room >= demand).all(axis=0))
        if len(candidates):
            selected = candidates[
                np.argmin(self._costs(self._room.take(candidates, axis=1), demand))
            ]
        else:
            selected = self._open()
        local_id = self._numbers[selected]
        offset = self._rule.max_tokens - int(self._room[0, selected])
        self._room[:, selected] -= demand[:, 0]
        if self._room[:, selected].min() < 1:
            self._room = np.delete(self._room, selected, axis=1)
            del self._numbers[selected]
        return local_id, offset

    def _costs(self, remaining: np.ndarray, demand: np.ndarray) -> np.ndarray:
        if self._rule.choice == "residual_norm":
            return self._weights @ (remaining - demand) ** 2
        return -(self._weights @ (remaining * demand)) / np.sqrt(
            self._weights @ remaining**2
        )

    def _open(self) -> int:
        self._room = np.column_stack([self._room, self._capacities])
        self._numbers.append(self._opened)
        self._opened += 1
        return len(self._numbers) - 1


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    rule: PackingRule = PackingRule(),
    documents_per_pool: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Tokenize each document without truncation and assign its chunks to sequences.

    Only documents longer than a sequence are split, and only their first chunk may be partial.
    Returns one row per chunk with `doc_id`, `piece` (zero-based), `start` (token offset in the
    document), `length`, `ids` (little-endian uint32), `sequence_id` and `offset`.

    A null or empty text yields one chunk with only the end token. Null and duplicate ids are packed
    normally. Ties go to the earliest opened sequence. Empty input produces empty output.
    """

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches):
            yield _split_into_chunks(
                batch["doc_id"], encoder.encode(batch["text"]), rule.max_tokens
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(rule)
        base_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            placements = [
                sequences.place(length) for length in batch["length"].to_pylist()
            ]
            local_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            batch = batch.append_column("sequence_id", pa.array(base_id + local_ids))
            yield batch.append_column("offset", pa.array(offsets))

    n_docs, n_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    n_partitions = math.ceil(
        max(1, n_docs / documents_per_pool, n_bytes / TEXT_BYTES_PER_POOL)
    )
    # Partitioning and sort order depend only on the chunks, so task retries are deterministic.
    chunk_key = ["doc_id", "piece", "start", F.xxhash64("ids")]
    return (
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
        .transform(map_batches, tokenize_and_chunk, _CHUNK_SCHEMA)
        .repartition(n_partitions, *chunk_key)
        .sortWithinPartitions(F.desc("length"), *chunk_key)
        .transform(
            map_batches,
            pack_partition,
            f"{_CHUNK_SCHEMA}, sequence_id bigint, offset bigint",
        )
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Combine packed chunks into one row per `sequence_id`, with `ids`, `doc_ids` and `lengths`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: RaggedArray, max_tokens: int
) -> pa.RecordBatch:
    n_chunks = -(-token_ids.lengths() // max_tokens)
    doc_index = np.repeat(np.arange(len(n_chunks)), n_chunks)
    chunk_index = (
        np.arange(len(doc_index)) - (np.cumsum(n_chunks) - n_chunks)[doc_index]
    )
    ends = (
        token_ids.offsets[doc_index + 1]
        - (n_chunks[doc_index] - 1 - chunk_index) * max_tokens
    )
    chunks = RaggedArray(token_ids.values, np.concatenate([[0], ends]))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": chunks.offsets[:-1] - token_ids.offsets[doc_index],
            "length": chunks.lengths(),
            "ids": chunks.to_bytes(),
        }
    )
