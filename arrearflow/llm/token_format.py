"""Token file format: an Arrow IPC file of fixed-length sequences.

Documents are concatenated and split into sequences, one per row:

    input_ids       fixed_size_list<uint16 or uint32>   token ids; the file's last row is padded
    attention_mask  fixed_size_list<bool>               false on padding
    doc_ids         list<int64>                         the documents that end in this row
    doc_ends        list<int32>                         their exclusive end offsets in the row

Files are uncompressed and all batches but the last have the same number of rows, so a reader can
memory-map the file, compute the position of any sequence and access it without copying.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs

from arrearflow.file_system import resolve_arrow_path
from arrearflow.llm.batches import RaggedArray
from arrearflow.llm.tokenizing import ID_TYPE

TOKENS_PER_BATCH = 2**20
PADDING_ID = 0


def token_schema(sequence_length: int, max_token_id: int) -> pa.Schema:
    """Build the token file schema, using the narrowest id type that fits `max_token_id`."""
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    id_type = pa.uint16() if max_token_id < 2**16 else pa.uint32()
    fields = {
        "input_ids": pa.list_(id_type, sequence_length),
        "attention_mask": pa.list_(pa.bool_(), sequence_length),
        "doc_ids": pa.list_(pa.int64()),
        "doc_ends": pa.list_(pa.int32()),
    }
    rows_per_batch = max(1, TOKENS_PER_BATCH // sequence_length)
    return pa.schema(fields, {"rows_per_batch": str(rows_per_batch)})


class TokenFileWriter:
    """Appends documents to a new token file, buffering at most one batch."""

    def __init__(self, location: str, schema: pa.Schema):
        file_system, path = resolve_arrow_path(location)
        file_system.create_dir(path.rpartition("/")[0])
        self.n_tokens = 0
        self._sink = file_system.open_output_stream(path)
        self._writer = pa.ipc.new_file(self._sink, schema)
        self._schema = schema
        self._length, self._rows_per_batch = _get_batch_shape(schema)
        self._tokens = np.empty(
            0, schema.field("input_ids").type.value_type.to_pandas_dtype()
        )
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)

    def append(self, doc_ids: pa.Array, ids: RaggedArray) -> None:
        """Append documents. Each must have at least one token id."""
        self.n_tokens += len(ids.values)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.concatenate([self._ends, len(self._tokens) + ids.offsets[1:]])
        self._tokens = np.concatenate(
            [self._tokens, ids.values.astype(self._tokens.dtype)]
        )
        while len(self._tokens) >= (
            tokens_per_batch := self._rows_per_batch * self._length
        ):
            self._write_batch(tokens_per_batch)

    def close(self) -> None:
        """Flush buffered tokens and write the footer that makes the file readable."""
        if len(self._tokens):
            self._write_batch(len(self._tokens))
        self._writer.close()
        self._sink.close()

    def _write_batch(self, n_tokens: int) -> None:
        length = self._length
        padding = (0, -n_tokens % length)
        tokens = np.pad(self._tokens[:n_tokens], padding, constant_values=PADDING_ID)
        doc_offsets = np.searchsorted(
            self._ends, np.arange(0, len(tokens) + 1, length), "right"
        )
        n_docs = int(doc_offsets[-1])
        list_offsets = pa.array(doc_offsets, pa.int32())
        ends_in_row = pa.array((self._ends[:n_docs] - 1) % length + 1, pa.int32())
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(tokens), length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(tokens)) < n_tokens), length
            ),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(list_offsets, ends_in_row),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._tokens = self._tokens[n_tokens:]
        self._doc_ids, self._ends = (
            self._doc_ids[n_docs:],
            self._ends[n_docs:] - n_tokens,
        )


class TokenFile:
    """Reader for a token file. Local files are memory-mapped."""

    def __init__(self, location: str):
        file_system, path = resolve_arrow_path(location)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        source = pa.memory_map(path) if is_local else file_system.open_input_file(path)
        self._reader = pa.ipc.open_file(source)
        self._length, self._rows_per_batch = _get_batch_shape(self._reader.schema)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence as zero-copy views."""
        batch_index, row = divmod(index, self._rows_per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, RaggedArray]]:
        """Yield batches of document ids, their token offsets in the file, and their token ids."""
        buffered, buffer_start, batch_start = [], 0, 0
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            mask = batch["attention_mask"].flatten()
            buffered.append(batch["input_ids"].flatten().filter(mask).to_numpy())
            ends_in_row = RaggedArray.from_lists(batch["doc_ends"])
            ends = (
                batch_start + ends_in_row.owners() * self._length + ends_in_row.values
            )
            batch_start += len(mask)
            if len(ends):
                tokens = np.concatenate(buffered)
                offsets = np.concatenate([[0], ends - buffer_start])
                ids = RaggedArray(tokens[: offsets[-1]].astype(ID_TYPE), offsets)
                yield batch["doc_ids"].flatten(), buffer_start + offsets[:-1], ids
                buffered = [tokens[offsets[-1] :]]
                buffer_start = ends[-1]


def _get_batch_shape(schema: pa.Schema) -> tuple[int, int]:
    """Return the sequence length and the number of sequences per full batch."""
    return schema.field("input_ids").type.list_size, int(
        schema.metadata[b"rows_per_batch"]
    )
