"""Round-trip tests for token files, read by document and by sequence."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from arrearflow.llm import plans, token_format
from arrearflow.llm.batches import RaggedArray
from arrearflow.llm.token_files import TokenDataset, read_token_files, write_token_files
from arrearflow.llm.token_format import TokenFile, TokenFileWriter, token_schema
from arrearflow.llm.tokenizing import Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    checksum,
    unpack_token_ids,
    get_reference_token_ids,
)
from tests.support import collect_sorted_rows

NAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file(NAME, end_id=1)


def test_sample_round_trips_in_doc_id_order(spark, sample_dir, sample_documents):
    expected_ids = [
        get_reference_token_ids(NAME, row["text"], 1) for row in sample_documents
    ]
    starts = accumulate(map(len, expected_ids), initial=0)
    assert collect_sorted_rows(plans.build_token_file_index(spark, sample_dir)) == [
        (row["doc_id"], start, len(token_ids), checksum(token_ids))
        for row, start, token_ids in zip(sample_documents, starts, expected_ids)
    ]


def test_edge_case_rows_round_trip_by_document_and_sequence(
    spark, odd_docs, encoder, tmp_path, as_if_large
):
    output_dir = str(tmp_path / "with space")
    write_token_files(odd_docs, output_dir, encoder, sequence_length=64)
    (tmp_path / "with space/tokens/left-by-a-lost-task.arrow").write_bytes(b"ARROW1")
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, None, -7, 1, 2, 3, 5, 5, 5, 2**62]
    stored_ids = [unpack_token_ids(row.ids) for row in rows]
    assert sorted(stored_ids) == sorted(
        get_reference_token_ids(NAME, row[1], 1) for row in EDGE_CASE_ROWS
    )
    assert [row.start for row in rows] == [0, *accumulate(map(len, stored_ids[:-1]))]

    sequences = list(TokenDataset(output_dir))
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(64, 64)}
    unpadded = [ids[mask.to_numpy(zero_copy_only=False)] for ids, mask in sequences]
    assert np.concatenate(unpadded).tolist() == sum(stored_ids, [])
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, output_dir, encoder)


def test_empty_input_writes_no_sequences(spark, no_docs, encoder, tmp_path):
    write_token_files(no_docs, str(tmp_path), encoder)
    assert (
        read_token_files(spark, str(tmp_path)).count()
        == len(TokenDataset(str(tmp_path)))
        == 0
    )


@pytest.mark.parametrize("lengths", [[1], [4], [8, 8], [3, 30, 1, 1, 5], [7, 1, 16, 2]])
@pytest.mark.parametrize("first_id", [0, 2**20])
def test_documents_round_trip_across_row_and_batch_boundaries(
    tmp_path, monkeypatch, lengths, first_id
):
    monkeypatch.setattr(token_format, "TOKENS_PER_BATCH", 8)
    ids = RaggedArray(
        np.arange(sum(lengths), dtype="u4") + first_id, np.cumsum([0, *lengths])
    )
    writer = TokenFileWriter(
        f"file:{tmp_path}/a.arrow", token_schema(4, ids.values.max())
    )
    writer.append(pa.array(range(len(lengths))), ids)
    writer.close()

    file = TokenFile(f"{tmp_path}/a.arrow")
    doc_ids, starts, batches = zip(*file.documents())
    assert pa.concat_arrays(doc_ids).to_pylist() == list(range(len(lengths)))
    assert np.concatenate(starts).tolist() == ids.offsets[:-1].tolist()
    assert pa.concat_arrays([batch.to_lists() for batch in batches]) == ids.to_lists()

    allocated_bytes = pa.total_allocated_bytes()
    last_sequence, mask = file[(sum(lengths) - 1) // 4]
    assert (
        pa.total_allocated_bytes() == allocated_bytes
        and not last_sequence.flags.owndata
    )
    assert last_sequence[mask.true_count - 1] == ids.values[-1]
