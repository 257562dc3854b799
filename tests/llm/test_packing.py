"""Tests that packing preserves all token IDs, respects capacity limits and uses few sequences."""

import math
from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest

from arrearflow.llm import plans
from arrearflow.llm.packing import (
    OpenSequences,
    PackingRule,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    checksum,
    unpack_token_ids,
    get_reference_token_ids,
)

NAME = "byte_bpe_50k.json"


def split_into_chunks(ids, size):
    first_size = (len(ids) - 1) % size + 1
    return [ids[:first_size]] + [
        ids[start : start + size] for start in range(first_size, len(ids), size)
    ]


def assemble_contiguous_sequences(chunks):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def brute_force_bin_packing(lengths, rule):
    def remaining_capacity(sequence):
        usage = sum(sequence), len(sequence), sum(length**2 for length in sequence)
        return [
            (capacity - used) / capacity
            for capacity, used in zip(rule.capacities(), usage)
        ]

    def weighted_dot(left, right):
        return sum(weight * a * b for weight, a, b in zip(rule.weights, left, right))

    def placement_cost(sequence, length):
        before = remaining_capacity(sequence)
        after = remaining_capacity([*sequence, length])
        if rule.choice == "residual_norm":
            return round(weighted_dot(after, after), 12)
        demand = [a - b for a, b in zip(before, after)]
        return round(
            -weighted_dot(before, demand) / math.sqrt(weighted_dot(before, before)), 12
        )

    sequences, placements = [], []
    for length in lengths:
        candidates = [
            n
            for n, sequence in enumerate(sequences)
            if min(remaining_capacity([*sequence, length])) >= 0
        ]
        index = min(
            candidates,
            key=lambda n: placement_cost(sequences[n], length),
            default=len(sequences),
        )
        sequences += [[]] * (index == len(sequences))
        placements.append((index, sum(sequences[index])))
        sequences[index].append(length)
    return placements


def test_sample_packing_is_lossless_and_near_optimal(
    spark, sample_dir, sample_documents
):
    chunks = plans.pack_document_chunks(spark, sample_dir).collect()
    expected = []
    for row in sample_documents:
        doc_chunks = split_into_chunks(
            get_reference_token_ids(NAME, row["text"], 0), 2048
        )
        for index, (start, ids) in enumerate(
            zip(accumulate(map(len, doc_chunks), initial=0), doc_chunks)
        ):
            expected.append((row["doc_id"], index, start, len(ids), checksum(ids)))
    assert sorted(chunk[:5] for chunk in chunks) == expected
    sequence_lengths = [
        sum(chunk.length for chunk in sequence)
        for sequence in assemble_contiguous_sequences(chunks).values()
    ]
    assert max(sequence_lengths) <= 2048
    assert len(sequence_lengths) <= 1.005 * math.ceil(sum(sequence_lengths) / 2048)


@pytest.mark.parametrize("choice", ["residual_norm", "dot_product"])
@pytest.mark.parametrize("limits", [(3, 1.0), (50, 0.3), (4, 0.4)])
def test_placement_matches_brute_force(choice, limits):
    rule = PackingRule(100, *limits, weights=(1.0, 0.5, 0.25), choice=choice)
    lengths = sorted(
        (min(100, int(Random(n).expovariate(1 / 20)) + 1) for n in range(200))
    )[::-1]
    sequences = OpenSequences(rule)
    assert [sequences.place(length) for length in lengths] == brute_force_bin_packing(
        lengths, rule
    )


def test_packs_edge_case_rows_across_pools_with_tight_limits(odd_docs):
    rule = PackingRule(max_tokens=512, max_documents=2, max_attention=0.05)
    packed_df = pack_documents(
        odd_docs, plans.build_packing_encoder(), rule, documents_per_pool=4
    )
    chunks = packed_df.collect()
    expected = [
        ids
        for row in EDGE_CASE_ROWS
        for ids in split_into_chunks(get_reference_token_ids(NAME, row[1], 0), 512)
    ]
    assert sorted(unpack_token_ids(chunk.ids) for chunk in chunks) == sorted(expected)

    sequences = assemble_contiguous_sequences(chunks)
    for sequence in assemble_sequences(packed_df).collect():
        assert sequence.ids == b"".join(
            chunk.ids for chunk in sequences.pop(sequence.sequence_id)
        )
        assert len(sequence.lengths) <= 2
        assert (
            len(sequence.lengths) == 1
            or sum(n**2 for n in sequence.lengths) <= 0.05 * 512**2
        )
    assert not sequences


def test_empty_input_returns_no_chunks(no_docs):
    assert pack_documents(no_docs, plans.build_packing_encoder()).count() == 0
