"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from arrearflow.llm import plans, plans_sql
from arrearflow.llm.batches import RaggedArray
from arrearflow.llm.jaccard_join import JaccardJoin
from arrearflow.llm.signature_tree import (
    SETS_PER_LEAF,
    build_tree,
    find_candidate_leaf_pairs,
    find_similar_pairs,
)
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_table, run_duckdb_query, collect_sorted_rows

THREE_QUARTERS = Fraction(3, 4)


def is_similar(a, b, threshold=THREE_QUARTERS):
    return not a.isdisjoint(b) and len(a & b) >= threshold * len(a | b)


def brute_force_jaccard_join(rows, n=5, threshold=THREE_QUARTERS):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - n, 0) + 1) if words else []
        shingles[doc_id] = {b" ".join(words[start : start + n]) for start in starts}
    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        if 2 * len(shingles[a]) >= len(shingles[b]) and is_similar(
            shingles[a], shingles[b], threshold
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return sorted(
        (key, len(shingles[key]), min(components[key]), degrees[key])
        for key in shingles
    )


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["x"], [generate_text(rng.random(), 1)]]
        )
    return " ".join(words)


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, plans_sql.SIMILAR_DOCUMENTS_SQL)
    assert_same_table(plans.find_similar_documents(spark, sample_dir), expected)


@pytest.mark.parametrize(("n", "threshold"), [(5, THREE_QUARTERS), (2, Fraction(1, 2))])
def test_matches_brute_force_across_multiple_tiles(spark, as_if_large, n, threshold):
    rng = Random(0)
    boilerplate = [generate_text(seed, 25) for seed in range(10, 16)]
    near_duplicates = [
        apply_random_edits(generate_text(1, 120), rng, rng.randrange(5))
        for _ in range(150)
    ]
    sliding_windows = [
        " ".join(generate_text(2, 600).split()[start:][:100])
        for start in range(0, 500, 10)
    ]
    boilerplate_only = [
        " ".join(rng.sample(boilerplate, rng.randrange(1, 5))) for _ in range(80)
    ]
    singletons = [
        f"{boilerplate[0]} {generate_text(seed, 40)}" for seed in range(20, 60)
    ]
    texts = (
        near_duplicates
        + sliding_windows
        + boilerplate_only
        + singletons
        + [generate_text(3, 9)] * 150
    )
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    join = JaccardJoin(n, float(threshold), shingles_per_tile=6000)
    components_df = join.components(documents(spark, rows).repartition(3))
    assert collect_sorted_rows(components_df) == brute_force_jaccard_join(
        rows, n, threshold
    )


def test_threshold_boundary_short_texts_case_and_whitespace(spark):
    texts = ["a b c d e f g", "A\tb\x0bc\rd\ne  f G h ", "k l m n o p", "k l m n o p q"]
    texts += ["one two", " ONE two", "one two three", "É", "é", "one two", "", ""]
    assert collect_sorted_rows(
        JaccardJoin().components(documents(spark, list(enumerate(texts))))
    ) == [
        *[
            (0, 3, 0, 1),
            (1, 4, 0, 1),
            (2, 2, 2, 0),
            (3, 3, 3, 0),
            (4, 1, 4, 1),
            (5, 1, 4, 1),
        ],
        *[
            (6, 1, 6, 0),
            (7, 1, 7, 0),
            (8, 1, 8, 0),
            (9, 1, 9, 0),
            (10, 0, 10, 0),
            (11, 0, 11, 0),
        ],
    ]


def test_handles_edge_case_rows(odd_docs):
    assert collect_sorted_rows(JaccardJoin().components(odd_docs)) == [
        *[(None, 0, None, 0), (None, 26, None, 0), (-7, 1, -7, 0)],
        *[(1, 0, 1, 0), (2, 0, 2, 0), (3, 0, 3, 0)],
        *[(5, 26, 5, 0), (5, 26, 5, 1), (5, 26, 5, 1), (2**62, 59_996, 2**62, 0)],
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert JaccardJoin().components(no_docs).count() == 0


@pytest.mark.parametrize("n_left", [None, 1, 140])
def test_signature_trees_find_each_similar_pair_once(n_left):
    rng = Random(1)
    bases = [range(start, start + rng.randrange(4, 90)) for start in range(0, 600, 40)]
    sets = [{t for t in base if rng.random() < 0.9} | {base[0]} for base in bases * 20]
    ragged = RaggedArray(
        np.array([t for s in sets for t in s]), np.cumsum([0, *map(len, sets)])
    )
    actual = [
        p
        for pairs in find_similar_pairs(ragged, THREE_QUARTERS, n_left)
        for p in zip(*pairs)
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b]) and (n_left is None or a < n_left <= b)
    ]


def test_bitmap_and_size_filters_each_prune_node_pairs():
    def get_candidate_pairs(bitmaps, sizes):
        tree = build_tree(bitmaps, sizes, 0, len(sizes))
        return [
            (a.start, b.start)
            for a, b in find_candidate_leaf_pairs(tree, tree, THREE_QUARTERS)
        ]

    self_pairs = [(leaf * SETS_PER_LEAF,) * 2 for leaf in range(6)]
    disjoint_bitmaps = np.repeat(
        np.eye(6, dtype=np.uint64) * 255, SETS_PER_LEAF, axis=0
    )
    assert (
        get_candidate_pairs(disjoint_bitmaps, np.full(len(disjoint_bitmaps), 8))
        == self_pairs
    )
    sizes = np.repeat(2 ** np.arange(6), SETS_PER_LEAF)
    assert (
        get_candidate_pairs((2**sizes - 1).astype(np.uint64)[:, None], sizes)
        == self_pairs
    )
