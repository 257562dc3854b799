"""Tests for approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from arrearflow.llm import plans
from arrearflow.llm.dimension_scan import (
    Vectors,
    find_nearest_in_segment,
    prune_candidate_pairs,
)
from arrearflow.llm.neighbours import VectorIndex
from tests.llm.corpus import with_clashing_columns
from tests.support import make_dataframe, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_exact_cosine_scores(vectors, query_id):
    """Return the query's cosine similarity to every other vector, highest first."""
    query = vectors[query_id]
    scores = {
        vec_id: math.sumprod(query, vector) / (math.hypot(*query) * math.hypot(*vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return dict(sorted(scores.items(), key=lambda item: (-item[1], item[0])))


def test_recall_and_scores_on_sample(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    ground_truth = {
        vec_id: compute_exact_cosine_scores(vectors, vec_id)
        for vec_id in sorted(vectors)
        if vec_id % 50 == 0
    }
    actual = collect_sorted_rows(plans.find_nearest_neighbours(spark, sample_dir))
    assert [row[:2] for row in actual] == [
        (query, rank) for query in ground_truth for rank in range(1, 6)
    ]
    assert all(
        abs(score - ground_truth[query][vec_id]) < 1e-14
        for query, _, vec_id, score in actual
    )
    hits = sum(
        vec_id in list(ground_truth[query])[:5] for query, _, vec_id, _ in actual
    )
    assert hits >= 0.9 * len(actual)


def test_search_on_clustered_vectors_with_many_duplicates(spark, as_if_large):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 40)).repeat(60, axis=0) + rng.normal(size=(1200, 40))
    points[::3] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    embeddings_df = make_dataframe(
        spark, list(vectors.items()), EMBEDDINGS_SCHEMA
    ).repartition(3)
    index = VectorIndex.build(embeddings_df, sample_rows=500)
    queries = embeddings_df.where("vec_id % 20 = 0")
    assert index.list_sizes.sum() == 1200
    assert index.segments.selectExpr("max(size(members))").first()[0] < 150

    neighbours_df = index.search(queries, 5).checkpoint()
    ground_truth = {
        query: list(compute_exact_cosine_scores(vectors, query))[:5]
        for query in range(0, 1200, 20)
    }
    hits = sum(
        vec_id in ground_truth[query]
        for query, vec_id in collect_sorted_rows(neighbours_df, "query_id", "vec_id")
    )
    assert index.measure_recall(queries, neighbours_df, 5) == pytest.approx(hits / 300)
    assert hits >= 0.95 * 300
    neighbours_of_duplicate = collect_sorted_rows(
        neighbours_df.where("query_id = 60"), "rank", "vec_id"
    )
    assert neighbours_of_duplicate == [(1, 0), (2, 3), (3, 6), (4, 9), (5, 12)]


def test_scan_prunes_most_candidates_with_high_recall():
    rng = np.random.default_rng(1)
    rotation, _ = np.linalg.qr(rng.normal(size=(96, 96)))
    points = rng.normal(size=(40, 96)).repeat(50, axis=0) + 0.5 * rng.normal(
        size=(2000, 96)
    )
    segment = Vectors.of(np.arange(2000), points, rotation)
    queries = Vectors.of(np.arange(0, 2000, 20), points[::20], rotation)
    min_scores = -np.ones(100)

    def find_neighbours(margin):
        return set(
            zip(*find_nearest_in_segment(queries, min_scores, segment, 5, margin)[:2])
        )

    assert (
        len(prune_candidate_pairs(queries, min_scores, segment, 5, 2.1)[0])
        < 0.05 * 100 * 2000
    )
    assert len(find_neighbours(2.1) & find_neighbours(math.inf)) >= 495
    assert len(find_neighbours(-1) & find_neighbours(math.inf)) < 250


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_rows = [
        (0, [1e300, 0.0]),
        (1, [0.0, 1e-300]),
        (1, [0.0, 1e-300]),
        (2, [-1.0, 0.0]),
    ]
    rows = [
        *valid_rows,
        (2, [3.0, 4.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_embeddings, 10),
    ]
    embeddings_df = with_clashing_columns(
        make_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )
    assert collect_sorted_rows(
        VectorIndex.build(embeddings_df).search(
            embeddings_df.where("NOT vec_id <=> 2"), 5
        )
    ) == [*[(0, 1, 2, 0.6), (0, 2, 1, 0.0), (1, 1, 2, 0.8), (1, 2, 0, 0.0)]]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])], [(1, [1.0]), (2, [2.0])]])
def test_result_is_empty_without_rows_candidates_or_queries(spark, rows):
    embeddings_df = make_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
    neighbours_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id = 0"), 5
    )
    assert (neighbours_df.columns, neighbours_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )
