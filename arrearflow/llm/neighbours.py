"""Approximate nearest neighbours by cosine similarity, using an IVF index with an adaptive scan.

Each vector is rotated and stored in column blocks in the inverted list of its nearest centroid.
Lists are split into segments and their queries into batches, which keeps each unit of work small
even for skewed lists. Segments are scanned by `dimension_scan`. The nearest lists are searched
first, giving a lower bound on the score that prunes most candidates in the remaining lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.llm.batches import RaggedArray, slice_by_row_count
from arrearflow.llm.dimension_scan import (
    Vectors,
    find_nearest_in_segment,
    normalize_vectors,
)
from arrearflow.llm.frames import bounded_sample
from arrearflow.llm.vector_lists import (
    fit_centroids,
    find_nearest_neighbours,
    estimate_probes_for_recall,
)
from arrearflow.operators.ranking import top_per_group
from arrearflow.session import checkpoint
from arrearflow.tasks import map_batches

SAMPLE_ROWS = 50_000

# The sample is collected to the driver, so cap its total components for high-dimensional vectors.
_SAMPLE_VALUES = 2**23

# Minimum sample rows per list, which limits the number of centroids shipped to each task.
_SAMPLE_ROWS_PER_LIST = 16

_MOST_ROWS_PER_SEGMENT = 4096
_QUERIES_PER_BATCH = 256

# Fraction of a query's lists searched in the first pass to establish its pruning bound.
_FIRST_PASS_FRACTION = 1 / 8

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` from rows with a non-null id and a finite, nonzero vector."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return df.where(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An inverted file (IVF) index of `vec_id` and `embedding`, persisted in shared storage.

    Rows are excluded if the id is null, or if the vector is null, empty, zero, non-finite, contains
    a null or differs from the most common dimensionality. Rows sharing an id count as one candidate
    with their highest score. Searching an empty index returns no results.
    """

    segments: DataFrame | None
    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    sample: np.ndarray

    @classmethod
    def build(
        cls, df: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
    ) -> VectorIndex:
        """Index all valid rows, fitting the centroids on up to `sample_rows` of them."""
        vectors = filter_valid_vectors(df)
        length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        if most_common is None:
            return cls(None, *(np.empty((0, 0)) for _ in range(4)))
        dimensions, n_rows = most_common
        vectors = vectors.where(F.size("embedding") == dimensions)

        rng = np.random.default_rng(seed)
        rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
        sample_rows = min(sample_rows, _SAMPLE_VALUES // dimensions + 1)
        sample = _to_unit_vectors(
            bounded_sample(vectors, sample_rows, "vec_id").toArrow()
        )
        n_lists = min(math.isqrt(n_rows), len(sample) // _SAMPLE_ROWS_PER_LIST + 1)
        centroids = fit_centroids(sample, n_lists, rng)

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                list_ids = find_nearest_neighbours(
                    _to_unit_vectors(batch), centroids, 1
                )[:, 0]
                yield batch.append_column("list", pa.array(list_ids))

        schema = f"{vectors.schema.toDDL()}, list int"
        assigned = checkpoint(
            vectors.distinct().transform(map_batches, assign_lists, schema)
        )
        sizes = np.zeros(len(centroids), np.int64)
        for list_id, size in assigned.groupBy("list").count().collect():
            sizes[list_id] = size
        segments = checkpoint(_build_segments(assigned, sizes, rotation))
        return cls(segments, rotation, centroids, sizes, sample)

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.98,
        margin: float = 2.1,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each valid query, excluding its own id.

        Returns `query_id`, a one-based `rank`, `vec_id` and `score`, the double-precision cosine
        similarity of the original vectors. Ties go to the smaller id. The probe count is estimated
        from the sample to meet `target_recall`, and always covers at least `k` candidates. `margin`
        is the significance threshold for pruning. A recall of 1 with an infinite margin is exact.
        """
        if k < 1:
            raise ValueError("at least one neighbour must be asked for")
        if self.segments is None:
            return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        n_probes = len(self.centroids)
        if target_recall < 1:
            n_probes = estimate_probes_for_recall(
                self.sample, self.centroids, k, target_recall
            )
        probe_plan = checkpoint(self._with_lists(queries, k, n_probes))

        unbounded = probe_plan.withColumn("least_score", F.lit(-1.0))
        first_pass = checkpoint(
            _select_top_k(self._scan(unbounded, "first_lists", k, margin), k)
        )
        bounds = first_pass.where(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id"), "score"
        )
        bounded = probe_plan.join(bounds, "vec_id", "left")
        bounded = checkpoint(
            bounded.withColumn("least_score", F.coalesce("score", F.lit(-1.0)))
        )
        return _select_top_k(
            first_pass.drop("rank").union(
                self._scan(bounded, "later_lists", k, margin)
            ),
            k,
        )

    def measure_recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Compute recall@k of `results` against an exhaustive search."""
        exact = checkpoint(self.search(queries, k, target_recall=1, margin=math.inf))
        missed = exact.join(results, ["query_id", "vec_id"], "left_anti")
        return 1 - missed.count() / max(exact.count(), 1)

    def _with_lists(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Add the lists that each query probes in the first and second passes."""
        nonempty_lists = np.flatnonzero(self.list_sizes).astype(np.int32)
        centroids = self.centroids[nonempty_lists]
        sizes = self.list_sizes[nonempty_lists]

        def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_by_row_count(batches, _QUERIES_PER_BATCH):
                nearest = find_nearest_neighbours(
                    _to_unit_vectors(batch), centroids, max(n_probes, k + 1)
                )
                ranks = np.arange(nearest.shape[1])
                rows_before = sizes[nearest].cumsum(axis=1) - sizes[nearest]
                is_first_pass = (ranks < _FIRST_PASS_FRACTION * n_probes) | (
                    rows_before <= k
                )
                lists = RaggedArray(
                    nonempty_lists[nearest].ravel(),
                    np.arange(len(batch) + 1) * len(ranks),
                )
                second_pass_lists = lists.where(
                    (~is_first_pass & (ranks < n_probes)).ravel()
                )
                batch = batch.append_column(
                    "first_lists", lists.where(is_first_pass.ravel()).to_lists()
                )
                yield batch.append_column("later_lists", second_pass_lists.to_lists())

        vectors = filter_valid_vectors(queries).where(
            F.size("embedding") == len(self.rotation)
        )
        schema = (
            f"{vectors.schema.toDDL()}, first_lists array<int>, later_lists array<int>"
        )
        return vectors.distinct().transform(map_batches, plan_probes, schema)

    def _scan(
        self, queries: DataFrame, lists_col: str, k: int, margin: float
    ) -> DataFrame:
        """Join each list's query batches to all of its segments and scan each pair."""
        rotation = self.rotation

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = [
                    _scan_segment(batch, i, rotation, k, margin)
                    for i in range(len(batch))
                ]
                columns = [np.concatenate(column) for column in zip(*results)]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

        query = F.struct("vec_id", "embedding", "least_score").alias("query")
        probes = queries.select(query, F.explode(lists_col).alias("list"))
        query_counts = np.zeros_like(self.list_sizes)
        for list_id, count in probes.groupBy("list").count().collect():
            query_counts[list_id] = count
        n_batches = _lookup_by_list(-(-query_counts // _QUERIES_PER_BATCH))
        n_segments = _lookup_by_list(_segment_counts(self.list_sizes))
        query_batches = (
            probes.groupBy(
                "list", F.pmod(F.hash("query.vec_id"), n_batches).alias("batch")
            )
            .agg(F.collect_list("query").alias("queries"))
            .withColumn("segment", F.explode(F.sequence(F.lit(0), n_segments - 1)))
        )
        probed_segments = self.segments.where(n_batches > 0)
        probed_segments = probed_segments.withColumn(
            "batch", F.explode(F.sequence(F.lit(0), n_batches - 1))
        )
        pairs = query_batches.join(probed_segments, ["list", "segment", "batch"])
        return map_batches(
            pairs, scan_batches, "query_id bigint, vec_id bigint, score double"
        )


def _build_segments(
    assigned: DataFrame, list_sizes: np.ndarray, rotation: np.ndarray
) -> DataFrame:
    """Build one row per `list` and `segment`, with its `members` and their rotated `blocks`."""

    def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = (
                _to_vectors(segment.values, rotation) for segment in batch["members"]
            )
            blocks = [
                [block.tobytes() for block in vectors.blocks] for vectors in members
            ]
            yield batch.append_column("blocks", pa.array(blocks, pa.list_(pa.binary())))

    segment = F.pmod(
        F.hash("vec_id", "embedding"), _lookup_by_list(_segment_counts(list_sizes))
    )
    grouped = assigned.groupBy("list", segment.alias("segment")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("members")
    )
    return map_batches(
        grouped, add_blocks, f"{grouped.schema.toDDL()}, blocks array<binary>"
    )


def _segment_counts(list_sizes: np.ndarray) -> np.ndarray:
    return -(
        -list_sizes // min(math.ceil(2 * list_sizes.mean()), _MOST_ROWS_PER_SEGMENT)
    )


def _scan_segment(
    pairs: pa.RecordBatch, row_index: int, rotation: np.ndarray, k: int, margin: float
):
    queries = pairs["queries"][row_index].values
    members = pairs["members"][row_index].values
    blocks = [
        np.frombuffer(block.as_buffer(), np.float32).reshape(len(members), -1)
        for block in pairs["blocks"][row_index].values
    ]
    ids = members.field("vec_id").to_numpy()
    embeddings = _to_matrix(members.field("embedding"))
    segment = Vectors(ids, embeddings, blocks)
    # Fetch extra candidates, since members that share an id are deduplicated later.
    n_candidates = k + len(members) - len(np.unique(segment.ids))
    min_scores = queries.field("least_score").to_numpy()
    return find_nearest_in_segment(
        _to_vectors(queries, rotation), min_scores, segment, n_candidates, margin
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    distinct = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = top_per_group(
        distinct, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _lookup_by_list(values: np.ndarray) -> Column:
    """Index `values`, which has one entry per inverted list, by the row's `list` column."""
    return F.expr(f"array({', '.join(map(str, values.tolist()))})")[F.col("list")]


def _to_vectors(rows: pa.StructArray, rotation: np.ndarray) -> Vectors:
    return Vectors.of(
        rows.field("vec_id").to_numpy(), _to_matrix(rows.field("embedding")), rotation
    )


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    embeddings = pa.chunked_array(rows["embedding"]).combine_chunks()
    return normalize_vectors(_to_matrix(embeddings)).astype(np.float32)


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
