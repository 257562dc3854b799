"""Exact Jaccard similarity self-join of documents on their word shingle sets.

1. Documents with identical sets are deduplicated into one node, so they add no further work.
2. Nodes with too many unique shingles to reach the similarity threshold are pruned.
3. The rest are partitioned into tiles (`jaccard_routing`). For each candidate tile pair, a task
   traverses their signature trees and emits each node's link count and local component.
4. The local components are merged into global connected components.

Matching pairs are never shuffled, and comparisons within a large near-duplicate cluster are spread
over many tasks. Shingles and sets are compared by 64-bit hashes; nothing else is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.llm.batches import RaggedArray, slice_by_text_size
from arrearflow.llm.frames import (
    KEY_TYPE,
    Store,
    document_key,
    scratch_tables,
    split_by_key_bitmap,
    sanitize_text,
)
from arrearflow.llm.jaccard_routing import meets_threshold, build_tile_routes
from arrearflow.llm.shingles import hash_sets, build_shingle_sets
from arrearflow.llm.signature_tree import find_similar_pairs
from arrearflow.operators.graphs import find_connected_components, merge_components
from arrearflow.operators.joins import KeyCounts, join_lookup
from arrearflow.session import checkpoint
from arrearflow.tasks import map_batches

# Step 2 samples this multiple of the largest fraction of unique shingles a linked set can have.
_PROBE_MARGIN = Fraction(4, 3)


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least `min_similarity`.

    A shingle is a sequence of `shingle_words` consecutive words. `shingles_per_tile` bounds
    per-task memory and does not affect the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    shingles_per_tile: int = 2**18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must be in (0, 1]"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

        `component_id` is the minimum id in the row's connected component, including its own.
        `n_links` is the number of other rows it links to directly.

        Null, empty or blank text has no shingles and no links. The threshold is inclusive. Repeated
        rows are treated like any other duplicates. `component_id` is null only if all ids in the
        component are null. Empty input produces empty output.
        """
        assignments = self._classes(docs)
        return assignments.select("key.doc_id", "n_shingles", "component_id", "n_links")

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep each component's row with the lowest `doc_id` (nulls first), dropping repeats."""
        canonical_keys = self._classes(docs).where("is_first").select("key").distinct()
        keyed_docs = docs.select(
            document_key().alias("key"), F.struct("*").alias("row")
        )
        return (
            keyed_docs.dropDuplicates(["key"])
            .join(canonical_keys, "key")
            .select("row.*")
        )

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.min_similarity).limit_denominator(10**6)

    def _classes(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(document_key().alias("key"), sanitize_text())
        with scratch_tables(docs.sparkSession, "jaccard") as materialize:
            schema = f"key {KEY_TYPE}, node bigint, size bigint, probe array<bigint>"
            profiles = materialize(map_batches(texts, self._profiles, schema))
            nodes = materialize(self._nodes(profiles))
            candidates = nodes.where("may_link").select("key", "node", "size", "copies")
            schema = "node bigint, size bigint, copies bigint, shingles array<bigint>"
            prefiltered_texts, _ = split_by_key_bitmap(texts, candidates, F.col("key"))
            candidate_texts = prefiltered_texts.dropDuplicates(["key"]).join(
                candidates, "key"
            )
            shingle_sets = materialize(map_batches(candidate_texts, self._sets, schema))
            local_components = materialize(self._linked(shingle_sets, materialize))
            return checkpoint(
                _build_row_results(
                    profiles,
                    nodes,
                    _summarize_linked_nodes(nodes, local_components, materialize),
                )
            )

    def _profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each set's hash, size and `probe`, a sample of shingles in a fixed hash range."""
        probe_fraction = min(1, (1 - self._threshold) * _PROBE_MARGIN)
        max_probe_hash = int(probe_fraction * (2**64 - 1)) - 2**63
        for batch in slice_by_text_size(batches):
            shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
            probe = shingle_sets.where(shingle_sets.values <= max_probe_hash).to_lists()
            columns = [
                batch["key"],
                hash_sets(shingle_sets),
                shingle_sets.lengths(),
                probe,
            ]
            yield pa.record_batch(columns, ["key", "node", "size", "probe"])

    def _nodes(self, profiles: DataFrame) -> DataFrame:
        """Return one row per distinct non-empty set; `may_link` is false only if it cannot link."""
        unique_shingle_counts = (
            profiles.select("node", F.explode("probe").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.max("node").alias("last_node"))
            .where(F.col("node") == F.col("last_node"))
            .groupBy("node")
            .agg(F.count("*").alias("private"))
        )
        max_overlap = F.col("size") - F.zeroifnull("private")
        return (
            profiles.where(F.col("size") > 0)
            .groupBy("node")
            .agg(
                F.min("key").alias("key"),
                F.min("key.doc_id").alias("least_id"),
                F.max("size").alias("size"),
                F.count("*").alias("copies"),
            )
            .join(unique_shingle_counts, "node", "left")
            .withColumn(
                "may_link", meets_threshold(max_overlap, F.col("size"), self._threshold)
            )
        )

    def _sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches):
            shingles = build_shingle_sets(batch["text"], self.shingle_words).to_lists()
            yield batch.select(["node", "size", "copies"]).append_column(
                "shingles", shingles
            )

    def _linked(self, shingle_sets: DataFrame, materialize: Store) -> DataFrame:
        """Return the local `root` and matching row count (`links`) per tile pair and linked node."""
        threshold = self._threshold

        def compare(tile_pair: pa.Table) -> pa.Table:
            return _compare_tiles(tile_pair, threshold)

        return (
            shingle_sets.join(
                build_tile_routes(
                    shingle_sets, threshold, self.shingles_per_tile, materialize
                ),
                "node",
            )
            .withColumn("visited", F.explode("visits"))
            .select(
                F.least("tile", "visited").alias("low"),
                F.greatest("tile", "visited").alias("high"),
                *["tile", "node", "copies", "shingles"],
            )
            .groupBy("low", "high")
            .applyInArrow(compare, "node bigint, root bigint, links bigint")
        )


def _compare_tiles(tile_pair: pa.Table, threshold: Fraction) -> pa.Table:
    shingle_sets = RaggedArray.from_lists(tile_pair["shingles"].combine_chunks())
    tiles = tile_pair["tile"].to_numpy()
    # Similar sets usually share their minimum hash, so this sort places them close together.
    tile_pair = tile_pair.take(
        np.lexsort(
            [
                shingle_sets.lengths(),
                shingle_sets.values[shingle_sets.offsets[:-1]],
                tiles,
            ]
        )
    )
    shingle_sets = RaggedArray.from_lists(tile_pair["shingles"].combine_chunks())
    nodes = tile_pair["node"].to_numpy()
    row_counts = tile_pair["copies"].to_numpy()
    n_left = int((tiles == tiles.min()).sum()) if tiles.min() < tiles.max() else None

    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right in find_similar_pairs(shingle_sets, threshold, n_left):
        np.add.at(link_counts, left, row_counts[right])
        np.add.at(link_counts, right, row_counts[left])
        roots = merge_components(roots, left, right)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _summarize_linked_nodes(
    nodes: DataFrame, local_components: DataFrame, materialize: Store
) -> DataFrame:
    """Return `n_links` and the component's `first` key and id for nodes with duplicates or links."""
    members = materialize(
        nodes.join(
            local_components.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("links"))
        .where(F.col("n_links") > 0)
        .join(
            find_connected_components(local_components.select("node", "root")),
            "node",
            "left",
        )
        .select(
            "node",
            "key",
            "least_id",
            "n_links",
            F.coalesce("root", "node").alias("root"),
        )
    )
    components = materialize(
        members.groupBy("root").agg(
            F.min("key").alias("first"),
            F.min("least_id").alias("component_id"),
            F.count("*").alias("nodes"),
        )
    )
    component_sizes = KeyCounts(components, ["root"], "nodes")
    assignments = join_lookup(members, components, "root", counts=component_sizes)
    return materialize(assignments.select("node", "n_links", "first", "component_id"))


def _build_row_results(
    profiles: DataFrame, nodes: DataFrame, linked_nodes: DataFrame
) -> DataFrame:
    docs = profiles.drop("probe")
    key_counts = KeyCounts(nodes, ["node"], "copies")
    is_empty = F.col("size") == 0
    joined = join_lookup(
        docs.where(~is_empty), linked_nodes, "node", "left", key_counts
    )
    return joined.unionByName(docs.where(is_empty), allowMissingColumns=True).select(
        "key",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "key.doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
        (F.isnull("first") | (F.col("first") == F.col("key"))).alias("is_first"),
    )
