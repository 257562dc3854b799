"""Tests that shards have balanced row counts and each slice preserves the source distribution."""

import zlib
from collections import Counter

import pyarrow.parquet as pq

from arrearflow.llm import plans
from arrearflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows


def assert_balanced_and_contiguous(assignments, n_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (s, slot) for s in range(n_shards) for slot in range(sizes[s])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1


def test_sample_shards_are_complete_and_balanced(spark, sample_dir, sample_documents):
    result = (
        plans.assign_stratified_shards(spark, sample_dir).orderBy("doc_id").collect()
    )
    assert [(*row[:4], row.grown_shard) for row in result] == [
        (
            row["doc_id"],
            len(text := row["text"].encode()) + 1,
            zlib.crc32(text),
            "rows",
            None,
        )
        for row in sample_documents
    ]
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in result], 8)


def test_shards_are_stratified_regardless_of_partitioning(spark, as_if_large, tmp_path):
    sources = ["hot"] * 601 + ["warm"] * 250 + [None] * 100 + ["rare"] * 14
    docs = documents(
        spark, [(doc_id, "same", "en", name) for doc_id, name in enumerate(sources)]
    )
    sharded_df = assign_shards(docs, 7)
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "source", "doc_id")
    assert_balanced_and_contiguous([assignment[:2] for assignment in assignments], 7)
    for shard in range(7):
        shard_sources = [
            source
            for assigned_shard, _, source, _ in assignments
            if assigned_shard == shard
        ]
        for prefix in (shard_sources, shard_sources[:40]):
            for source, total in Counter(sources).items():
                assert (
                    abs(prefix.count(source) - total * len(prefix) / len(sources)) < 2
                )

    resharded_df = assign_shards(docs.repartition(5), 7)
    assert (
        collect_sorted_rows(resharded_df, "shard", "slot", "source", "doc_id")
        == assignments
    )
    assert (
        collect_sorted_rows(
            assign_shards(docs, 7, seed=1), "shard", "slot", "source", "doc_id"
        )
        != assignments
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    stored_ids = [pq.ParquetFile(path).read()["doc_id"].to_pylist() for path in files]
    assert sum(stored_ids, []) == [assignment[-1] for assignment in assignments]


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [
        (doc_id, "", "en", f"s{doc_id}" if doc_id < 200 else "big")
        for doc_id in range(800)
    ]
    small_sources_df = assign_shards(documents(spark, rows), 4).where("source <> 'big'")
    assert all(
        30 <= count <= 70
        for _, count in collect_sorted_rows(small_sources_df.groupBy("shard").count())
    )


def test_edge_case_rows_keep_columns_and_get_unique_slots(odd_docs):
    sharded_df = assign_shards(odd_docs, 16)
    assert sharded_df.columns == odd_docs.columns
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == collect_sorted_rows(
        odd_docs, "doc_id", "text"
    )
    assert_balanced_and_contiguous(collect_sorted_rows(sharded_df, "shard", "slot"), 16)


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs, 8).count() == 0
