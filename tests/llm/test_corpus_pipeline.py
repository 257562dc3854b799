"""Tests that each pipeline stage removes exactly the content it targets."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import unpack_token_ids, get_reference_token_ids, generate_text
from tests.support import make_arrow_table

SHARED_LINES = "\n".join(generate_text(seed, 20) for seed in (1, 2, 3))
BENCHMARK_ITEM = generate_text(4, 25)


def write_data_folder(path: Path, docs: pa.Table) -> str:
    pq.write_table(docs, path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}), path / "benchmark.parquet"
    )
    return str(path)


def test_pipeline_filters_deduplicates_and_packs_documents(spark, tmp_path):
    texts = {
        1: f"{generate_text(10, 80)}\n{SHARED_LINES}",
        2: f"{SHARED_LINES}\n{generate_text(11, 80)}",
        3: f"{generate_text(10, 80)}\n{SHARED_LINES}",
        4: generate_text(12, 100),
        5: f"{generate_text(12, 100)} and more",
        6: f"{generate_text(13, 80)} {BENCHMARK_ITEM}",
        7: "1234 5678 !!!",
        8: generate_text(14, 3000),
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    chunks = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, make_arrow_table(rows, schema))
    )
    token_ids_by_doc = {}
    for chunk in chunks.orderBy("doc_id", "piece").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            unpack_token_ids(chunk.ids)
        )
    expected_texts = {1: texts[1], 2: generate_text(11, 80), 4: texts[4], 8: texts[8]}
    assert token_ids_by_doc == {
        doc_id: get_reference_token_ids("byte_bpe_50k.json", text, 0)
        for doc_id, text in expected_texts.items()
    }


def test_stages_handle_edge_cases_and_filters_preserve_schema(
    spark, odd_docs, tmp_path
):
    input_dir = write_data_folder(tmp_path, odd_docs.toArrow())
    *filters, (_, pack) = corpus_pipeline.STAGES
    results = [stage(spark, odd_docs, input_dir) for _, stage in filters]
    assert all(result.dtypes == odd_docs.dtypes for result in results)
    assert [result.count() for result in results] == [6, 10, 9, 10]
    assert pack(spark, odd_docs, input_dir).where("piece = 0").count() == 10


def test_empty_input_produces_empty_output(spark, no_docs, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(tmp_path, no_docs.toArrow())
        ).count()
        == 0
    )
