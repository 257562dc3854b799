"""Tests for line deduplication against a sequential reference implementation."""

from random import Random

from arrearflow.llm import plans
from arrearflow.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows


def deduplicate_lines_sequentially(rows):
    seen, cleaned = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[index].strip() for index in indices)
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        cleaned.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return cleaned


def test_removes_duplicate_windows_as_merged_spans(spark):
    texts = [
        "a\nb\nc\nd",
        "x\n a\r\nb\n\nc\nd\ny\nb\nc\nd",
        "a\nb\nz\nc\nd",
        "b\nc\nd",
        "a\nb",
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert collect_sorted_rows(
        remove_repeated_lines(docs), "doc_id", "text", "removed_spans"
    ) == [
        (0, texts[0], []),
        (1, "x\ny", [(1, 5), (7, 9)]),
        (2, texts[2], []),
        (3, "", [(0, 2)]),
        (4, texts[4], []),
    ]
    assert collect_sorted_rows(drop_repeated_lines(docs), "doc_id") == [
        (0,),
        (1,),
        (2,),
        (4,),
    ]


def test_sample_matches_sequential_reference(spark, sample_dir, sample_documents):
    expected = deduplicate_lines_sequentially(
        (row["doc_id"], row["text"]) for row in sample_documents
    )
    result_df = plans.deduplicate_lines(spark, sample_dir)
    assert (
        collect_sorted_rows(result_df, "doc_id", "text", "n_removed_lines") == expected
    )


def test_skewed_random_input_matches_sequential_reference(spark, as_if_large):
    rng = Random(0)
    lines = [*"abcdefghijkl", "", " ", "a ", "ab", "bc"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(15))) for _ in range(300)]
    rows = list(
        enumerate(text + "\nhot\nhot\nhot\nhot" * (len(text) % 2) for text in texts)
    )
    result_df = remove_repeated_lines(documents(spark, rows).repartition(3))
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_removed_lines"
    ) == deduplicate_lines_sequentially(rows)


def test_null_ids_sort_first_and_duplicate_rows_count_as_one_document(spark):
    rows = [(1, "a\nb\nc"), (None, "a\nb\nc"), (2, "d\ne\nf"), (2, "d\ne\nf")]
    assert collect_sorted_rows(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
    ) == [
        (None, "a\nb\nc"),
        (1, ""),
        *rows[2:],
    ]


def test_edge_case_rows_and_empty_input_are_unchanged(odd_docs, no_docs):
    deduplicated_df = drop_repeated_lines(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text"
    ) == collect_sorted_rows(odd_docs, "doc_id", "text")
    assert remove_repeated_lines(no_docs).count() == 0
