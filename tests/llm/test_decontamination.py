"""Tests that verbatim and reparameterised benchmark items are detected without false positives."""

import re

import pyarrow.parquet as pq
import pytest

from arrearflow.llm import plans
from arrearflow.llm.decontamination import Decontaminator
from arrearflow.llm.templates import TokenKind, tokenize_with_kinds
from tests.llm.corpus import documents, generate_text
from tests.support import make_dataframe, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"

# A synthetic question written for these tests.
QUESTION_TEMPLATE = (
    "{0} walks {1} {2} along the river and meets {3} near the old mill. Then {4} turns back for "
    "{5} {6} while {7} keeps going. How far from home is {8} at the end?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Ada", 12, "km", "Ben", "Ada", 3.5, "km", "Ben", "Ada"
)
SHORT_BENCHMARK_ITEM = "name the largest inland lake"


@pytest.fixture
def benchmark(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, SHORT_BENCHMARK_ITEM),
        (3, "yes or no"),
        (4, None),
        (5, ""),
    ]
    return make_dataframe(
        spark, [*items, (None, generate_text(50, 60))], BENCHMARK_SCHEMA
    )


def test_tokenizer_classifies_tokens():
    tokens = tokenize_with_kinds("The ＴＷＯ bags of Zoë weigh 1,200.5kg, or $3.")
    assert [word if kind is TokenKind.WORD else kind.name for word, kind in tokens] == (
        "the NUMBER bags of NAME weigh NUMBER UNIT or UNIT NUMBER".split()
    )


def test_flags_only_matching_benchmark_variants(spark, benchmark, as_if_large):
    first_variant = QUESTION_TEMPLATE.format(
        "Cy", "nine", "miles", "Di", "Cy", 2, "miles", "Di", "Cy"
    )
    second_variant = QUESTION_TEMPLATE.format(
        "Ed", 4, "m", "Flo", "Ed", 4, "m", "Flo", "Ed"
    )
    cases = [
        (BENCHMARK_ITEM, True, False),
        (BENCHMARK_ITEM.upper().replace(" ", "\n"), True, False),
        (re.sub(r"[?]|\. ", " ", BENCHMARK_ITEM.lower()), True, False),
        (first_variant, True, True),
        (f"{first_variant} {second_variant}", True, True),
        (first_variant.replace("the old mill", "a very new bridge"), True, True),
        (
            QUESTION_TEMPLATE.format(
                "Cy", 9, "miles", "Di", "Ed", 2, "kg", "Flo", "Gus"
            ),
            False,
            False,
        ),
        (
            QUESTION_TEMPLATE.format("Cy", 9, "km", "Cy", "Cy", 2, "km", "Cy", "Cy"),
            False,
            False,
        ),
        (" ".join(generate_text(50, 60).split()[20:33]), True, False),
        (" ".join(generate_text(50, 60).split()[20:32]), False, False),
        (SHORT_BENCHMARK_ITEM.title(), True, False),
        ("name the largest inland sea, yes or no", False, False),
    ]
    rows = [
        (n, f"{generate_text(n, 20)} {case[0]} {generate_text(-n, 9)}")
        for n, case in enumerate(cases)
    ]
    flagged_df = Decontaminator().flag(documents(spark, rows), benchmark)
    assert collect_sorted_rows(
        flagged_df, "doc_id", "contaminated", "reparameterised"
    ) == [(n, *case[1:]) for n, case in enumerate(cases)]


def test_sample_flags_match_brute_force_ngram_search(
    spark, sample_dir, sample_documents
):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    expected = [
        (row["doc_id"], bool(extract_ngrams(row["text"]) & benchmark_ngrams))
        for row in sample_documents
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    flagged_df = plans.flag_contaminated_documents(spark, sample_dir)
    assert collect_sorted_rows(flagged_df, "doc_id", "contaminated") == expected


def test_edge_case_rows_are_checked_independently_on_full_text(spark, odd_docs):
    items = [
        (1, generate_text(1, 30)),
        (2, generate_text(2, 30)),
        (3, f"{generate_text(6098, 10)} {generate_text(6099, 10)}"),
    ]
    clean_df = Decontaminator().drop_contaminated(
        odd_docs, make_dataframe(spark, items, BENCHMARK_SCHEMA)
    )
    assert clean_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "lang") == [
        *[(None, None), (-7, "xx"), (1, "en"), (2, None), (3, "en"), (5, "de")]
    ]


def test_handles_empty_benchmark_or_documents(spark, odd_docs, no_docs, benchmark):
    flagged_df = Decontaminator().flag(
        odd_docs, make_dataframe(spark, [], BENCHMARK_SCHEMA)
    )
    assert (
        collect_sorted_rows(flagged_df, "contaminated", "coverage")
        == [(False, 0.0)] * odd_docs.count()
    )
    assert Decontaminator().flag(no_docs, benchmark).count() == 0
