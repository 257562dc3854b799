"""Tests for language identification: held-out accuracy and the effect of each signal."""

import pytest
from pyspark.sql import functions as F

from arrearflow.llm import plans
from arrearflow.llm.language_id import (
    LanguageIdentifier,
    extract_document_evidence,
    extract_page_evidence,
)
from arrearflow.llm.language_model import LanguageModel
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import make_dataframe, collect_sorted_rows

LANGUAGE_SIGNALS_SCHEMA = "key string, text string, declared string, host string"

# Two synthetic languages that differ only in their letters and share one word.
GERMAN = "zug wurz grub " * 5
FRENCH = "ciel fois lien " * 5
EITHER = "taxa"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [(1, f"{GERMAN} zzzzz {EITHER}", "de"), (2, f"{FRENCH} {EITHER}", "fr-CA")]
    return LanguageIdentifier(LanguageModel.fit(documents(spark, rows)))


def test_text_only_accuracy_on_held_out_documents(spark, sample_dir):
    docs = plans.read_corpus_table(spark, sample_dir, "documents")
    is_held_out = F.crc32(F.left("text", F.lit(12))) % 2 == 0
    identifier = LanguageIdentifier(LanguageModel.fit(docs.where(~is_held_out)))
    held_out_df = docs.where(is_held_out).withColumnRenamed("lang", "truth")
    predictions = identifier.identify(
        extract_document_evidence(held_out_df, F.col("truth"))
    ).collect()
    assert (
        sum(row.key == row.language for row in predictions)
        >= 0.98 * len(predictions)
        > 300
    )


def test_returns_one_row_per_sample_document_and_page(spark, sample_dir):
    predictions = plans.identify_languages(spark, sample_dir).collect()
    for table, key in [("documents", "doc_id"), ("pages", "page_id")]:
        table_rows = [row for row in predictions if row[key] is not None]
        assert (
            len(table_rows) == plans.read_corpus_table(spark, sample_dir, table).count()
        )
        assert sum(
            row.language == row.declared_language for row in table_rows
        ) >= 0.98 * len(table_rows)


def test_metadata_decides_language_only_for_ambiguous_text(
    spark, identifier, as_if_large
):
    crawl_rows = [("", GERMAN, "de", "a.one.com"), ("", FRENCH, "fr", "a.two.com")] * 40
    cases = {
        "no evidence": (EITHER, None, None, "und"),
        "unknown declaration": (EITHER, "tlh", "new.org", "und"),
        "declared": (EITHER, "FR_be", None, "fr"),
        "country suffix": (EITHER, None, "new.at", "de"),
        "host": (EITHER, None, "A.two.com.", "fr"),
        "sibling host": (EITHER, None, "b.one.com", "de"),
        "clear text": (FRENCH, "de", "a.one.com", "fr"),
        "foreign script": ("это другой язык", "de", "a.one.com", "und"),
        "no letters": ("12 34 !!", "de", "a.one.com", "und"),
        "no text": (None, "de", "a.one.com", "und"),
    }
    rows = crawl_rows + [(key, *case[:3]) for key, case in cases.items()]
    result_df = identifier.identify(
        make_dataframe(spark, rows, LANGUAGE_SIGNALS_SCHEMA)
    ).where("key <> ''")
    assert dict(collect_sorted_rows(result_df, "key", "language")) == {
        key: case[3] for key, case in cases.items()
    }


def test_ignores_declared_language_when_unreliable_across_corpus(spark, identifier):
    rows = [
        ("", text, code, None) for text in (GERMAN, FRENCH) for code in ("de", "fr")
    ] * 100
    result_df = identifier.identify(
        make_dataframe(
            spark, [*rows, ("asked", EITHER, "fr", None)], LANGUAGE_SIGNALS_SCHEMA
        )
    )
    assert result_df.where("key = 'asked'").first().confidence < 0.6


def test_extracts_page_text_declared_language_and_host(spark):
    pages = [
        (
            1,
            "https://u:p@Www.X.co.uk:80/a",
            '<HTML class="a" LANG=pt-BR><script>x</script>Olá',
        ),
        (
            2,
            "//x.fr?q",
            """<meta content='fr' http-equiv="Content-Language"><!-- y -->Oui""",
        ),
        (3, None, None),
    ]
    evidence = extract_page_evidence(
        make_dataframe(spark, pages, "id int, url string, html string"), F.col("id")
    )
    assert collect_sorted_rows(evidence.withColumn("text", F.trim("text"))) == [
        (1, "Olá", "pt-BR", "Www.X.co.uk"),
        (2, "Oui", "fr", "x.fr"),
        (3, None, None, None),
    ]


def test_filter_drops_unidentified_rows_and_corrects_labels(spark, identifier):
    rows = [
        (1, GERMAN, "de"),
        (1, GERMAN, "de"),
        (1, GERMAN, "fr"),
        (None, FRENCH * 20_000, None),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (2, None, "de"), (3, "", None)])
    )
    identified_df = identifier.keep_identified(docs)
    assert identified_df.dtypes == docs.dtypes
    assert collect_sorted_rows(identified_df, "doc_id", "lang") == [
        (None, "fr"),
        (1, "de"),
        (1, "de"),
        (1, "de"),
    ]


def test_empty_input_or_training_set_returns_no_rows(identifier, no_docs, odd_docs):
    assert identifier.keep_identified(no_docs).count() == 0
    assert (
        LanguageIdentifier(LanguageModel.fit(no_docs)).keep_identified(odd_docs).count()
        == 0
    )
