"""Tests for the secret scanner. All credentials are fake test data from a seeded generator."""

import hashlib
import string
from random import Random

import pytest
from pyspark.sql import functions as F

from arrearflow.llm.forest import Forest
from arrearflow.llm.secret_features import features
from arrearflow.llm.secret_scan import SecretScanner, find_candidates
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


def random_string(seed, alphabet=string.ascii_letters + string.digits, length=32):
    return "".join(Random(seed).choices(alphabet, k=length))


def generate_labeled_findings(seeds):
    """Yield positive/negative pairs that differ in one respect: context, path or candidate."""
    for seed in seeds:
        digest = random_string(seed, "0123456789abcdef", 40)
        prefix = generate_text(seed, 4)
        yield digest, f'{prefix} token = "', '" end', "src/a.py", True
        yield digest, f'{prefix} commit = "', '" end', "src/a.py", False
        yield random_string(seed), f"{prefix} api_key: ", "", ".env", True
        yield random_string(seed), f"{prefix} api_key: ", "", "docs/guide.md", False
        yield f"insert_your_token_here_{seed}", f'{prefix} token = "', '" end', "src/a.py", False


@pytest.fixture(scope="module")
def scanner(spark):
    invalid_rows = [
        (None, None, None, None, True),
        ("", "", "", "", False),
        ("x", "", "", "", None),
    ]
    return SecretScanner.fit(
        make_dataframe(
            spark,
            [*generate_labeled_findings(range(60)), *invalid_rows],
            FINDINGS_SCHEMA,
        )
    )


def test_accuracy_on_held_out_findings(spark, scanner):
    scored = scanner.score(
        make_dataframe(
            spark, list(generate_labeled_findings(range(100, 160))), FINDINGS_SCHEMA
        )
    ).collect()
    assert sum((row.score >= 0.5) == row.is_secret for row in scored) >= 0.98 * len(
        scored
    )


def test_finds_candidates_with_start_offsets(spark):
    key = f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(1)}\n{random_string(2)}=\n-----END RSA PRIVATE KEY-----"
    expected = [
        "s3cr!t-pw",
        "hunter2",
        f"{random_string(3)}==",
        key,
        "eyJa.eyJb.c-d",
        "p4ss.word!",
    ]
    text = (
        "😀 pwd='{}' at db://me:{}@host, {} and\n{} or {} PASS={} but no internationalization, "
        "see: something at https://host.org/a"
    ).format(*expected)
    candidates_df = find_candidates(documents(spark, [(1, text)]))
    assert collect_sorted_rows(candidates_df, "start", "candidate") == [
        (text.index(candidate), candidate) for candidate in expected
    ]


def test_features_match_hand_computed_values(spark):
    finding = make_dataframe(
        spark,
        [("yourAB12", 'x secret: "', '"', "a/tests/b.ini", True)],
        FINDINGS_SCHEMA,
    )
    values = finding.withColumns(features({"your"})).first()
    assert (values.length, values.class_changes, values.dictionary_coverage) == (
        8,
        3 / 8,
        1 / 5,
    )
    assert (
        values.in_harmless_path
        and values.in_settings_path
        and values.after_credential_word
    )
    assert values.is_assigned and values.is_quoted and not values.after_identifier_word


def test_scans_edge_case_rows_without_python_udfs(spark, scanner, odd_docs):
    secret = random_string(7, "0123456789abcdef", 40)
    text = (
        f'{generate_text(1, 50_000)} commit = "{secret[::-1]}" and token = "{secret}"'
    )
    docs_with_secrets = with_clashing_columns(
        documents(spark, [(9, text), (9, text), (None, text)])
    )
    findings_df = scanner.scan(odd_docs.union(docs_with_secrets), path="source")
    fingerprint = hashlib.sha256(secret.encode()).hexdigest()
    assert collect_sorted_rows(findings_df.drop("score")) == [
        (doc_id, text.index(secret), 40, secret[:4], fingerprint)
        for doc_id in (None, 9)
    ]
    assert not any(
        keyword in get_physical_plan(findings_df)
        for keyword in ("Python", "InArrow", "Pandas", "UDF")
    )


def test_scan_accepts_empty_input_but_fit_rejects_it(spark, scanner, no_docs):
    assert scanner.scan(no_docs).count() == 0
    with pytest.raises(ValueError, match="both secrets and false alarms"):
        SecretScanner.fit(make_dataframe(spark, [], FINDINGS_SCHEMA))


def test_forest_learns_xor_feature_interaction(spark):
    grid = spark.range(400).selectExpr("id % 20 / 1e5 AS x", "id div 20 - 10 AS y")
    training_df = grid.withColumn("label", (F.col("x") < 7e-5) != (F.col("y") < -3))
    forest = Forest.fit(training_df, ["x", "y"], "label", n_trees=9)
    assert len(set(forest.trees)) > 1
    assert training_df.where((forest.vote_share() > 0.5) != F.col("label")).count() == 0
