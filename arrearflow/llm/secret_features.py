"""Features for classifying secret candidates, as SQL expressions.

The input columns are the `candidate` itself, the text `before` and `after` it, and a `path`.
"""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The dictionary stores character n-grams of this length, so it also matches concatenated words.
NGRAM_LENGTH = 4
_NGRAM_PATTERN = f"(?=([a-z]{{{NGRAM_LENGTH}}}))"

# Words common in placeholders and identifiers; their n-grams are always in the dictionary.
SEED_WORDS = """
    access admin change client config default dummy environ example here insert name password
    placeholder private redacted replace sample secret string test token user value your""".split()

# Context keywords that indicate a credential, a public identifier or an example.
_CREDENTIAL_WORDS = (
    "api.?key|access.?key|auth|bearer|credential|passw|private|pwd|secret|token"
)
_IDENTIFIER_WORDS = (
    r"checksum|commit|digest|etag|hash|integrity|md5|revision|sha-?\d|uuid|_id\b"
)
_EXAMPLE_WORDS = "dummy|example|fake|placeholder|sample"

# Path patterns for config files, and for tests, documentation and generated files.
_SETTINGS_PATHS = (
    r"\.(env|ini|pem|properties|toml|ya?ml)\b|config|credential|deploy|secret|setting"
)
_HARMLESS_PATHS = (
    r"(^|[/_.-])(docs?|examples?|fixtures?|lock|md|min|readme|sum|tests?)([/_.-]|$)"
)

# Prefixes of common providers' API keys, JWTs and PEM blocks.
_ISSUER_PREFIXES = (
    "AKIA|ASIA|AIza|eyJ|gh[opsur]_|github_pat_|glpat-|hf_|npm_|[sr]k[-_]|xox.-|-----"
)


def features(dictionary: Collection[str]) -> dict[str, Column]:
    """Return the feature columns keyed by name. Feature values are never null."""
    candidate = F.col("candidate")
    length = F.length("candidate")
    before, after, path = (
        F.lower(F.coalesce(name, F.lit(""))) for name in ("before", "after", "path")
    )
    # Up to two words preceding the candidate on the same line.
    preceding_words = F.regexp_extract(before, r"((?:[\w.-]++[^\w\n]*+){0,2})\z", 1)
    char_classes = string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "9" * 10
    shape = F.regexp_replace(F.translate(candidate, *char_classes), "[^aA9]", "_")

    def match_rate(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    return {
        "length": length,
        "digit_share": match_rate(shape, "9"),
        "capital_share": match_rate(shape, "A"),
        "symbol_share": match_rate(shape, "_"),
        "is_hexadecimal": candidate.rlike(r"^[0-9a-fA-F]+\z"),
        "has_issuer_prefix": candidate.rlike(f"^({_ISSUER_PREFIXES})"),
        "class_changes": match_rate(shape, r"(.)(?!\1)"),
        "digit_letter_changes": match_rate(shape, "9(?=[aA])|[aA](?=9)"),
        "case_changes": match_rate(shape, "a(?=A)|A(?=a)"),
        "repeats": match_rate(candidate, r"(.)(?=\1)"),
        "variety": F.size(F.array_distinct(F.split(candidate, "")))
        / F.least(length, F.lit(64)),
        "dictionary_coverage": _dictionary_coverage(dictionary),
        "in_settings_path": path.rlike(_SETTINGS_PATHS),
        "in_harmless_path": path.rlike(_HARMLESS_PATHS),
        "is_assigned": before.rlike(r"""[=:]\s*["']?\z"""),
        "is_quoted": before.rlike(r"""["']\z""") & after.rlike("""^["']"""),
        "is_url_password": before.rlike(r"://[^\s/:]*:\z") & after.startswith("@"),
        "after_credential_word": preceding_words.rlike(_CREDENTIAL_WORDS),
        "after_identifier_word": preceding_words.rlike(_IDENTIFIER_WORDS),
        "near_example_word": F.concat_ws(
            " ", preceding_words, F.lower(candidate)
        ).rlike(_EXAMPLE_WORDS),
    }


def learn_dictionary(findings: DataFrame, size: int) -> frozenset[str]:
    """Return the `size` most frequent n-grams in the findings' context, plus the seed n-grams."""
    ngrams = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "before", "after")), F.lit(_NGRAM_PATTERN), 1
    )
    ngram_counts = (
        findings.select(F.explode(ngrams).alias("run")).groupBy("run").count()
    )
    top_ngrams = (
        ngram_counts.where(F.col("count") > 2)
        .orderBy(F.desc("count"), "run")
        .limit(size)
    )
    seed_ngrams = {
        word[start : start + NGRAM_LENGTH]
        for word in SEED_WORDS
        for start in range(len(word) - NGRAM_LENGTH + 1)
    }
    return frozenset(seed_ngrams | {row.run for row in top_ngrams.collect()})


def _dictionary_coverage(dictionary: Collection[str]) -> Column:
    """Return the fraction of a candidate's character n-grams that are in the dictionary."""
    # A SQL string sends thousands of literals to the JVM in one call. Spark turns them into a set.
    in_list = ", ".join(f"'{ngram}'" for ngram in sorted(dictionary) if ngram.isalpha())
    ngrams_sql = f"regexp_extract_all(lower(candidate), '{_NGRAM_PATTERN}', 1)"
    n_matches = F.expr(f"size(filter({ngrams_sql}, run -> run IN ({in_list})))")
    return n_matches / F.greatest(F.length("candidate") - (NGRAM_LENGTH - 1), F.lit(1))
