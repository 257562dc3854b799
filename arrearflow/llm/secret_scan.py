"""Detect credentials in documents, using a random forest to filter out false positives.

High-recall patterns extract candidates: long tokens that are not plain words, assigned values,
passwords in URLs and private key blocks. A forest trained on reviewed findings then classifies
each one (see `secret_features`). Everything runs as SQL expressions, with no Python on executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearflow.functions.evaluation import with_pushdown_barrier
from arrearflow.llm.forest import Forest
from arrearflow.llm.frames import bind, bounded_sample, document_key
from arrearflow.llm.secret_features import features, learn_dictionary
from arrearflow.session import checkpoint

MAX_TRAINING_FINDINGS = 20_000
DICTIONARY_SIZE = 2000
CONTEXT_CHARS = 60

_TOKEN = r"[\w+/-]"
_KEY_HEADER = "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"

# If several patterns match at the same position, the first takes precedence.
CANDIDATE_PATTERNS = {
    "private key": rf"{_KEY_HEADER}[\w+/=:,\s\\-]{{0,20000}}?-----END [A-Z ]++-----",
    "private key that is cut off": rf"{_KEY_HEADER}[\w+/=\r\n]*+",
    "web token": r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]++",
    "password in a URL": r"(?<=:)(?<=://[\w.%-]{0,64}:)[^\s/@]{3,}+(?=@)",
    "quoted value": r"""(?<=["'])(?<=[=:] {0,4}["'])[^\s"']{6,}+(?=["'])""",
    "bare value that is no word or URL": (
        r"(?<=[= ])(?<== {0,4}|: {1,4})(?![\w+]++://)(?=\p{L}*+[0-9_!@#$%^&*+])"
        r"""[^\s"'`,;<>()]{8,}+"""
    ),
    "long token that is no word": (
        rf"(?<!{_TOKEN})(?={_TOKEN}{{16}})(?![A-Z]?[a-z]++(?!{_TOKEN})|//)"
        rf"""{_TOKEN}++(?:={{1,2}}+(?![\w"']))?"""
    ),
}
_CANDIDATE = "|".join(CANDIDATE_PATTERNS.values())

_FINDING_COLUMNS = ("candidate", "before", "after", "path")


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Extract all secret candidates from the full texts, in the format used for review.

    Each row has `doc_id`, `start` (0-based code point offset), `candidate`, the text `before` and
    `after` it, and `path`, read from the column named by the `path` argument if given.
    """
    path_col = (F.col(path) if path else F.lit(None)).cast("string").alias("path")
    matches = docs.select(
        document_key().alias("key"), path_col, F.inline(_extract_matches(F.col("text")))
    )
    window = Window.partitionBy("key", "path").orderBy("number")
    end = F.sum(F.col("skipped") + F.length("candidate")).over(window)
    start = (end - F.length("candidate")).alias("start")
    return matches.distinct().select("key.doc_id", start, *_FINDING_COLUMNS)


@dataclass(frozen=True)
class SecretScanner:
    """A random forest secret classifier and the n-gram dictionary used to compute its features."""

    forest: Forest
    dictionary: frozenset[str]

    @classmethod
    def fit(
        cls, findings: DataFrame, max_samples: int = MAX_TRAINING_FINDINGS
    ) -> SecretScanner:
        """Train on up to `max_samples` labelled rows in the `find_candidates` format.

        The label is the boolean `is_secret` column. Rows without a label or a candidate are
        ignored, and both classes must be present.
        """
        labelled = findings.where(
            F.col("is_secret").isNotNull() & (F.col("candidate") != "")
        )
        labelled = labelled.select(*_FINDING_COLUMNS, "is_secret")
        sample = checkpoint(bounded_sample(labelled, max_samples, *_FINDING_COLUMNS))
        if sample.select("is_secret").distinct().count() < 2:
            raise ValueError("the findings must include both secrets and false alarms")
        dictionary = learn_dictionary(sample, DICTIONARY_SIZE)
        feature_cols = features(dictionary)
        examples = checkpoint(
            sample.withColumns(feature_cols).select(*feature_cols, "is_secret")
        )
        return cls(Forest.fit(examples, list(feature_cols), "is_secret"), dictionary)

    def score(self, findings: DataFrame) -> DataFrame:
        """Add `score`, the fraction of trees that classify a non-empty `candidate` as a secret."""
        feature_cols = features(self.dictionary)
        feature_struct = F.struct(
            *(value.alias(name) for name, value in feature_cols.items())
        )
        featurized = findings.select(
            F.struct("*").alias("row"), F.inline(F.array(feature_struct))
        )
        scored = featurized.select(
            "row", with_pushdown_barrier(self.forest.vote_share()).alias("score")
        )
        return scored.select(
            F.inline(F.array(F.col("row").withField("score", F.col("score"))))
        )

    def scan(
        self, docs: DataFrame, path: str | None = None, min_score: float = 0.5
    ) -> DataFrame:
        """Return one row per secret: `doc_id`, `start`, `length`, `score`, `hint`, `fingerprint`.

        The secret itself is omitted. The hint is a short prefix, and the fingerprint is its
        SHA-256 hash, which can be used to group leaks of the same secret.

        Null or empty texts have no findings, null paths match no path feature, and null ids are
        preserved. Duplicate rows are reported once. The `min_score` threshold is inclusive.
        """
        length = F.length("candidate")
        return (
            self.score(find_candidates(docs, path))
            .where(F.col("score") >= min_score)
            .select(
                "doc_id",
                "start",
                length.alias("length"),
                "score",
                F.left("candidate", F.least(F.lit(4), (length / 8).cast("int"))).alias(
                    "hint"
                ),
                F.sha2("candidate", 256).alias("fingerprint"),
            )
        )


def _extract_matches(text: Column) -> Column:
    """Extract each candidate with its index (`number`), context and preceding gap (`skipped`)."""

    def build_matches(candidates: Column, gaps: Column) -> Column:
        def build_match(candidate: Column, index: Column) -> Column:
            context_chars = F.lit(CONTEXT_CHARS)
            leading = F.concat_ws("", F.get(candidates, index - 1), gaps[index])
            trailing = F.concat_ws("", gaps[index + 1], F.get(candidates, index + 1))
            return F.struct(
                index.alias("number"),
                F.length(gaps[index]).alias("skipped"),
                candidate.alias("candidate"),
                F.right(leading, context_chars).alias("before"),
                F.left(trailing, context_chars).alias("after"),
            )

        return F.transform(candidates, build_match)

    def add_context(candidates: Column) -> Column:
        matches = bind(
            F.split(text, _CANDIDATE), lambda gaps: build_matches(candidates, gaps)
        )
        return F.when(F.size(candidates) > 0, matches)

    return bind(F.regexp_extract_all(text, F.lit(_CANDIDATE), 0), add_context)
