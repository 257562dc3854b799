"""Language identification that combines each row's text with its metadata.

    P(language | row)  ~  P(text | language) * P(declared | language) * P(language | host)

The host prior is estimated from the host's other rows, with hierarchical smoothing towards the
domain, the top-level domain (suffix) and finally the whole corpus. The reliability of declared
languages is also estimated from the text scores. All of these are grouped sums over every row.
The text likelihood dominates for long texts, while metadata resolves short or mixed-language ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.llm.batches import RaggedArray, slice_by_text_size
from arrearflow.llm.frames import (
    Store,
    join_results,
    bind,
    document_key,
    scratch_tables,
    sanitize_text,
)
from arrearflow.llm.language_model import LanguageModel, parse_language_code
from arrearflow.operators.joins import KeyCounts, join_lookup
from arrearflow.session import checkpoint
from arrearflow.tasks import map_batches

UNDETERMINED = "und"

# Country-code top-level domains in which each language is prevalent.
COUNTRY_SUFFIXES = {
    "de": ("at", "ch", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("be", "ch", "fr", "lu", "mc", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "nl": ("be", "nl"),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Ordered from coarsest to finest.
_HOST_LEVELS = ("suffix", "domain", "host")

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[^.]++))$"
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*\scontent\s*=\s*["']?([\w-]+)""",
)
_NON_PROSE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"


def extract_document_evidence(docs: DataFrame, key: Column) -> DataFrame:
    """Build evidence rows, using the optional `lang` and `source` as declared language and host."""

    def optional_column(name: str) -> Column:
        return (F.col(name) if name in docs.columns else F.lit(None)).cast("string")

    declared = optional_column("lang").alias("declared")
    host = optional_column("source").alias("host")
    return docs.select(key.alias("key"), "text", declared, host)


def extract_page_evidence(pages: DataFrame, key: Column) -> DataFrame:
    """Build evidence rows from the text and declared language in `html` and the host in `url`."""
    declared = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    ]
    return pages.select(
        key.alias("key"),
        F.regexp_replace("html", _NON_PROSE_PATTERN, " ").alias("text"),
        F.coalesce(*declared).alias("declared"),
        F.regexp_extract("url", _HOST_PATTERN, 1).alias("host"),
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier that combines a text model with declared-language and host evidence.

    A row is rejected if its top language has a probability below `min_confidence`, or if its
    fraction of known trigrams is below `min_familiar`, e.g. for a script unseen in training.
    `smoothing` is the weight of the parent group in a group's prior, as a pseudo-count of rows.
    `suffix_odds` multiplies the base prior odds of a language under its country suffixes.
    """

    model: LanguageModel
    min_confidence: float = 0.65
    min_familiar: float = 0.25
    smoothing: float = 10.0
    suffix_odds: float = 20.0

    def identify(self, evidence: DataFrame) -> DataFrame:
        """Predict the language of each row, given `key`, `text`, `declared` and `host` columns.

        Returns `key`, `language` (`und` if rejected), `confidence` and `accepted`, plus
        `text_language` and `declared_language` for comparison.

        Texts that are null, empty or have no letters are rejected, as are all rows if the model has
        no languages. Null or unknown declarations and hosts are ignored. Ties are broken
        alphabetically by language code. Duplicate rows are each counted and returned.
        """
        with scratch_tables(evidence.sparkSession, "languages") as store:
            scored = store(self._scored(evidence))
            return checkpoint(self._decided(self._fused(scored, store)))

    def keep_identified(self, docs: DataFrame) -> DataFrame:
        """Drop rejected documents and set `lang` to the predicted language."""
        predictions = self.identify(
            extract_document_evidence(docs, _evidence_key(docs))
        )
        declared = F.col("key.lang") if "lang" in docs.columns else F.lit(None)
        is_changed = ~F.col("accepted") | ~F.col("language").eqNullSafe(declared)
        changes = checkpoint(
            predictions.where(is_changed)
            .groupBy("key")
            .agg(F.min("language").alias("to"))
        )
        joined, change_col = join_results(docs, changes, _evidence_key(docs))
        new_language = F.col(change_col)["to"]
        language = (
            F.coalesce(new_language, "lang") if "lang" in docs.columns else new_language
        )
        accepted = joined.where(~new_language.eqNullSafe(UNDETERMINED))
        return accepted.withColumn("lang", language).drop(change_col)

    def _scored(self, evidence: DataFrame) -> DataFrame:
        """Score each row, replacing `text` with `belief`, its per-language probabilities."""
        model = self.model

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_by_text_size(batches):
                log_likelihoods, coverage = model.score(batch["text"])
                odds = np.exp(
                    log_likelihoods
                    - log_likelihoods.max(axis=1, keepdims=True, initial=-np.inf)
                )
                probs = (odds / odds.sum(axis=1, keepdims=True)).ravel()
                row_probs = RaggedArray(
                    probs, np.arange(len(batch) + 1) * len(model.languages)
                )
                scored = batch.drop_columns("text").append_column(
                    "belief", row_probs.to_lists()
                )
                yield scored.append_column("familiar", pa.array(coverage))

        host = F.btrim(F.lower(sanitize_text("host")), F.lit(". "))
        domain = F.nullif(F.regexp_extract(host, _DOMAIN_PATTERN, 1), F.lit(""))
        normalized = evidence.select(
            "key",
            sanitize_text(),
            parse_language_code(F.col("declared")).alias("declared"),
            host.alias("host"),
            F.coalesce(domain, host).alias("domain"),
            F.regexp_extract(host, r"\.([^.]++)$", 1).alias("suffix"),
        )
        passthrough_schema = normalized.drop("text").schema.toNullable().toDDL()
        return map_batches(
            normalized,
            score_batches,
            f"{passthrough_schema}, belief array<double>, familiar double",
        )

    def _fused(self, scored: DataFrame, store: Store) -> DataFrame:
        """Add `odds`, the unnormalized posterior of each language given all the evidence."""
        n_languages = len(self.model.languages)
        if not n_languages:
            return scored.withColumn("odds", F.col("belief"))
        votes = F.when(self._is_readable(), F.col("belief")).otherwise(
            F.lit([0.0] * n_languages)
        )
        df = scored.withColumns({"votes": votes, "rows": F.lit(1)})
        vote_sums = F.array(*(F.sum(F.col("votes")[i]) for i in range(n_languages)))
        aggs = vote_sums.alias("votes"), F.sum("rows").alias("rows")

        known_declared = F.when(
            F.col("declared").isin(*self.model.languages), F.col("declared")
        )
        votes_by_declared = {
            row[0]: row.votes for row in df.groupBy(known_declared).agg(*aggs).collect()
        }
        corpus_votes = np.sum(
            [np.ones(n_languages), *votes_by_declared.values()], axis=0
        )

        groups = df
        for depth in reversed(range(len(_HOST_LEVELS))):
            level = _HOST_LEVELS[depth]
            groups = store(groups.groupBy(*_HOST_LEVELS[: depth + 1]).agg(*aggs))
            lookup = groups.select(level, F.col("votes").alias(f"{level}_votes"))
            df = join_lookup(
                df, lookup, level, counts=KeyCounts(groups, [level], "rows")
            )
        context = _multiply_elementwise(
            self._host_prior(corpus_votes),
            self._declaration_likelihood(votes_by_declared),
        )
        return df.withColumn("odds", _multiply_elementwise(F.col("belief"), context))

    def _host_prior(self, corpus_votes: np.ndarray) -> Column:
        """Estimate P(language | host). Each level excludes its child to avoid double counting."""

        def base_odds(language: str, votes: float) -> Column:
            matches_suffix = F.col("suffix").isin(*COUNTRY_SUFFIXES.get(language, ()))
            return F.when(matches_suffix, self.suffix_odds).otherwise(1.0) * votes

        base_prior = _normalize_odds(
            F.array(*map(base_odds, self.model.languages, corpus_votes.tolist()))
        )
        prior = base_prior
        vote_cols = [f"{level}_votes" for level in _HOST_LEVELS] + ["votes"]
        for parent_col, child_col in zip(vote_cols, vote_cols[1:]):
            sibling_votes = F.zip_with(
                parent_col, child_col, lambda a, b: F.greatest(a - b, F.lit(0.0))
            )
            prior = _normalize_odds(
                F.zip_with(sibling_votes, prior, lambda n, p: n + self.smoothing * p)
            )
        return F.when(F.col("host") == "", base_prior).otherwise(prior)

    def _declaration_likelihood(
        self, votes_by_declared: dict[str | None, list[float]]
    ) -> Column:
        """Estimate P(declared | language) for each language, given the row's declaration."""
        languages = self.model.languages
        # The prior assumes that 80% of declarations are reliable and the rest are uniformly random.
        pseudo_counts = self.smoothing * (
            0.8 * np.eye(len(languages)) + 0.2 / len(languages)
        )
        observed = np.array(
            [votes_by_declared.get(code, [0.0] * len(languages)) for code in languages]
        )
        confusion = (pseudo_counts + observed) / (pseudo_counts + observed).sum(axis=0)
        likelihood = F.lit([1.0] * len(languages))
        for code, row in zip(languages, confusion.tolist()):
            likelihood = F.when(F.col("declared") == code, F.lit(row)).otherwise(
                likelihood
            )
        return likelihood

    def _is_readable(self) -> Column:
        return (F.col("familiar") > 0) & (F.col("familiar") >= self.min_familiar)

    def _decided(self, posteriors: DataFrame) -> DataFrame:
        codes = F.lit([*self.model.languages, UNDETERMINED])

        def argmax_language(scores_col: str) -> Column:
            return F.get(
                codes,
                F.array_position(scores_col, F.array_max(scores_col)).cast("int") - 1,
            )

        has_coverage = self._is_readable()
        confidence = F.when(
            has_coverage, F.array_max(_normalize_odds(F.col("odds")))
        ).otherwise(0.0)
        is_accepted = has_coverage & (confidence >= self.min_confidence)
        return posteriors.select(
            "key",
            F.when(is_accepted, argmax_language("odds"))
            .otherwise(UNDETERMINED)
            .alias("language"),
            confidence.alias("confidence"),
            is_accepted.alias("accepted"),
            F.when(has_coverage, argmax_language("belief")).alias("text_language"),
            F.col("declared").alias("declared_language"),
        )


def _evidence_key(docs: DataFrame) -> Column:
    """Build a join key that rows share only if their evidence is identical."""
    metadata_cols = [name for name in ("lang", "source") if name in docs.columns]
    return F.struct(document_key().alias("document"), *metadata_cols)


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _normalize_odds(odds: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return bind(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return bind(odds, normalize)
