"""Per-language text likelihoods using naive Bayes over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.llm.batches import RaggedArray, slice_by_text_size
from arrearflow.llm.frames import deterministic_uniform, sanitize_text
from arrearflow.tasks import map_batches

ROWS_PER_LANGUAGE = 1000

# The model is shipped to every task; together these limits cap its size at 64 MB.
MAX_LANGUAGES, BUCKET_BITS = 128, 17

_SMOOTHING = 0.1

# Each letter appears in three trigrams, so an unscaled sum would triple-count it.
_OVERLAP = 3

# Preserves lowercase ASCII letters and non-ASCII bytes, and maps all other bytes to a space.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20 for byte in range(256)
)


def parse_language_code(tag: Column) -> Column:
    """Extract the primary subtag, e.g. `pt` from `pt-BR`, or null if no language is specified."""
    code = F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1))
    return F.when(~code.isin("", "und"), code)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language log-probabilities of trigram buckets, and a mask of those seen in training."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    is_seen: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        label_col: str = "lang",
        rows_per_language: int = ROWS_PER_LANGUAGE,
    ) -> LanguageModel:
        """Train on the full `text` of about `rows_per_language` sampled rows per label.

        Rows missing a label or text are ignored. If no rows remain, the model has no languages.
        """
        examples = labelled.select(
            parse_language_code(F.col(label_col)).alias("language"), "text"
        ).dropna()
        row_counts = dict(examples.groupBy("language").count().take(MAX_LANGUAGES + 1))
        if len(row_counts) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        languages = tuple(sorted(row_counts))
        counts = np.zeros((len(languages), 2**BUCKET_BITS))
        if languages:
            language_index = (
                F.array_position(F.lit(list(languages)), F.col("language")).cast("int")
                - 1
            )
            sample_fractions = F.lit(
                [rows_per_language / row_counts[language] for language in languages]
            )
            trigram_counts = (
                examples.where(
                    deterministic_uniform("text") < sample_fractions[language_index]
                )
                .select(language_index.alias("number"), sanitize_text())
                .transform(map_batches, _count_trigrams, "cell bigint, count bigint")
                .groupBy("cell")
                .agg(F.sum("count").alias("count"))
                .toArrow()
            )
            counts.flat[trigram_counts["cell"].to_numpy()] = trigram_counts[
                "count"
            ].to_numpy()
        is_seen = counts.any(axis=0)
        totals = counts.sum(axis=1, keepdims=True) + _SMOOTHING * (is_seen.sum() + 1)
        # Zero out trigrams unseen in training so that they do not favour any language.
        log_probabilities = np.where(is_seen, np.log((counts + _SMOOTHING) / totals), 0)
        return cls(languages, log_probabilities.astype(np.float32), is_seen)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language log-likelihoods and its fraction of known trigrams."""
        buckets, offsets = _hash_trigrams(texts)
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        for i, log_probs in enumerate(self.log_probabilities):
            log_likelihoods[:, i] = (
                RaggedArray(log_probs.take(buckets), offsets).sums() / _OVERLAP
            )
        seen = RaggedArray(self.is_seen.take(buckets), offsets)
        return log_likelihoods, seen.sums() / np.maximum(seen.lengths(), 1)


def _hash_trigrams(texts: pa.Array) -> RaggedArray:
    """For each text, return the hash bucket of every byte trigram centred on a letter."""
    lower = pc.utf8_lower(texts).cast(pa.large_string())
    space, empty = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    data, offsets = RaggedArray.from_bytes(
        pc.binary_join_element_wise(space, lower, space, empty)
    )
    letters = np.frombuffer(
        data.tobytes().translate(_LETTER_TRANSLATION_TABLE), np.uint8
    )
    letters_u32 = letters.astype(np.uint32)
    hashes = (
        letters_u32[:-2] << 16 | letters_u32[1:-1] << 8 | letters_u32[2:]
    ) * np.uint32(0x9E3779B1)
    buckets = RaggedArray(hashes >> (32 - BUCKET_BITS), offsets).where(
        letters[1:-1] != 0x20
    )
    return RaggedArray(buckets.values.astype(np.intp), buckets.offsets)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_size(batches):
        trigrams = _hash_trigrams(batch["text"])
        language_indices = (
            batch["number"].to_numpy().astype(np.int64)[trigrams.owners()]
        )
        flat_indices, counts = np.unique(
            language_indices << BUCKET_BITS | trigrams.values, return_counts=True
        )
        yield pa.record_batch({"cell": flat_indices, "count": counts})
