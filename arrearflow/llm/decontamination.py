"""Detect benchmark items in documents, including variants with different numbers, names or units.

Items and documents are split into sliding token windows, both verbatim and as templates
(see `templates`), and joined on the window hashes. A template match counts only if its slots are
substituted consistently: every occurrence of a name must have the same replacement.

Nearly all corpus windows have no match. A size-bounded Bloom filter of the benchmark hashes drops
them before the shuffle, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.llm.batches import RaggedArray, slice_by_text_size
from arrearflow.llm.frames import (
    KEY_TYPE,
    join_results,
    document_key,
    scratch_tables,
    sanitize_text,
)
from arrearflow.llm.templates import (
    KIND_MASK,
    TokenKind,
    as_template,
    as_written,
    token_hashes,
)
from arrearflow.llm.words import iter_ngram_hashes
from arrearflow.operators.joins import join_lookup
from arrearflow.session import checkpoint
from arrearflow.tasks import map_batches

# Bloom filter size: bits per benchmark window, capped at 16 MB in total.
_BITS_PER_WINDOW, _MOST_BITS = 1024, 2**27

_WINDOW_SCHEMA = f"""
    key {KEY_TYPE}, n_tokens bigint, position bigint, hash bigint, is_template boolean,
    tokens array<bigint>"""


@dataclass(frozen=True)
class Decontaminator:
    """Detects benchmark contamination using configurable overlap thresholds.

    A document contains an item if its matching windows of `window` tokens cover at least
    `min_tokens` of the item's tokens, or the fraction `min_coverage` of them. Items shorter than a
    window are matched whole, unless they have fewer than `min_words` tokens and would match
    everywhere. For the same reason, a template window needs `min_words` non-slot tokens. Within
    one alignment, at most the fraction `max_conflicts` of slot substitutions may conflict.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_words: int = 4
    max_conflicts: float = 0.1

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document and matched `item_id`.

        `benchmark` needs `item_id` and `text` columns. Each output row has the document's `key`,
        the item's `matched_tokens` and `coverage`, and `reparameterised`, which is true if any
        slot value differs from the item's.
        """
        items = benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
        with scratch_tables(docs.sparkSession, "decontamination") as store:
            item_windows = store(self._item_windows(items))
            counts_by_length = dict(
                item_windows.groupBy(F.size("item_tokens")).count().collect()
            )
            bloom_filter = _BloomFilter.of(item_windows, sum(counts_by_length.values()))
            doc_windows = store(
                _extract_windows(docs, counts_by_length.keys(), bloom_filter.passing)
            )
            return checkpoint(
                self._judged(
                    join_lookup(doc_windows, item_windows, ["hash", "is_template"])
                )
            )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated`, `n_items`, max `coverage` and `reparameterised` per row.

        Documents and items with null or empty text never match. Rows with null or duplicate ids
        are evaluated on their own text, and duplicate items count once. An empty benchmark leaves
        all documents uncontaminated, and empty `docs` returns no rows.
        """
        doc_stats = (
            self.matches(docs, benchmark)
            .groupBy("key")
            .agg(
                F.count("*").alias("n_items"),
                F.max("coverage").alias("coverage"),
                F.max("reparameterised").alias("reparameterised"),
            )
        )
        keys = docs.select(document_key().alias("key"))
        return keys.join(checkpoint(doc_stats), "key", "left").select(
            "key.doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            F.zeroifnull("coverage").alias("coverage"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop the rows that `flag` marks as contaminated, leaving the rest unchanged."""
        contaminated_keys = checkpoint(
            self.matches(docs, benchmark).select("key").distinct()
        )
        joined, match_col = join_results(docs, contaminated_keys, document_key())
        return joined.where(F.isnull(match_col)).drop(match_col)

    def _item_windows(self, items: DataFrame) -> DataFrame:
        lengths = range(min(self.min_words, self.window), self.window + 1)
        n_words = F.size(
            F.filter("tokens", lambda token: token.bitwiseAND(KIND_MASK) == 0)
        )
        return (
            _extract_windows(items, lengths, lambda hashes: np.arange(len(hashes)))
            .where(F.size("tokens") == F.least("n_tokens", F.lit(self.window)))
            .where(~F.col("is_template") | (n_words >= self.min_words))
            .select(
                "hash",
                "is_template",
                F.col("key").alias("item"),
                F.col("n_tokens").alias("item_length"),
                F.col("position").alias("item_position"),
                F.col("tokens").alias("item_tokens"),
            )
        )

    def _judged(self, window_matches: DataFrame) -> DataFrame:
        """Aggregate window matches into document-item matches that meet the thresholds."""
        item_token = F.col("pair.item_tokens")
        doc_token = F.col("pair.tokens")
        is_slot = F.col("is_template") & (item_token.bitwiseAND(KIND_MASK) != 0)
        substitution = F.when(
            is_slot, F.struct(item_token.alias("theirs"), doc_token.alias("ours"))
        )
        alignments = (
            window_matches.select(
                "*",
                F.posexplode(F.arrays_zip("item_tokens", "tokens")).alias("i", "pair"),
            )
            .withColumn("shift", F.col("position") - F.col("item_position"))
            .groupBy("key", "item", "item_length", "is_template", "shift")
            .agg(
                F.collect_set(F.col("item_position") + F.col("i")).alias("covered"),
                F.collect_set(substitution).alias("fillings"),
            )
        )
        # One-to-many substitutions are conflicts. Many-to-one is allowed for numbers, not names.
        name_slots = F.filter(
            "fillings",
            lambda slot: slot.theirs.bitwiseAND(KIND_MASK) == int(TokenKind.NAME),
        )
        n_one_to_many = F.size("fillings") - F.size(F.array_distinct("fillings.theirs"))
        n_many_to_one = F.size(name_slots) - F.size(F.array_distinct(name_slots.ours))
        covered_positions = F.array_distinct(
            F.flatten(F.collect_set(F.sort_array("covered")))
        )
        has_changed_slot = F.exists("fillings", lambda slot: slot.theirs != slot.ours)
        return (
            alignments.where(
                n_one_to_many + n_many_to_one <= self.max_conflicts * F.size("fillings")
            )
            .groupBy("key", "item", "item_length")
            .agg(
                F.size(covered_positions).alias("matched_tokens"),
                F.max(has_changed_slot).alias("reparameterised"),
            )
            .withColumn("coverage", F.col("matched_tokens") / F.col("item_length"))
            .where(
                (F.col("matched_tokens") >= self.min_tokens)
                | (F.col("coverage") >= self.min_coverage)
            )
            .select(
                "key",
                F.col("item.doc_id").alias("item_id"),
                *["matched_tokens", "coverage", "reparameterised"],
            )
        )


@dataclass(frozen=True, eq=False)
class _BloomFilter:
    """A blocked Bloom filter that maps each hash to two bits of a single 64-bit word."""

    words: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, n_windows: int) -> _BloomFilter:
        n_words = (
            min(2 ** (n_windows * _BITS_PER_WINDOW + 64).bit_length(), _MOST_BITS) // 64
        )
        bit_mask = F.expr(
            "shiftleft(1L, int(hash >>> 58)) | shiftleft(1L, int(hash >>> 52 & 63))"
        )
        word_index = F.col("hash").bitwiseAND(n_words - 1).alias("word")
        nonzero_words = (
            windows.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        words = self.words.take(hashes.view(np.int64) & (len(self.words) - 1))
        indices = np.flatnonzero(words)
        words, hashes = words[indices], hashes[indices]
        return indices[
            (words >> (hashes >> 58) & words >> (hashes >> 52 & 63) & 1).astype(bool)
        ]


def _extract_windows(
    docs: DataFrame,
    lengths: Collection[int],
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract verbatim and template windows of the given lengths, filtered by `select_indices`."""
    lengths = frozenset(lengths)

    def iter_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens, offsets = token_hashes(batch["text"])
        for transform in (as_written, as_template):
            for length, hashes in iter_ngram_hashes(
                transform(tokens), max(lengths, default=0)
            ):
                if length not in lengths:
                    continue
                starts = select_indices(hashes)
                rows = np.searchsorted(offsets, starts, "right") - 1
                in_bounds = starts + length <= offsets[rows + 1]
                starts, rows = starts[in_bounds], rows[in_bounds]
                window_tokens = (
                    tokens[starts[:, None] + np.arange(length)].view(np.int64).ravel()
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows),
                        "n_tokens": offsets[rows + 1] - offsets[rows],
                        "position": starts - offsets[rows],
                        "hash": hashes[starts].view(np.int64),
                        "is_template": np.full(len(starts), transform is as_template),
                        "tokens": RaggedArray(
                            window_tokens, np.arange(len(starts) + 1) * length
                        ).to_lists(),
                    }
                )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches):
            yield from iter_windows(batch)

    return map_batches(
        docs.select(document_key().alias("key"), sanitize_text()),
        process_batches,
        _WINDOW_SCHEMA,
    )
