"""Bloom filters that keep rows with unique or unmatched keys out of full-row shuffles.

Short key digests are shuffled first. Duplicate or matching digests are added to a bounded-size
Bloom filter, which is broadcast. It has no false negatives but allows false positives, so rows that
pass still need an exact comparison. A saturated filter saves no work but remains correct.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.operators.joins import join_lookup
from arrearflow.session import checkpoint

_DIGEST = "_digest"
_WORD = "_word"
_MARKS = "_marks"
_PASSES = "_passes"

# A digest encodes the index of one of 2**20 64-bit words, and three bit positions in that word.
_WORD_BITS, _PLACE_BITS, _PLACES = 20, 6, 3


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on `keys`. Valid only while the data it was built from is unchanged."""

    keys: Sequence[Column | str]
    words: DataFrame

    @classmethod
    def of_repeated(cls, rows: DataFrame, keys: Sequence[Column | str]) -> KeyFilter:
        """Build a filter matching every duplicate key in `rows`. Nulls compare as equal."""
        counts = rows.groupBy(_digest(keys)).count()
        return cls(keys, _words(counts.where(F.col("count") > 1)))

    @classmethod
    def of_shared(
        cls, rows: DataFrame, batch: DataFrame, keys: Sequence[str]
    ) -> KeyFilter:
        """Build a filter matching every key in both inputs. A small `batch` avoids shuffling `rows`."""
        row_digests, batch_digests = (
            side.select(_digest(keys)) for side in (rows, batch)
        )
        return cls(
            keys, _words(join_lookup(row_digests, batch_digests, _DIGEST, "left_semi"))
        )

    def computed(self) -> KeyFilter:
        """Return a checkpointed copy of the filter that can be reused without recomputation."""
        return replace(self, words=checkpoint(self.words))

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` flagging keys that pass the filter, without shuffling `rows`."""
        with_digest = rows.select("*", _digest(self.keys))
        joined = with_digest.join(
            F.broadcast(self.words), _word() == F.col(_WORD), "left"
        )
        is_candidate = F.col(_MARKS).bitwiseAND(_marks()).eqNullSafe(_marks())
        return joined.withColumn(name, is_candidate).drop(_DIGEST, _WORD, _MARKS)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those whose key passes the filter and those whose key does not."""
        flagged = self.flag(rows, _PASSES)
        is_candidate = F.col(_PASSES)
        return flagged.where(is_candidate).drop(_PASSES), flagged.where(
            ~is_candidate
        ).drop(_PASSES)


def _digest(keys: Sequence[Column | str]) -> Column:
    unused_bits = 64 - _WORD_BITS - _PLACES * _PLACE_BITS
    return F.shiftrightunsigned(F.xxhash64(*keys), unused_bits).alias(_DIGEST)


def _word() -> Column:
    return F.shiftright(_DIGEST, _PLACES * _PLACE_BITS)


def _marks() -> Column:
    positions = [
        F.shiftright(_DIGEST, i * _PLACE_BITS) % 2**_PLACE_BITS for i in range(_PLACES)
    ]
    one = F.lit(1).cast("bigint")
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _words(digests: DataFrame) -> DataFrame:
    return digests.groupBy(_word().alias(_WORD)).agg(F.bit_or(_marks()).alias(_MARKS))
