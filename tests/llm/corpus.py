"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence
from functools import cache
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMN_NAMES = """
    key row node size hash count rank start length ids score coverage shard slot n_links number
    host declared language candidate path spans a.b""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a deterministic sequence of random words that differs by seed."""
    random = Random(seed)
    return " ".join("".join(random.choices("bdeginorstu", k=5)) for _ in range(n_words))


# Covers nulls in every column; empty, blank and very long text; a duplicate row; and a reused ID.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\n", "en", "a"),
    (None, generate_text(1, 30), "en", "b"),
    (None, None, None, None),
    (5, generate_text(2, 30), "en", "b"),
    (5, generate_text(2, 30), "en", "b"),
    (5, generate_text(3, 30), "de", "b"),
    (-7, "é😀\u00a0\u2028 <|endoftext|> x\x00", "xx", ""),
    (2**62, "\n".join(generate_text(seed, 10) for seed in range(100, 6100)), "en", "a"),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples; trailing fields are optional."""
    return make_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add `CLASHING_COLUMN_NAMES` as map columns, which Spark can neither hash nor sort."""
    return df.withColumns(
        dict.fromkeys(CLASHING_COLUMN_NAMES, F.create_map(F.lit("x"), F.lit(1)))
    )


def get_reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    """Encode the full text with the `tokenizers` library and append the EOS token ID."""
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def unpack_token_ids(packed: bytes) -> list[int]:
    """Decode token IDs from a binary column value."""
    return np.frombuffer(packed, "<u4").tolist()


def checksum(token_ids: Sequence[int]) -> int:
    """Return the CRC-32 of the token IDs encoded as little-endian uint32."""
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
