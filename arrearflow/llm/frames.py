"""DataFrame utilities shared by the operators: document keys, scratch tables and sampling."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.file_system import scratch_folder
from arrearflow.llm.batches import TEXT_BYTES_PER_SLICE
from arrearflow.session import settings

KEY_TYPE = "struct<doc_id: bigint, content: bigint>"

Store = Callable[[DataFrame], DataFrame]

_WHILE_STORING = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each batch are held off-heap, and workers slice incoming batches anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(TEXT_BYTES_PER_SLICE),
}

# Maximum number of rows (one 64-bit word each) that `split_by_key_bitmap` broadcasts.
_BITMAP_WORDS = 2**20


def document_key() -> Column:
    """Build a key from the id and text hash, identifying documents even with null or duplicate ids.

    Keys sort by id, nulls first, and duplicate rows share the same key.
    """
    # Match the stored key type exactly so that a groupBy and a join on it share one shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE)


def sanitize_text(name: str = "text") -> Column:
    """Make a text column safe for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit(""))).alias(name)


def join_results(
    docs: DataFrame, results: DataFrame, key: Column
) -> tuple[DataFrame, str]:
    """Left join `docs` to `results` on `key`, adding the matching row as a struct, or null.

    Returns the joined DataFrame and the unique generated name of the struct column.
    `results` should be checkpointed. Most unmatched rows bypass the shuffle.
    """
    result_col = f"_result_{uuid.uuid4().hex}"
    candidate_df, unmatched_df = split_by_key_bitmap(docs, results, key)
    result_structs = results.select(F.struct("*").alias(result_col))
    joined = candidate_df.join(result_structs, key == F.col(result_col).key, "left")
    return joined.union(unmatched_df.withColumn(result_col, F.lit(None))), result_col


def split_by_key_bitmap(
    docs: DataFrame, lookup_df: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `key` may be in `lookup_df` and rows with definitely no match.

    Broadcasts a size-bounded bitmap. If the keys would saturate it, every row is a candidate.
    """

    def hash_to_word_and_bit(key_col: Column) -> tuple[Column, Column]:
        shift = F.pmod(F.hash(key_col), F.lit(64))
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), shift)
        return F.pmod(F.xxhash64(key_col), F.lit(_BITMAP_WORDS)), bit

    if lookup_df.count() > 32 * _BITMAP_WORDS:
        return docs, docs.where(F.lit(False))
    (lookup_word, lookup_bit), (doc_word, doc_bit) = hash_to_word_and_bit(
        F.col("key")
    ), hash_to_word_and_bit(key)
    word_col, bits_col = (f"_{name}_{uuid.uuid4().hex}" for name in ("word", "bits"))
    bitmap = lookup_df.groupBy(lookup_word.alias(word_col)).agg(
        F.bit_or(lookup_bit).alias(bits_col)
    )
    joined = docs.join(F.broadcast(bitmap), doc_word == F.col(word_col), "left")
    is_candidate = F.zeroifnull(bits_col).bitwiseAND(doc_bit) != 0
    return joined.where(is_candidate).drop(word_col, bits_col), joined.where(
        ~is_candidate
    ).drop(word_col, bits_col)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is used inside an array function."""
    return F.transform(F.array(value), func)[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def bounded_sample(rows: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Deterministically sample up to `max_rows` rows for training, regardless of partitioning."""
    sample_key = deterministic_uniform(*key_cols)
    # Pre-filter so the input to the final sort and limit stays small for any partition count.
    fraction = (1.1 * max_rows + 100) / max(rows.count(), 1)
    return rows.where(sample_key < fraction).orderBy(sample_key).limit(max_rows)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to temporary shared storage and reads it back.

    These tables survive executor loss and, unlike checkpoints, support column pruning. They are
    deleted on exit, so any result needed afterwards must be checkpointed inside the block.
    """
    with scratch_folder(spark, purpose) as folder, settings(spark, _WHILE_STORING):
        table_ids = count()

        def store(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            rows.write.option("parquet.enable.dictionary", False).parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield store
