"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. All but the last preserve their input columns. See each stage's
operator for how it handles null IDs and other null values, duplicate rows, extra columns and empty
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.file_system import scratch_folder
from arrearflow.llm.decontamination import Decontaminator
from arrearflow.llm.jaccard_join import JaccardJoin
from arrearflow.llm.line_dedup import drop_repeated_lines
from arrearflow.llm.packing import pack_documents
from arrearflow.llm.plans import (
    train_language_identifier,
    build_packing_encoder,
    read_corpus_table,
)
from arrearflow.session import new_folder_uri


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the detected language; drop unidentified documents (e.g. null or empty text)."""
    return train_language_identifier(spark, sf_dir).keep_identified(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and drop documents that are left empty."""
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates."""
    return JaccardJoin().drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return Decontaminator().drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return pack_documents(docs, build_packing_encoder())


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output to shared storage.

    Only the final stage's output is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_folder(spark, "corpus") as staging_dir:
        paths = [f"{staging_dir}/{name}" for name, _ in STAGES[:-1]] + [
            new_folder_uri(spark, "packed")
        ]
        for (_, stage), path in zip(STAGES, paths):
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
