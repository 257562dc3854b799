"""Corpus operators applied to the tables in a data directory, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.llm.decontamination import Decontaminator
from arrearflow.llm.html_extraction import BlockClassifier, extract_main_text
from arrearflow.llm.jaccard_join import JaccardJoin
from arrearflow.llm.language_id import (
    LanguageIdentifier,
    extract_document_evidence,
    extract_page_evidence,
)
from arrearflow.llm.language_model import LanguageModel
from arrearflow.llm.line_dedup import remove_repeated_lines
from arrearflow.llm.neighbours import VectorIndex
from arrearflow.llm.packing import pack_documents
from arrearflow.llm.sharding import assign_shards
from arrearflow.llm.token_files import read_token_files, write_token_files
from arrearflow.llm.tokenizing import ID_TYPE, Encoder
from arrearflow.session import new_folder_uri
from arrearflow.sources.tables import table_path

N_SHARDS = 8
N_NEIGHBOURS, QUERY_EVERY = 5, 50


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `pages`, `embeddings` or `benchmark` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def build_packing_encoder() -> Encoder:
    """Load the byte-level tokenizer used for sequence packing."""
    return Encoder.from_file("byte_bpe_50k.json", end_id=0)


def train_language_identifier(spark: SparkSession, data_dir: str) -> LanguageIdentifier:
    """Train a language identifier on the labelled documents in `data_dir`."""
    return LanguageIdentifier(
        LanguageModel.fit(read_corpus_table(spark, data_dir, "documents"))
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, BlockClassifier.fit(pages))


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other embeddings for each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_EVERY == 0)
    return VectorIndex.build(embeddings).search(queries, N_NEIGHBOURS)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page, keyed by `doc_id` or `page_id`."""
    documents, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    null_id = F.lit(None).cast("bigint")
    evidence = extract_document_evidence(
        documents, F.struct("doc_id", null_id.alias("page_id"))
    ).union(extract_page_evidence(pages, F.struct(null_id.alias("doc_id"), "page_id")))
    predictions = train_language_identifier(spark, data_dir).identify(evidence)
    return predictions.select("key.*", *predictions.drop("key").columns)


def build_token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    folder = new_folder_uri(spark, "tokens")
    encoder = Encoder.from_file("word_bpe_49k.json", end_id=1)
    write_token_files(read_corpus_table(spark, data_dir, "documents"), folder, encoder)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def flag_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with substituted values."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return Decontaminator().flag(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def pack_document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), build_packing_encoder()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from the documents, keeping the first occurrence."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines", "removed_spans")


def assign_stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards, balanced by row count and stratified by source."""
    sharded = assign_shards(read_corpus_table(spark, data_dir, "documents"), N_SHARDS)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and edge count (5-word shingles, Jaccard >= 0.75)."""
    return JaccardJoin().components(read_corpus_table(spark, data_dir, "documents"))
