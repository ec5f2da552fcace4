"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.corpus import text_bytes
from spokehouse.llm.jaccard_join import find_similarity_components
from spokehouse.llm.line_cleaning import clean_lines
from spokehouse.llm.mixing import (
    build_curriculum,
    compute_document_sizes,
    compute_source_targets,
)
from spokehouse.llm.packing import pack_pieces, tokenize_into_pieces
from spokehouse.llm.pseudo_likelihood import score_documents, train_masked_model
from spokehouse.llm.substring_dedup import remove_repeated_words
from spokehouse.llm.suffix_dedup import remove_repeated_bytes
from spokehouse.llm.tokenizing import Tokenizer, with_token_counts
from spokehouse.llm.vector_search import quantize, find_top_k_inner_products
from spokehouse.operators.evaluation import repartition_small_scan
from spokehouse.operators.joins import lookup
from spokehouse.operators.ranking import with_rank

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

# Weights at the start, middle and end of training. The schedules average 5, 2 and 1 over the full run.
SCHEDULES = ([7.0, 5.0, 3.0], [1.0, 3.0, 1.0], [0.0, 0.5, 3.0])


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``, repartitioning small scans to use all cores."""
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def assign_schedules_round_robin(sizes: DataFrame) -> DataFrame:
    """Assign ``SCHEDULES`` round-robin to sources sorted by code point, nulls last."""
    sources = with_rank(
        sizes.select("source").distinct(), [], [F.asc_nulls_last("source")], "rank"
    )
    schedule_index = ((F.col("rank") - 1) % len(SCHEDULES)).cast("int")
    return sources.select(
        "source", F.array(*map(F.lit, SCHEDULES))[schedule_index].alias("schedule")
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, position: Column | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit in a training sequence, and add an ``ids_crc32`` checksum."""
    tokenizer = Tokenizer.load(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, position
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_similarity_components(read_corpus(spark, data_dir))


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents, and score each by pseudo-likelihood."""
    docs = read_corpus(spark, data_dir)
    return score_documents(docs, train_masked_model(docs))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every twentieth embedding, with components quantized to steps of 1/64."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return find_top_k_inner_products(
        vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the training sequence length."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", F.length(text_bytes()).cast("long").alias("n_bytes"), "text"
    )
    counts = with_token_counts(docs, Tokenizer.load(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.drop("text").withColumn(
        "over_limit", F.col("n_tokens") > SEQUENCE_TOKENS
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings, and return per-document counts and output checksums."""
    return remove_repeated_bytes(read_corpus(spark, data_dir), window=400).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first occurrence, and return per-document counts and output checksums."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_words(read_corpus(spark, data_dir), window=20)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and return each piece's sequence ID and offset."""
    packed = pack_pieces(
        build_training_pieces(read_corpus(spark, data_dir), tokenizer_dir).drop("ids"),
        SEQUENCE_TOKENS,
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources using time-varying weights, and return each document's sampled word count and first position."""
    sizes = compute_document_sizes(read_corpus(spark, data_dir))
    targets = compute_source_targets(sizes, assign_schedules_round_robin(sizes))
    samples_by_doc = build_curriculum(sizes, targets).groupBy("doc_id")
    sample_stats = samples_by_doc.agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    doc_stats = (
        lookup(sizes, targets, ["source"])
        .join(sample_stats, "doc_id", "left")
        .fillna(0, "taken")
    )
    return doc_stats.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_position"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document line by line, and return its quality metrics and whether it passes the filters."""
    return clean_lines(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "removed_chars",
    )
