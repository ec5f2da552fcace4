"""Pipeline from raw documents to packed training sequences: clean, deduplicate (fuzzy, then substring), mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return ``COLUMNS``; extra input columns are ignored. Null text is treated as empty, a null language
stays null, a null source is treated as its own source, and empty input gives empty output. Text is not truncated.

Run with ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR`` or ``spark-submit``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.corpus import deduplicate_by_id, store
from spokehouse.llm.jaccard_join import find_similarity_components
from spokehouse.llm.line_cleaning import clean_lines
from spokehouse.llm.mixing import (
    build_curriculum,
    compute_document_sizes,
    compute_source_targets,
)
from spokehouse.llm.packing import assemble_sequences, pack_pieces
from spokehouse.llm.queries import (
    SEQUENCE_TOKENS,
    read_corpus,
    assign_schedules_round_robin,
    build_training_pieces,
)
from spokehouse.llm.substring_dedup import remove_repeated_words
from spokehouse.session import start_session
from spokehouse.storage.scratch import release

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules. Rows are evaluated independently."""
    cleaned = clean_lines(docs.select(*COLUMNS))
    return _recompute_char_counts(
        cleaned.where("kept").withColumn("text", F.col("clean_text"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster of near-duplicates.

    This stage and the next two also drop rows with a null ``doc_id`` and deduplicate by ``doc_id``,
    keeping the row whose text sorts last.
    """
    canonical_docs = find_similarity_components(docs).where(
        F.col("doc_id") == F.col("component_id")
    )
    return deduplicate_by_id(docs.select(*COLUMNS)).join(
        canonical_docs, "doc_id", "left_semi"
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and drop documents this leaves empty."""
    deduped = remove_repeated_words(docs, carry=("lang", "source"))
    return _recompute_char_counts(
        deduped.where(
            (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the curriculum (0 to 3 each), in training order."""
    docs = deduplicate_by_id(docs.select(*COLUMNS))
    sizes = compute_document_sizes(docs)
    curriculum = store(
        build_curriculum(
            sizes, compute_source_targets(sizes, assign_schedules_round_robin(sizes))
        ).select("doc_id", "position")
    )
    return docs.join(curriculum, "doc_id").orderBy("position").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the token ``ids`` of every row, including repeats, into pieces and pack them into training sequences.

    Sequences follow the order in which the rows were written, which preserves the curriculum order.
    """
    file_number = F.regexp_extract(
        F.input_file_name(), r"part-(\d+)[^/]*$", 1
    ).try_cast("long")
    write_order = F.array(
        file_number, F.input_file_block_start(), F.monotonically_increasing_id()
    )
    packed = pack_pieces(
        build_training_pieces(docs, position=write_order), SEQUENCE_TOKENS
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        result = store(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="a folder with the table documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences, as Parquet")
    options = parser.parse_args()
    assemble_sequences(run(start_session(), options.data_dir)).write.parquet(
        options.output_dir
    )


if __name__ == "__main__":
    main()
