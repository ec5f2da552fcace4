"""Shared Spark helpers for the corpus operators: document normalization and materialization of intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.ranking import first_per_group
from spokehouse.storage.scratch import materialize

# Words are delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, binary ``text`` and ``extra_columns``, to avoid name collisions with internal columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes(), *extra_columns
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null ``doc_id`` are dropped.

    The result is partitioned by ``doc_id``, so a join on that key needs no further shuffle.
    """
    other_columns = [
        column for column in docs.columns if column not in ("doc_id", "text")
    ]
    order_by = [F.desc_nulls_last(column) for column in ("text", *other_columns)]
    return first_per_group(
        docs.where(F.col("doc_id").isNotNull()), ["doc_id"], order_by
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the cluster's shared directory and clean up its shuffle files.

    Spark otherwise keeps shuffle files until a later garbage collection, so a multi-step job
    would need disk space for all of its shuffles at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
