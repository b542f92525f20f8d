"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Every stage takes the session, the previous stage's output and the input table directory. All but
the last preserve their input columns. Null text is treated as empty, empty input produces empty
output, and extra columns are never read, whatever their names. A very long text is processed whole
in a single task, which needs up to about 30 bytes of memory per byte of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandreel.llm.columns import temp_column_name
from brandreel.llm.mixing import apply_mixture
from brandreel.llm.near_duplicates import drop_near_duplicates
from brandreel.llm.quality_classifier import keep_good_documents
from brandreel.llm.queries import (
    MIXTURE,
    train_quality_model,
    pack_for_training,
    read_table,
)
from brandreel.llm.secret_scan import redact_secrets
from brandreel.runtime import IterationTableStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the labelled documents in `sf_dir`.

    Rows are classified on their text alone. If there are no labels, all rows are kept.
    """
    return keep_good_documents(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster of texts that share 80% of their five-word shingles.

    Only one row is kept per ID. Rows with a null ID or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` where the text changed. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_col = temp_column_name()
    redacted = redact_secrets(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) so each source has its target share of words.

    Copies keep their ID, and rows are interleaved so that copies are not packed next to each other.
    Documents with a null source are treated as a single source.
    """
    return apply_mixture(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and return the segments of the training sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result to shared storage.

    A stage's table is freed once the next one is written, so the corpus is stored at most twice.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_store = IterationTableStore()
    for _, stage in STAGES:
        docs = stage_store.store(stage(spark, docs, sf_dir))
    return docs
