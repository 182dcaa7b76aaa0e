"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels`` and ``benchmark``
tables. All stages except the last preserve the input columns. Every stage handles empty tables, long texts, duplicate
rows and extra columns of any name; null and duplicate handling is documented on each operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.llm.bpe import round_trip
from branchbook.llm.decontamination import drop_contaminated
from branchbook.llm.frames import unique_column_name
from branchbook.llm.line_dedup import remove_similar_lines
from branchbook.llm.minhash import drop_near_duplicates
from branchbook.llm.pieces import get_tokenizer_path
from branchbook.llm.quality import score_quality
from branchbook.llm.queries import (
    MIN_QUALITY,
    VOCABULARY,
    train_quality_model,
    read_table,
)
from branchbook.sources.scratch import create_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below ``MIN_QUALITY``. Null text is scored as empty. Without labels, all rows are kept."""
    score_col = unique_column_name(docs, "score")
    scored_df = score_quality(
        docs, train_quality_model(docs, sf_dir), score_column=score_col
    )
    return scored_df.where(F.col(score_col) >= MIN_QUALITY).drop(score_col)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified documents. Texts that were already null or blank pass through unchanged.
    """
    n_lines_col = unique_column_name(docs, "n_lines")
    n_removed_col = unique_column_name(docs, "n_removed")
    cleaned_df = remove_similar_lines(docs, count_columns=(n_lines_col, n_removed_col))
    is_changed = F.col(n_removed_col) > 0
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
    return cleaned_df.where(~is_changed | F.col("text").rlike(r"\S")).drop(
        n_lines_col, n_removed_col
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingle Jaccard >= 0.8). Blank texts are kept."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded_sha256``, a checksum consumers can use to verify their decoding.

    Existing columns with these names are overwritten. Null text produces no tokens.
    """
    decoded_col = unique_column_name(docs, "decoded")
    encoded_df = round_trip(
        docs, get_tokenizer_path(VOCABULARY), decoded_column=decoded_col
    )
    derived_cols = {
        "n_tokens": F.array_size("token_ids").cast("long"),
        "decoded_sha256": F.sha2(decoded_col, 256),
    }
    return encoded_df.withColumns(derived_cols).drop(decoded_col)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("streaming_bpe", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
