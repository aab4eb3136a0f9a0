"""Pipeline stages that turn a raw corpus into packed training sequences.

Each stage takes the output of the previous one. Classifiers are trained on the labelled documents in
`data_dir`. Every stage but the last preserves its input columns, regardless of their names, and handles
null, empty and duplicate rows the same way as its underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilemill.llm.queries import (
    QUALITY_THRESHOLD,
    pack_documents,
    train_quality_model,
    train_toxicity_model,
)
from profilemill.llm.secret_examples import train_default_scanner
from profilemill.llm.simhash import drop_near_duplicates
from profilemill.runtime import make_unique_column_name


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose quality score is at or above the threshold."""
    score_col = make_unique_column_name(docs, "score")
    return (
        train_quality_model(spark, data_dir)
        .score(docs, output=score_col)
        .filter(F.col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, keeping only those with severity grade 0."""
    prefix = make_unique_column_name(docs, "toxicity_")
    return (
        train_toxicity_model(spark, data_dir)
        .score(docs, prefix=prefix)
        .filter(f"{prefix}grade = 0")
        .to(docs.schema)
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets in every document and update `n_chars`, if present, where the text changed."""
    prefix = make_unique_column_name(docs, "scan_")
    scanned = train_default_scanner(docs).scan(
        docs, path="source" if "source" in docs.columns else None, prefix=prefix
    )
    updates = {"text": F.col(f"{prefix}redacted")}
    if "n_chars" in docs.columns:
        text_changed = updates["text"] != F.col("text")
        updates["n_chars"] = F.when(text_changed, F.length(updates["text"])).otherwise(
            F.col("n_chars")
        )
    return scanned.withColumns(updates).drop(f"{prefix}findings", f"{prefix}redacted")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each document fragment with its position."""
    return pack_documents(docs)
