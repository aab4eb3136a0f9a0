"""Training data sampling and holdout splitting for document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilemill.llm.batches import sanitize_text

NUM_FOLDS = 5


def held_out() -> Column:
    """Return whether a document is in the 20% evaluation holdout. Documents with a null id are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0,
        F.lit(False),
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return `draw, label, text` for up to `max_rows` labelled documents, sampled in order of `draw` (the id's hash).

    Rows with a null id or label are dropped. Duplicate ids are reduced to one row with the highest label and
    the lexicographically greatest text.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).dropna()
    deduped_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(deduped_labels.orderBy("draw").limit(max_rows)), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max(sanitize_text("text")).alias("text"))
    )
