"""Corpus preprocessing pipeline: filter, deduplicate, redact and pack documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilemill.llm import stages
from profilemill.llm.queries import read_table
from profilemill.runtime import materialize

STAGES = [
    ("quality", stages.keep_good_quality),
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_per_group),
    ("secrets", stages.redact_secrets),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
