"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilemill.llm import bpe
from profilemill.llm.curve_search import approximate_neighbors
from profilemill.llm.labelled import held_out
from profilemill.llm.packing import split_into_pieces, pack_pieces
from profilemill.llm.pivot_search import PivotIndex, quantize
from profilemill.llm.quality import QualityModel, train_quality
from profilemill.llm.secret_examples import train_default_scanner
from profilemill.llm.simhash import near_duplicates
from profilemill.llm.token_shards import write_token_shards
from profilemill.llm.tokenizing import DocumentTokenizer, vocabulary_path
from profilemill.llm.toxicity import ToxicityModel, train_toxicity
from profilemill.llm.url_filter import RULE_SCHEMA, judge_urls
from profilemill.runtime import (
    PARSE_TASK_BYTES,
    create_small_dataframe,
    repartition_small_input,
    create_work_folder,
)

QUALITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 1024
END_ID = 2
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_quality(read_table(spark, data_dir, "documents"), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity severity model on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def load_training_tokenizer(spark: SparkSession) -> DocumentTokenizer:
    return DocumentTokenizer.load(spark, vocabulary_path("byte_bpe_50k.json"), END_ID)


def pack_documents(docs: DataFrame) -> DataFrame:
    return pack_pieces(
        split_into_pieces(
            docs, load_training_tokenizer(docs.sparkSession), SEQUENCE_LENGTH
        ),
        SEQUENCE_LENGTH,
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected severity, grade and `toxic` flag for each document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), "text"
    )
    scored = train_toxicity_model(spark, data_dir).score(docs).drop("text")
    return scored.withColumn("toxic", F.col("grade") > 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score and predicted label for each document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), "text"
    )
    scored = train_quality_model(spark, data_dir).score(docs).drop("text")
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its training sequence id and offset."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = judge_urls(pages, create_small_dataframe(spark, URL_RULES, RULE_SCHEMA))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(spark, vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), ranks).selectExpr(
        "doc_id", "length(ids) DIV 4 AS n_tokens", "sha2(ids, 256) AS ids_sha256", "ids"
    )
    return (
        bpe.decode(encoded, ranks)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 integer inner products, using every 20th vector as a query."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    index = PivotIndex.build(vectors, "vec_id", "vector")
    return index.search(vectors.filter("vec_id % 20 = 0"), "vec_id", "vector", k=20)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbours, using every 100th vector as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_neighbors(
        vectors, vectors.filter("vec_id % 100 = 0"), "vec_id", "embedding", k=10
    ).rows


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate cluster for each document."""
    clusters = near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored candidate findings, secret count and redacted text for each document."""
    docs = repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source"),
        PARSE_TASK_BYTES,
    )
    secret_count_sql = (
        "size(filter(findings, finding -> finding.is_secret)) AS n_secrets"
    )
    return (
        train_default_scanner(docs)
        .scan(docs, path="source")
        .selectExpr("doc_id", secret_count_sql, "findings", "redacted")
    )


def training_order_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards and read them back, returning each sequence's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = create_work_folder(spark) / "shards"
    shards = write_token_shards(
        docs, output_dir, load_training_tokenizer(spark), "epoch-0", SEQUENCE_LENGTH
    )
    return shards.sequences().withColumn("ids_crc32", F.crc32("ids")).drop("ids")
