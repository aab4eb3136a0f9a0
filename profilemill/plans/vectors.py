"""Queries on word vectors, including their use as embeddings for profile first names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilemill.functions.text import normalize_text
from profilemill.jobs import vectors
from profilemill.jobs.names import train_name_model
from profilemill.operators import vocabulary
from profilemill.operators.neighbors import find_exact_neighbors
from profilemill.runtime import materialize, create_work_folder
from profilemill.sources.tables import Tables


def _load_vocabulary(tables: Tables) -> DataFrame:
    return vocabulary.read_vocabulary(tables.read("vector_lines"))


def load_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the validated vocabulary of the vector file, with one vector per word."""
    return vectors.store_vocabulary(
        Tables(spark, data_dir).read("vector_lines"), create_work_folder(spark)
    )


def vector_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vector file lines rejected during loading, with the reason for each."""
    return vocabulary.select_rejected_lines(
        vocabulary.parse_vector_lines(Tables(spark, data_dir).read("vector_lines"))
    )


def lookup_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the vector for each query word, flagging out-of-vocabulary words."""
    tables = Tables(spark, data_dir)
    return vocabulary.attach_vectors(
        tables.read("word_queries"), _load_vocabulary(tables), "query_id"
    )


def most_similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten exact nearest neighbors of each query word by cosine similarity."""
    tables = Tables(spark, data_dir)
    return vectors.similar_words(
        materialize(_load_vocabulary(tables)), tables.read("word_queries")
    )


def approx_most_similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an index of the vocabulary and use it to find each query word's approximate nearest neighbors."""
    tables = Tables(spark, data_dir)
    index_dir = create_work_folder(spark)
    word_vectors = materialize(_load_vocabulary(tables))
    vectors.store_index(word_vectors, index_dir)
    return vectors.similar_words(
        word_vectors, tables.read("word_queries"), index=vectors.load_index(index_dir)
    )


def word_neighbor_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the approximate nearest neighbors of every word."""
    return vectors.store_neighbor_graph(
        _load_vocabulary(Tables(spark, data_dir)), create_work_folder(spark)
    )


def cluster_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vocabulary into 16 clusters of similar words and store the centroids."""
    return vectors.store_clusters(
        _load_vocabulary(Tables(spark, data_dir)), create_work_folder(spark)
    )


def first_name_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the word vector for each stored profile's first name."""
    tables = Tables(spark, data_dir)
    profiles = tables.read("stored_profiles").select("id", "firstname")
    return vocabulary.attach_name_vectors(profiles, _load_vocabulary(tables)).drop(
        "firstname"
    )


def similar_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stored first name's nearest neighbors among the other stored first names."""
    tables = Tables(spark, data_dir)
    first_names = tables.read("stored_profiles").select(
        normalize_text("firstname").alias("word")
    )
    name_vectors = materialize(
        vocabulary.filter_vocabulary(
            vocabulary.filter_nonzero_vectors(_load_vocabulary(tables)), first_names
        )
    )
    return find_exact_neighbors(name_vectors, name_vectors).withColumnRenamed(
        "word", "name"
    )


def train_name_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on first-name vectors as a baseline for the picture model."""
    tables = Tables(spark, data_dir)
    return train_name_model(
        tables.read("stored_profiles"),
        _load_vocabulary(tables),
        create_work_folder(spark),
    )
