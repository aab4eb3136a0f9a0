"""Build and load word-vector artifacts: the vocabulary, a search index, the neighbor graph and clusters."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from profilemill import schemas
from profilemill.functions.arrays import as_lists, as_matrix
from profilemill.operators.clustering import (
    DEFAULT_NUM_CLUSTERS,
    assign_clusters,
    fit_clusters,
)
from profilemill.operators.neighbors import (
    MAX_CELLS,
    DEFAULT_NUM_NEIGHBORS,
    WordIndex,
    find_exact_neighbors,
)
from profilemill.operators.vocabulary import (
    DIMENSION,
    deduplicate_word_vectors,
    parse_vector_lines,
    filter_vocabulary,
    filter_nonzero_vectors,
)
from profilemill.runtime import cached, materialize, create_work_folder
from profilemill.sources.locations import Location, VersionedOutput
from profilemill.sources.text_lines import read_numbered_lines

log = logging.getLogger(__name__)


def store_vocabulary(
    source: DataFrame | Location, output: Location, dimension: int = DIMENSION
) -> DataFrame:
    """Parse, write and return the vocabulary from a DataFrame of numbered lines or a plain UTF-8 text file.

    Invalid lines are written to the adjacent `rejected` table with their rejection reason.
    """
    numbered_lines = (
        read_numbered_lines(source) if isinstance(source, Location) else source
    )

    def write_version(version: Location) -> None:
        with cached(parse_vector_lines(numbered_lines, dimension)) as parsed:
            (version / "vectors").write_table(deduplicate_word_vectors(parsed))
            (version / "rejected").write_table(
                parsed.filter("reason IS NOT NULL").drop("vector")
            )

    VersionedOutput(output).publish(write_version)
    return load_vocabulary(output)


def load_vocabulary(vocabulary_dir: Location) -> DataFrame:
    """Load the latest vocabulary written to `vocabulary_dir` by `store_vocabulary`."""
    return (VersionedOutput(vocabulary_dir).latest() / "vectors").read_table(
        schemas.WORD_VECTORS
    )


def similar_words(
    vocabulary: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBORS,
    index: WordIndex | None = None,
    unknown_words: Location | None = None,
) -> DataFrame:
    """Return the `k` nearest neighbors of each `word` in `queries`: exact, or approximate if `index` is given.

    Out-of-vocabulary (OOV) words produce no rows. They are all written to the `unknown_words` table, which
    defaults to a work folder, and their count is logged as a warning.
    """
    report = unknown_words or create_work_folder(queries.sparkSession)
    oov_df = VersionedOutput(report).publish_table(
        queries.select("word").distinct().join(vocabulary, "word", "left_anti")
    )
    if count := oov_df.count():
        examples = [row.word for row in oov_df.take(5)]
        log.warning(
            "%d words are not in the vocabulary, such as %s. %s lists them all.",
            count,
            examples,
            report,
        )
    word_vectors = filter_nonzero_vectors(vocabulary)
    query_vectors = filter_vocabulary(word_vectors, queries)
    return (
        index.search(query_vectors, k)
        if index
        else find_exact_neighbors(query_vectors, word_vectors, k)
    )


def store_index(
    vocabulary: DataFrame,
    output: Location,
    max_neighbors: int = DEFAULT_NUM_NEIGHBORS,
    seed: int = 0,
    max_cells: int = MAX_CELLS,
) -> None:
    """Build, tune and save an index. Members are sorted by cell, so a search reads only the cells it probes."""
    index = WordIndex.build(
        filter_nonzero_vectors(vocabulary), max_neighbors, seed, max_cells
    ).tuned()
    cells = {
        "cell": np.arange(len(index.centres), dtype=np.int32),
        "centre": as_lists(index.centres),
        "size": index.sizes,
        "radius": index.radii,
    }

    def write_version(version: Location) -> None:
        (version / "members").write_table(index.members.orderBy("cell", "word"))
        (version / "cells").write_table(output.spark.createDataFrame(pa.table(cells)))
        (version / "settings.json").write_json(
            {"max_neighbors": max_neighbors, "probes": index.probes}
        )

    VersionedOutput(output).publish(write_version)


def load_index(index_dir: Location) -> WordIndex:
    """Load the latest index written to `index_dir` by `store_index`."""
    version = VersionedOutput(index_dir).latest()
    cells_df = (version / "cells").read_table(
        "cell int, centre array<double>, size bigint, radius double"
    )
    cells = cells_df.toArrow().sort_by("cell")
    return WordIndex(
        (version / "members").read_table("cell int, word string, vector array<float>"),
        as_matrix(cells["centre"]),
        cells["size"].to_numpy(),
        cells["radius"].to_numpy(),
        **(version / "settings.json").read_json(),
    )


def store_neighbor_graph(
    vocabulary: DataFrame,
    output: Location,
    k: int = DEFAULT_NUM_NEIGHBORS,
    seed: int = 0,
) -> DataFrame:
    """Write and return the approximate `k` nearest neighbors of every word with a nonzero vector."""
    word_vectors = materialize(filter_nonzero_vectors(vocabulary))
    return VersionedOutput(output).publish_table(
        WordIndex.build(word_vectors, k, seed).tuned().search(word_vectors, k)
    )


def store_clusters(
    vocabulary: DataFrame,
    output: Location,
    count: int = DEFAULT_NUM_CLUSTERS,
    seed: int = 0,
) -> DataFrame:
    """Cluster words by cosine similarity, write `cluster, centre`, and return `word, cluster, similarity`."""
    word_vectors = materialize(filter_nonzero_vectors(vocabulary))
    clusters = fit_clusters(word_vectors, count, seed)
    centroids = {
        "cluster": np.arange(len(clusters.centres), dtype=np.int32),
        "centre": as_lists(clusters.centres),
    }
    VersionedOutput(output).publish_table(
        output.spark.createDataFrame(pa.table(centroids))
    )
    return assign_clusters(word_vectors, clusters).drop("vector")
