"""Near-duplicate document detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from profilemill.llm.batches import with_text_columns
from profilemill.llm.hamming_trie import find_spanning_edges
from profilemill.operators.components import connected_components
from profilemill.operators.skew import lookup_join
from profilemill.runtime import materialize, make_unique_column_name

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for every row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the
    connected component. Null or blank texts have fingerprint 0, which is matched like any other. Duplicate rows
    are preserved. Rows with a null id are linked too, but never supply the component id. Other columns are ignored.
    """
    return _group_near_duplicates(
        docs.select("doc_id", "text"), F.col("doc_id"), shingle_words, max_distance
    ).selectExpr("doc_id", "fingerprint", "first AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, with all its columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    key_col = make_unique_column_name(docs, "row_key")
    row_number_col = make_unique_column_name(docs, "copy")
    keyed = docs.withColumn(key_col, F.concat_ws(":", "doc_id", F.xxhash64("text")))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", key_col)
    members = _group_near_duplicates(
        keyed.select("doc_id", key_col, "text"), sort_key, shingle_words, max_distance
    )
    canonical_keys = materialize(
        members.filter(F.col(key_col) == F.col("first")[key_col])
        .select(key_col)
        .distinct()
    )
    deduplicated = keyed.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    ).filter(F.col(row_number_col) == 1)
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(
        key_col, row_number_col
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash, the bitwise strict majority of the shingle hashes, as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    return [
        np.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            np.int64,
        )
    ]


def _group_near_duplicates(
    docs: DataFrame, sort_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace `text` with `fingerprint` and `first`, the minimum `sort_key` in the row's connected component."""
    fingerprinted = with_text_columns(
        docs, "text", partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )
    fingerprinted = materialize(fingerprinted.drop("text"))
    # Partial aggregation combines duplicates before the shuffle, and the join sees each fingerprint once.
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_spanning_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(components, "fingerprint", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    representative_lookup = lookup_join(
        labelled.drop("first"), representatives, ["component"], "fingerprint"
    ).drop("component")
    return lookup_join(fingerprinted, representative_lookup, ["fingerprint"], "doc_id")
