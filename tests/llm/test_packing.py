import math
import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from profilemill.llm import queries
from profilemill.llm.packing import (
    PIECE_COLUMNS,
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
)
from profilemill.llm.tokenizing import DocumentTokenizer, vocabulary_path
from profilemill.runtime import create_small_dataframe
from tests.llm.corpus import documents, reference_token_ids, make_edge_case_rows
from tests.support.rows import sort_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.load_training_tokenizer(spark)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = reference_token_ids(text)
        for piece_index, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        ):
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                np.array(ids[start:end], "<u4")
            ), ids[start:end]


def check_and_count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within `capacity`, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def make_pieces_df(spark, lengths):
    rows = ((doc_id, 0, 0, length, 0) for doc_id, length in enumerate(lengths))
    return create_small_dataframe(
        spark, rows, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("    \n\t\u00a0\u2003\u3000\x1cab's1é日!") | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_token_ids(text) for text in texts
    ]


def test_tokenizer_supports_non_byte_level_vocabulary(spark):
    tokenizer = DocumentTokenizer.load(spark, vocabulary_path("word_bpe_49k.json"), 2)
    assert tokenizer.encode(pa.array(["Some  Words"]))[
        0
    ].tolist() == reference_token_ids("Some  Words", "word_bpe_49k.json")


@given(st.lists(st.integers(1, 20), min_size=1))
def test_best_fit_decreasing_matches_brute_force(sizes):
    expected_loads = []
    for size in sorted(sizes, reverse=True):
        if best_load := max(
            (load for load in expected_loads if load + size <= 20), default=0
        ):
            expected_loads.remove(best_load)
        expected_loads.append(best_load + size)
    actual_loads = np.bincount(best_fit_decreasing(np.array(sizes), 20)[0], sizes)
    assert sorted(actual_loads[actual_loads > 0]) == sorted(expected_loads)


def test_edge_case_rows_are_split_packed_and_assembled(spark, tokenizer):
    expected = sort_rows(expected_pieces(make_edge_case_rows(), 200))
    pieces = split_into_pieces(
        documents(spark, make_edge_case_rows()), tokenizer, 200, keep_ids=True
    )
    packed_df = pack_pieces(pieces, 200, group_pieces=100)
    assert collect_sorted_tuples(packed_df, *PIECE_COLUMNS) == [
        piece[:-1] for piece in expected
    ]
    sequences = collect_sorted_tuples(assemble_sequences(packed_df, pieces))
    assert len(sequences) == check_and_count_sequences(packed_df, 200)
    actual_ids = [
        ids[start:end]
        for _, ids, offsets in sequences
        for start, end in pairwise([*offsets, len(ids)])
    ]
    assert sorted(actual_ids) == sorted(piece[-1] for piece in expected)


def test_tree_merge_combines_underfilled_bins_across_groups(spark, as_if_large):
    assert (
        check_and_count_sequences(
            pack_pieces(make_pieces_df(spark, [10] * 880), 100, group_pieces=22), 100
        )
        == 88
    )


def test_grouped_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = random.Random(0).choices(range(1, 700), k=20_000)
    packed_dfs = [
        pack_pieces(
            make_pieces_df(spark, lengths).repartition(n), 1024, group_pieces=2500
        )
        for n in (2, 7)
    ]
    assert collect_sorted_tuples(packed_dfs[0]) == collect_sorted_tuples(packed_dfs[1])
    assert check_and_count_sequences(packed_dfs[0], 1024) <= 1.002 * sum(lengths) / 1024


def test_unmergeable_bins_are_not_shuffled_to_one_task(spark):
    assert (
        check_and_count_sequences(
            pack_pieces(make_pieces_df(spark, [60] * 300), 100, group_pieces=50), 100
        )
        == 300
    )


def test_pack_documents_handles_empty_input(spark):
    assert queries.pack_documents(documents(spark, [])).count() == 0


def test_packed_sequences_query_matches_reference_tokenizer(spark, data_dir):
    docs = collect_sorted_tuples(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [piece[:-1] for piece in expected_pieces(docs, 1024)]
    packed_df = queries.packed_sequences(spark, data_dir)
    assert collect_sorted_tuples(packed_df, *PIECE_COLUMNS) == expected
    assert check_and_count_sequences(packed_df, 1024) <= 1.01 * math.ceil(
        sum(piece[3] for piece in expected) / 1024
    )
