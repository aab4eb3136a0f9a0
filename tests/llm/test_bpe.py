import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from profilemill.llm import bpe, queries
from profilemill.llm.tokenizing import SPLIT_PATTERN, vocabulary_path
from profilemill.runtime import create_small_dataframe
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.rows import sort_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=300)
@given(st.text("aabenthé日", min_size=1, max_size=60))
def test_encode_word_matches_tiktoken(ranks, library, word):
    assert bpe.encode_word(word.encode(), ranks) == library.encode_ordinary(word)


@pytest.mark.parametrize("block_bytes", [1, 3000, 1 << 20])
def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, ranks, library, as_if_large, block_bytes
):
    encoded = bpe.encode(
        documents(spark, make_edge_case_rows()), ranks, block_bytes, as_lists=True
    ).selectExpr("*", "ids AS kept")
    expected = (
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    )
    assert collect_sorted_tuples(bpe.decode(encoded, ranks)) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_corpus_without_words(spark, ranks, rows):
    assert collect_sorted_tuples(
        bpe.decode(bpe.encode(documents(spark, rows), ranks), ranks)
    ) == [(doc_id, b"") for doc_id, _ in rows]


def test_decode_handles_null_invalid_and_long_id_lists(spark, ranks):
    token_id = ranks[b"a"]
    id_lists = [
        None,
        [token_id, None],
        [token_id, 10**6],
        [token_id] * 1_200_000,
        [token_id],
    ]
    decoded = bpe.decode(
        create_small_dataframe(
            spark, enumerate(id_lists), "pos int, ids array<int>"
        ).coalesce(1),
        ranks,
    )
    assert collect_sorted_tuples(decoded) == list(
        enumerate([b"", None, None, b"a" * 1_200_000, b"a"])
    )


def test_decode_can_overwrite_input_column(spark, ranks):
    df = create_small_dataframe(spark, [([ranks[b"a"]],)], "ids array<int>")
    assert collect_sorted_tuples(bpe.decode(df, ranks, output="ids"), "ids") == [
        (b"a",)
    ]


def test_texts_are_split_only_once(spark, ranks):
    encoded = bpe.encode(documents(spark, [(1, "some words")]), ranks)
    encoded.collect()
    assert "ReusedExchange" in encoded._jdf.queryExecution().executedPlan().toString()


def test_round_trip_query_matches_tiktoken(spark, data_dir, library):
    def compute_digests(text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    docs = collect_sorted_tuples(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, data_dir)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in docs
    ]
