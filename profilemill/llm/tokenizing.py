"""Batch tokenization from a Hugging Face `tokenizers` file, used by the packing and sharding operators."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from profilemill.llm.batches import (
    concat_binary,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from profilemill.sources.locations import Location

# Byte-level BPE pre-tokenization regex, which splits text into words that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger chunks have a higher share of duplicate words, which only need to be encoded once.
TOKENIZER_CHUNK_BYTES = 4 << 20

# Lookup table for the UTF-8 lead bytes of whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3]
)

# tiktoken's regex engine overflows its stack on much longer runs of a single character class.
_MAX_MERGE_WORD_LENGTH = 10_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary from a path on the submitting machine or a Spark-readable URI. Executors need no access."""
    return (
        Location(spark, path).read_bytes() if "://" in path else Path(path).read_bytes()
    )


@dataclass(frozen=True)
class DocumentTokenizer:
    """Encodes each text as token ids followed by `end_id`.

    No other special tokens are added, and special-token strings in the input are encoded as plain text.
    """

    definition: bytes
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> DocumentTokenizer:
        return cls(read_vocabulary(spark, path), end_id)

    def id_count(self) -> int:
        return max(
            _load_hf_tokenizer(self.definition).get_vocab_size(), self.end_id + 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into that array."""
        encoder = _build_rank_encoder(self.definition)
        encoded = (
            self._encode_distinct_words(encoder, texts)
            if encoder
            else self._encode_each(texts)
        )
        ids, offsets = unpack_binary(encoded, "<u4")
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        tokenizer = _load_hf_tokenizer(self.definition)
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.cast(pa.string()).to_pylist()
        ]
        return pack_binary(
            np.fromiter(chain.from_iterable(ids), "<u4"),
            lengths_to_offsets([len(text_ids) for text_ids in ids]),
        )

    def _encode_distinct_words(
        self, encoder: _RankBpeEncoder, texts: pa.Array
    ) -> pa.Array:
        """Encode each distinct word once, then reassemble the token ids for each text.

        Texts are split before each space followed by non-whitespace, a boundary no `SPLIT_PATTERN` match crosses.
        """
        content, text_starts = unpack_binary(texts)
        is_word_start = np.zeros(len(content) + 1, bool)
        is_word_start[: len(content[1:])] = (
            content[:-1] == ord(" ")
        ) & ~_IS_WHITESPACE_LEAD_BYTE[content[1:]]
        is_word_start[text_starts] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pack_binary(content, word_offsets).dictionary_encode()

        is_supported = encoder.accepts(words.dictionary)
        encoded_parts = [
            encoder.encode(words.dictionary.filter(is_supported)),
            self._encode_each(words.dictionary.filter(~is_supported)),
        ]
        encoded_indices = (
            np.where(
                is_supported,
                np.cumsum(is_supported),
                is_supported.sum() + np.cumsum(~is_supported),
            )
            - 1
        )
        return concat_binary(
            pa.concat_arrays(encoded_parts),
            pc.take(encoded_indices, words.indices),
            np.searchsorted(word_offsets, text_starts),
        )


class _RankBpeEncoder:
    """Byte-level BPE encoder that handles many words in one tiktoken call, several times faster than `tokenizers`."""

    def __init__(self, tokens: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_lengths = np.array([len(token) for token in tokens], np.int32)

    def accepts(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that fit the length limit and keep their boundaries when concatenated."""
        content, offsets = unpack_binary(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_non_whitespace = ~_IS_WHITESPACE_LEAD_BYTE[content[starts + (lengths > 1)]]
        return (
            (content[starts] == ord(" "))
            & is_non_whitespace
            & (lengths <= _MAX_MERGE_WORD_LENGTH)
        )

    def encode(self, words: pa.Array) -> pa.Array:
        content, offsets = unpack_binary(words)
        if not len(content):
            return words
        ids = self._encoding.encode_to_numpy(
            content.tobytes().decode(), disallowed_special=()
        )
        return pack_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_lengths[ids]), offsets)
        )


@lru_cache(maxsize=2)
def _load_hf_tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _build_rank_encoder(definition: bytes) -> _RankBpeEncoder | None:
    """Build a rank-based encoder if it provably produces the same ids as `tokenizers`; otherwise return None.

    This requires plain byte-level BPE where ids follow merge order and every token encodes to itself.
    """
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and "merges" in model
    )
    has_unsupported_options = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or model.get("ignore_merges")
    )
    if (
        not is_byte_level
        or has_unsupported_options
        or not all(token["special"] for token in config["added_tokens"])
    ):
        return None

    # Vocabulary files store printable bytes as-is and map the rest, in order, to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100))
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*sorted(model["vocab"], key=model["vocab"].get)[:256], *merged_tokens]
    tokenize = _load_hf_tokenizer(definition).model.tokenize
    if any(
        [subtoken.id for subtoken in tokenize(token)] != [rank]
        for rank, token in enumerate(tokens)
    ):
        return None
    return _RankBpeEncoder(
        [token.translate(codepoint_to_byte).encode("latin-1") for token in tokens]
    )
