"""Distributed byte-level BPE that encodes each distinct word in a corpus only once.

1. Pretokenize and dictionary-encode each block of documents. The dictionary indices stay with the block, so
   a word is sent for encoding once per block regardless of its frequency.
2. Hash-partition the words, so that a single task encodes each word for all blocks that contain it.
3. Join the token ids back to their blocks and restore document order from the dictionary indices.

Words and token ids are shuffled as one compressed payload per block and partition. Decoding joins the ids
with the token-byte lookup table.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from profilemill.llm.batches import (
    Batches,
    chunks,
    concat_binary,
    select_ids_and_texts,
    lengths_to_offsets,
    pack_binary,
    run_bounds,
    unpack_binary,
)
from profilemill.llm.tokenizing import SPLIT_PATTERN, read_vocabulary
from profilemill.runtime import map_batches, ship_package, task_count

Ranks = dict[bytes, int]

_BLOCK_SCHEMA = (
    "doc_ids array<long>, word_counts array<int>, positions binary, words binary"
)
_DECODE_BATCH_TOKENS = 500_000
_SPLITTER = regex.compile(SPLIT_PATTERN)


def read_ranks(spark: SparkSession, path: str) -> Ranks:
    """Read a BPE rank file. Each line holds a base64-encoded token and its rank, which is also its token id."""
    lines = map(bytes.split, read_vocabulary(spark, path).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame, ranks: Ranks, block_bytes: int = 8 << 20, as_lists: bool = False
) -> DataFrame:
    """Tokenize each row into `doc_id, ids`. Ids are packed as little-endian uint32, or an array if `as_lists` is set.

    No special tokens are used. Null or empty text produces no ids. Each row is a separate document, even if its
    id is null or duplicated. Other columns are ignored. A task holds `block_bytes` of text, or one longer document.
    """
    num_partitions = task_count(docs.sparkSession)
    # Sort so that a recomputed partition produces the same blocks.
    texts = select_ids_and_texts(docs).sortWithinPartitions("doc_id", "text")
    blocks = map_batches(
        texts,
        partial(_pretokenize_batches, block_bytes, _unsupported_code_points()),
        _BLOCK_SCHEMA,
    )
    blocks = blocks.withColumn("block", F.monotonically_increasing_id()).repartition(
        num_partitions, "block"
    )

    routed_words = map_batches(
        blocks,
        partial(_route_words, num_partitions),
        "owner int, asker long, words binary",
    )
    partitioned_words = routed_words.repartitionById(num_partitions, "owner")
    encoded_words = map_batches(
        partitioned_words,
        partial(_encode_words, ranks),
        "owner int, asker long, ids binary",
    )

    def assemble_block(block: pa.Table, block_word_ids: pa.Table) -> pa.Table:
        with _release_arrow_memory():
            return _assemble_token_ids(block, block_word_ids, num_partitions, as_lists)

    cogrouped = blocks.groupBy("block").cogroup(encoded_words.groupBy("asker"))
    return cogrouped.applyInArrow(
        assemble_block, f"doc_id long, ids {'array<int>' if as_lists else 'binary'}"
    )


def decode(
    encoded: DataFrame, ranks: Ranks, ids_column: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Replace `ids_column` (packed binary or an array of token ids) with the decoded bytes in `output`.

    The token-byte table is only as large as the vocabulary, so it is sent to every task for a map-side hash join,
    which preserves token order and avoids a shuffle. Null input decodes to empty bytes, and a row containing a
    null or unknown id decodes to null. An existing `output` column is overwritten.
    """
    token_bytes = pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )

    def decode_batch(rows: pa.Array) -> pa.Array:
        id_lists = (
            _unpack_id_lists(rows.fill_null(b""))
            if pa.types.is_binary(rows.type)
            else rows.fill_null([])
        )
        bounds = run_bounds(id_lists.offsets.to_numpy()[:-1] // _DECODE_BATCH_TOKENS)
        with _release_arrow_memory():
            return pa.concat_arrays(
                [
                    _decode_token_ids(id_lists[start:end], token_bytes)
                    for start, end in pairwise(bounds)
                ]
            )

    ship_package(encoded.sparkSession)
    decoded = encoded.withColumn(
        output, F.arrow_udf(decode_batch, "binary")(ids_column)
    )
    return decoded if output.lower() == ids_column.lower() else decoded.drop(ids_column)


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word's bytes as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Tokens are indexed by start offset. An end offset of 0 marks a token merged into its left neighbour.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (pair := word[prev_starts[start] : end]) in ranks:
            heapq.heappush(merge_heap, (ranks[pair], prev_starts[start], start, end))
        if end < size and (pair := word[start : ends[end]]) in ranks:
            heapq.heappush(merge_heap, (ranks[pair], start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


@contextmanager
def _release_arrow_memory() -> Iterator[None]:
    """Release unused Arrow memory on exit.

    A task that both encodes and decodes uses two Python workers, and each would otherwise retain its peak memory.
    """
    yield
    pa.default_memory_pool().release_unused()


@cache
def _unsupported_code_points() -> np.ndarray:
    """Return code points that `regex` treats as letters or digits but are unassigned in tiktoken's Unicode version."""
    alphanumerics = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return np.setdiff1d(
        _code_points(alphanumerics),
        _code_points(bytes(probe.encode_ordinary(alphanumerics)).decode()),
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _pretokenize(text: str, unsupported_lookup: np.ndarray) -> list[str]:
    code_points = _code_points(text)
    if not (is_unsupported := unsupported_lookup[code_points]).any():
        return _SPLITTER.findall(text)
    masked_text = (
        np.where(is_unsupported, ord("?"), code_points).tobytes().decode("utf-32-le")
    )
    return [
        text[match.start() : match.end()] for match in _SPLITTER.finditer(masked_text)
    ]


def _pretokenize_batches(
    block_bytes: int, new_characters: np.ndarray, batches: Batches
) -> Batches:
    unsupported_lookup = np.zeros(sys.maxunicode + 1, bool)
    unsupported_lookup[new_characters] = True

    for docs in chunks(batches, "text", block_bytes):
        with _release_arrow_memory():
            yield _build_block(docs, unsupported_lookup)


def _build_block(
    docs: pa.RecordBatch, unsupported_lookup: np.ndarray
) -> pa.RecordBatch:
    def pretokenize_chunk(chunk: pa.RecordBatch) -> pa.Array:
        return pa.array(
            [
                _pretokenize(text, unsupported_lookup)
                for text in chunk["text"].to_pylist()
            ],
            pa.list_(pa.binary()),
        )

    word_lists = pa.chunked_array(map(pretokenize_chunk, chunks([docs], "text")))
    words = pc.list_flatten(word_lists).combine_chunks().dictionary_encode()
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "word_counts": pa.ListArray.from_arrays(
                [0, len(docs)], pc.list_value_length(word_lists).combine_chunks()
            ),
            "positions": [zstandard.compress(_byte_shuffle(words.indices.to_numpy()))],
            "words": [_compress_strings(words.dictionary)],
        }
    )


def _hash_partition_words(words: pa.Array, owners: int) -> np.ndarray:
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )
    return (hashes % owners).astype(np.int32)


def _route_words(owners: int, batches: Batches) -> Batches:
    for batch in batches:
        for block_id, payload in zip(batch["block"].to_numpy(), batch["words"]):
            words = _decompress_strings(payload.as_py())
            partition_ids = _hash_partition_words(words, owners)
            order = np.argsort(partition_ids, kind="stable")
            starts = run_bounds(partition_ids[order])[:-1]
            payloads = pa.array(
                [
                    _compress_strings(words.take(indices))
                    for indices in np.split(order, starts)[1:]
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "owner": partition_ids[order[starts]],
                    "asker": block_id.repeat(len(starts)),
                    "words": payloads,
                }
            )


def _encode_words(ranks: Ranks, batches: Batches) -> Batches:
    @cache
    def encode_cached(word: bytes) -> bytes:
        return np.array(encode_word(word, ranks), "<u4").tobytes()

    for batch in batches:
        word_arrays = (
            _decompress_strings(payload.as_py()).to_numpy(zero_copy_only=False)
            for payload in batch["words"]
        )
        id_payloads = [
            _compress_strings(pa.array(list(map(encode_cached, words)), pa.binary()))
            for words in word_arrays
        ]
        yield batch.drop_columns(["words"]).append_column(
            "ids", pa.array(id_payloads, pa.binary())
        )


def _assemble_token_ids(
    block: pa.Table, encoded_words: pa.Table, owners: int, as_lists: bool
) -> pa.Table:
    partition_order = np.argsort(
        _hash_partition_words(_decompress_strings(block["words"][0].as_py()), owners),
        kind="stable",
    )
    id_arrays = [
        _decompress_strings(payload.as_py())
        for payload in encoded_words.sort_by("owner")["ids"]
    ]
    word_ids = (
        pa.chunked_array(id_arrays, pa.binary())
        .combine_chunks()
        .take(np.argsort(partition_order))
    )
    word_indices = _byte_unshuffle(zstandard.decompress(block["positions"][0].as_py()))
    packed_ids = concat_binary(
        word_ids,
        word_indices,
        lengths_to_offsets(block["word_counts"][0].values.to_numpy()),
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "ids": _unpack_id_lists(packed_ids) if as_lists else packed_ids,
        }
    )


def _unpack_id_lists(packed_ids: pa.Array) -> pa.Array:
    ids, offsets = unpack_binary(packed_ids, "<i4")
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _decode_token_ids(id_lists: pa.Array, token_bytes: pa.RecordBatch) -> pa.Array:
    vocab_indices = pc.index_in(id_lists.flatten(), token_bytes["id"])
    offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    unmatched_counts = np.diff(
        np.searchsorted(pc.indices_nonzero(vocab_indices.is_null()), offsets)
    )
    return pc.if_else(
        unmatched_counts == 0,
        concat_binary(token_bytes["bytes"], vocab_indices.fill_null(0), offsets),
        None,
    )


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Group the bytes of uint32 values by byte position to improve compression."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _byte_unshuffle(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.flatten().view("<u4")


def _compress_strings(values: pa.Array) -> bytes:
    """Serialize byte strings into one compressed payload containing their count, lengths and data."""
    data, offsets = unpack_binary(values)
    return zstandard.compress(
        len(values).to_bytes(4, "little")
        + _byte_shuffle(np.diff(offsets))
        + data.tobytes()
    )


def _decompress_strings(payload: bytes) -> pa.Array:
    raw = zstandard.decompress(payload)
    header_size = 4 + 4 * int.from_bytes(raw[:4], "little")
    return pack_binary(
        np.frombuffer(raw, np.uint8)[header_size:],
        lengths_to_offsets(_byte_unshuffle(raw[4:header_size])),
    )
