"""Store a corpus as binary shards of token ids, laid out in training order.

Documents are concatenated in `doc_id` order into one token stream, which is split into fixed-length sequences.
A keyed permutation assigns each sequence a slot. Shard n holds the n-th range of slots at a fixed stride, so a
trainer reads the files sequentially and can resume at any slot with one seek.

Tasks open the files through Arrow, so the folder must be on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import zlib
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.llm.batches import (
    CHUNK_BYTES,
    Batches,
    chunks,
    select_ids_and_texts,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from profilemill.llm.feistel import KeyedPermutation
from profilemill.llm.running_totals import with_running_total
from profilemill.llm.tokenizing import TOKENIZER_CHUNK_BYTES, DocumentTokenizer
from profilemill.runtime import cached, map_batches, materialize
from profilemill.sources.locations import Location, resolve_arrow_path

_LAYOUT_FILE = "layout.json"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot. `dtype` is the NumPy dtype of the token ids."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    key: str
    pad_id: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> KeyedPermutation:
        """The permutation that maps a sequence's index in the token stream to its slot."""
        return KeyedPermutation(self.sequences, self.key)

    def file_name(self, shard: int) -> str:
        return f"shard-{shard:08d}.bin"


@dataclass(frozen=True)
class TokenShards:
    """Reader for a fully written folder of token shards."""

    folder: Location
    layout: ShardLayout

    @classmethod
    def open(cls, folder: Location) -> TokenShards:
        return cls(folder, ShardLayout(**(folder / _LAYOUT_FILE).read_json()))

    def sequences(self, from_slot: int = 0) -> DataFrame:
        """Read `slot, sequence, shard, byte_offset, n_tokens, ids` starting at `from_slot`. `ids` is raw and padded."""
        first_shard = min(from_slot // self.layout.shard_sequences, self.layout.shards)
        shards = self.folder.spark.range(
            first_shard,
            self.layout.shards,
            numPartitions=max(1, self.layout.shards - first_shard),
        )
        schema = "slot long, sequence long, shard long, byte_offset long, n_tokens long, ids binary"
        return map_batches(
            shards,
            partial(_read_shards, self.folder.uri, self.layout, from_slot),
            schema,
        )

    def documents(self) -> DataFrame:
        """Return each document's position in the token stream as `doc_id, start, n_tokens`."""
        return (self.folder / "documents").read_table(_DOCUMENT_SCHEMA)

    def files(self) -> DataFrame:
        """Return the shard manifest (`shard, bytes, crc32`), which can be used to verify a copy."""
        return (self.folder / "files").read_table()


def write_token_shards(
    docs: DataFrame,
    folder: Location,
    tokenizer: DocumentTokenizer,
    key: str,
    sequence_length: int = 1024,
    shard_sequences: int = 16_384,
) -> TokenShards:
    """Write token shards to a new `folder`, with sequences permuted by `key`. The layout file is written last.

    Tokens are shuffled once, to their shard. The output is deterministic for the same rows and arguments. Every
    row is a document: null ids sort first, and ties are broken by content. Null or empty text yields only the end
    token, which also pads the last sequence. Empty input produces no shards. Other columns are ignored.
    """
    if folder.exists():
        raise FileExistsError(str(folder))
    dtype = "<u2" if tokenizer.id_count() <= 1 << 16 else "<u4"
    # Sort so that row numbers stay the same if a partition is recomputed.
    texts = select_ids_and_texts(docs).sortWithinPartitions("doc_id", "text")
    schema = "doc_id long, row long, n_tokens long, checksum long, ids binary"
    encoded = map_batches(
        texts, partial(_tokenize_batches, tokenizer, dtype), schema
    ).withColumn("part", F.spark_partition_id())

    # Both passes read the same cached partitions. Partitions that do not fit in memory are tokenized again.
    with cached(encoded, StorageLevel.MEMORY_ONLY):
        doc_sizes = materialize(encoded.drop("ids"))
        doc_offsets, total_tokens = with_running_total(
            doc_sizes, ["doc_id", "n_tokens", "checksum"], F.col("n_tokens"), "start"
        )
        doc_offsets.drop("checksum").repartition("part").write.partitionBy(
            "part"
        ).parquet(str(folder / "documents"))

        layout = ShardLayout(
            total_tokens, sequence_length, shard_sequences, dtype, key, tokenizer.end_id
        )
        fragments = map_batches(
            encoded,
            partial(_split_at_sequence_boundaries, folder.uri, layout),
            "slot long, offset long, ids binary",
        )
        partitioned = fragments.repartitionById(
            max(1, layout.shards), F.expr(f"int(slot DIV {shard_sequences})")
        )
        write_partition = partial(_write_shard, folder.uri, layout)
        manifest = map_batches(
            partitioned.sortWithinPartitions("slot", "offset"),
            write_partition,
            "shard long, bytes long, crc32 long",
        )
        (folder / "files").write_table(manifest)
    (folder / _LAYOUT_FILE).write_json(asdict(layout))
    return TokenShards(folder, layout)


def _tokenize_batches(
    tokenizer: DocumentTokenizer, dtype: str, batches: Batches
) -> Batches:
    row_offset = 0
    for chunk in chunks(batches, "text", TOKENIZER_CHUNK_BYTES):
        ids, offsets = tokenizer.encode(chunk["text"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "row": row_offset + np.arange(len(chunk)),
                "n_tokens": np.diff(offsets),
                "checksum": np.array(
                    [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)],
                    np.int64,
                ),
                "ids": pack_binary(ids.astype(dtype), offsets),
            }
        )
        row_offset += len(chunk)


def _split_at_sequence_boundaries(
    uri: str, layout: ShardLayout, batches: Batches
) -> Batches:
    """Split one partition's documents at sequence boundaries.

    The task reads the documents' start offsets from storage to avoid shuffling token ids.
    """
    file_system, path = resolve_arrow_path(uri)
    seq_len = layout.sequence_length
    partition_starts = None
    for chunk in chunks(batches, "ids"):
        if partition_starts is None:
            partition_docs = pq.read_table(
                f"{path}/documents/part={chunk['part'][0]}",
                filesystem=file_system,
                use_threads=False,
            )
            partition_starts = partition_docs.sort_by("row")["start"].to_numpy()
        ids, offsets = unpack_binary(chunk["ids"], layout.dtype)
        doc_starts = partition_starts[chunk["row"].to_numpy()]
        fragment_counts = (
            (doc_starts + np.diff(offsets) - 1) // seq_len - doc_starts // seq_len + 1
        )
        doc_indices = np.repeat(np.arange(len(chunk)), fragment_counts)
        sequences = (
            doc_starts[doc_indices] // seq_len
            + np.arange(len(doc_indices))
            - lengths_to_offsets(fragment_counts)[doc_indices]
        )
        fragment_starts = np.maximum(doc_starts[doc_indices], sequences * seq_len)
        bounds = np.append(
            offsets[doc_indices] + fragment_starts - doc_starts[doc_indices], len(ids)
        )
        yield pa.record_batch(
            {
                "slot": layout.order.forward(sequences),
                "offset": fragment_starts % seq_len,
                "ids": pack_binary(ids, bounds),
            }
        )


def _write_shard(uri: str, layout: ShardLayout, batches: Batches) -> Batches:
    """Stream one range of slots to its shard file. Each task attempt writes a unique temp file, then renames it."""
    chunk_iter = chunks(batches, "ids")
    if (first_chunk := next(chunk_iter, None)) is None:
        return
    shard = first_chunk["slot"][0].as_py() // layout.shard_sequences
    last_sequence_slot = layout.order.forward([layout.sequences - 1])[0]
    padding = np.full(
        -layout.tokens % layout.sequence_length, layout.pad_id, layout.dtype
    )
    file_system, path = resolve_arrow_path(uri)
    temp_path = f"{path}/_attempt-{uuid4().hex}"
    checksum = 0
    with file_system.open_output_stream(temp_path) as file:
        for chunk in chain([first_chunk], chunk_iter):
            ids, bounds = unpack_binary(chunk["ids"], layout.dtype)
            remaining_capacity = (
                layout.sequence_length - chunk["offset"].to_numpy() - np.diff(bounds)
            )
            for end_of_stream in bounds[1:][
                (chunk["slot"].to_numpy() == last_sequence_slot)
                & (remaining_capacity == len(padding))
            ]:
                ids = np.insert(ids, end_of_stream, padding)
            file.write(ids)
            checksum = zlib.crc32(ids, checksum)
        size = file.tell()
    if size != layout.stride * min(
        layout.shard_sequences, layout.sequences - shard * layout.shard_sequences
    ):
        raise RuntimeError(
            f"shard {shard} is incomplete: the documents changed while they were being written"
        )
    file_system.move(temp_path, f"{path}/{layout.file_name(shard)}")
    yield pa.record_batch({"shard": [shard], "bytes": [size], "crc32": [checksum]})


def _read_shards(
    uri: str, layout: ShardLayout, from_slot: int, batches: Batches
) -> Batches:
    file_system, path = resolve_arrow_path(uri)
    slots_per_read = max(1, CHUNK_BYTES // layout.stride)
    for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
        shard_start = shard * layout.shard_sequences
        shard_end = min(shard_start + layout.shard_sequences, layout.sequences)
        with file_system.open_input_file(f"{path}/{layout.file_name(shard)}") as file:
            for first_slot in range(
                max(shard_start, from_slot), shard_end, slots_per_read
            ):
                slots = np.arange(
                    first_slot, min(first_slot + slots_per_read, shard_end)
                )
                content = file.read_at(
                    len(slots) * layout.stride,
                    (first_slot - shard_start) * layout.stride,
                )
                sequences = layout.order.backward(slots)
                remaining_tokens = layout.tokens - sequences * layout.sequence_length
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence": sequences,
                        "shard": slots // layout.shard_sequences,
                        "byte_offset": (slots - shard_start) * layout.stride,
                        "n_tokens": np.minimum(
                            remaining_tokens, layout.sequence_length
                        ),
                        "ids": pack_binary(
                            np.frombuffer(content, np.uint8),
                            np.arange(len(slots) + 1) * layout.stride,
                        ),
                    }
                )
