"""Byte-level BPE with a global shuffle of distinct words, so each distinct word in the corpus is encoded only once.

1. Each block of documents is split into pre-tokens and dictionary-encoded. A *slot* is a word's index in the block's
   dictionary, and the block's *layout* stores the slot at each position.
2. Words are hash-partitioned, so all occurrences of a word reach the same task, which encodes it once.
3. Token ids are shuffled back and joined to the block's layout on slot to restore the original order.

Each word is shuffled once per block regardless of its frequency, so no word becomes a hot key. A block sends one
compressed message per destination bucket, plus one for its layout. The bucket count scales with the measured corpus
size, which bounds the number of words each task has to cache.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from crivo.llm.arrays import (
    to_binary_array,
    byte_strings,
    find_run_offsets,
    split_balanced_ranges,
    flatten_bytes,
    sizes_to_offsets,
)
from crivo.llm.batches import (
    Columns,
    iter_blocks,
    map_groups,
    map_partitions,
    repartition_if_small,
    estimate_tasks_by_volume,
    with_computed_columns,
)
from crivo.llm.pretokens import TOKEN_ID_DTYPE, WORD_BLOCK_BYTES, explode_pretokens

_PRETOKENS_PER_BATCH = 1 << 18
_COMPRESSION_LEVEL = 9
# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"

# A layout message holds the document ids, their pre-token counts, and the slot at each position. Other messages hold
# delta-encoded slots; their content is words before encoding, and token ids (with per-word counts in sizes) after.
_MESSAGE_SCHEMA = "block bigint, route bigint, doc_ids array<bigint>, slots binary, sizes binary, content binary"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a mapping from token to rank. Ranks are also the token ids."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize ``text`` and return the integer ``doc_id``, ``n_tokens`` and ``token_ids`` for each input row.

    Token ids are packed as little-endian uint32. Special tokens are not recognized, and null text is treated as empty.
    Rows with a null or duplicate ``doc_id`` are encoded normally. Other columns are ignored, and empty input produces
    an empty result. ``ranks`` must contain all 256 single-byte tokens.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(ranks))
    buckets = estimate_tasks_by_volume(docs, "text")
    texts_df = repartition_if_small(docs.select(F.col("doc_id").cast("bigint"), "text"))
    messages_df = _partition_by_bucket(texts_df, buckets)
    encoded_df = map_partitions(
        messages_df,
        _MESSAGE_SCHEMA,
        lambda batches: _encode_words(broadcast_ranks.value, batches),
    )
    return map_groups(
        encoded_df,
        ["block"],
        "doc_id bigint, n_tokens bigint, token_ids binary",
        _reassemble_blocks,
        buckets,
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a ``decoded`` column containing the bytes decoded from ``token_ids``.

    The id-to-bytes lookup table is only as large as the vocabulary, so it is broadcast. Null ``token_ids`` decode to
    empty bytes, and an out-of-vocabulary id raises an error. Other columns are preserved.
    """
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(
        pa.array(tokens, pa.binary())
    )

    def decode_batch(token_ids: pa.Array) -> Columns:
        data, offsets = flatten_bytes(token_ids)
        ids = data.view(TOKEN_ID_DTYPE)
        if (
            ids.max(initial=0) >= len(broadcast_tokens.value)
            or (token_bytes := broadcast_tokens.value.take(ids)).null_count
        ):
            raise ValueError("A token id is not in the vocabulary")
        decoded, token_offsets = flatten_bytes(token_bytes)
        return [
            to_binary_array(decoded, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize])
        ]

    return with_computed_columns(
        encoded_df, ["token_ids"], "decoded binary", lambda: decode_batch
    )


def merge_bytes(ranks: Mapping[bytes, int], word: bytes) -> list[int]:
    """Encode one pre-token by repeatedly merging the lowest-ranked adjacent pair, taking the leftmost on ties.

    A heap of candidate merges keeps this fast even for words that are millions of bytes long.
    """
    get_rank, size = ranks.get, len(word)
    if (word_rank := get_rank(word)) is not None:
        return [word_rank]
    # stops[pos] is the exclusive end of the segment starting at pos, or 0 if it was merged into the previous segment.
    stops = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, stop = heapq.heappop(merge_heap)
        middle = stops[start]
        if not middle or stops[middle] != stop:
            continue
        stops[start], stops[middle], prev_starts[stop] = stop, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : stop])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], stop))
        if stop < size and (rank := get_rank(word[start : stops[stop]])) is not None:
            heapq.heappush(merge_heap, (rank, start, stops[stop]))
    return [ranks[word[start : stops[start]]] for start in range(size) if stops[start]]


def _partition_by_bucket(texts_df: DataFrame, buckets: int) -> DataFrame:
    """Build messages with one partition per bucket. Hashing ``route`` would leave a third of the partitions empty."""
    messages_df = map_partitions(
        texts_df, _MESSAGE_SCHEMA, partial(_explode_blocks, buckets)
    )
    return messages_df.repartitionById(
        buckets, F.pmod("route", F.lit(buckets)).cast("int")
    )


def _explode_blocks(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block_index, block in enumerate(iter_blocks(batches, WORD_BLOCK_BYTES)):
        # Hash the content into the block id so messages from task attempts that read different rows are never mixed.
        block_id = (
            xxh3_64_intdigest(
                flatten_bytes(block["text"])[0],
                TaskContext.get().partitionId() << 32 | block_index,
            )
            >> 1
        )
        yield from _parcels(block_id, block, buckets)


def _parcels(block_id: int, block: pa.RecordBatch, buckets: int) -> Iterator[Columns]:
    distinct_words, slots, offsets = explode_pretokens(block["text"])
    # Assign the lowest slots to the most frequent words for better compression.
    word_counts = np.zeros(len(distinct_words), np.int64)
    np.add.at(word_counts, slots, 1)
    frequency_order = np.argsort(-word_counts, kind="stable")
    layout = _compress_ids(np.argsort(frequency_order).astype(TOKEN_ID_DTYPE)[slots])
    yield [block_id], [block_id], [block["doc_id"].to_pylist()], [layout], [
        _compress_ids(np.diff(offsets))
    ], [None]

    words = np.array(byte_strings(distinct_words.take(frequency_order)), object)
    bucket_ids = np.fromiter(
        map(xxh3_64_intdigest, words), np.uint64, len(words)
    ) % np.uint64(buckets)
    bucket_order = np.argsort(bucket_ids, kind="stable")
    for start, stop in pairwise(find_run_offsets(bucket_ids[bucket_order])):
        bucket_slots = bucket_order[start:stop]
        content = zstandard.compress(
            _WORD_SEPARATOR.join(words[bucket_slots]), _COMPRESSION_LEVEL
        )
        yield [block_id], [int(bucket_ids[bucket_slots[0]])], [None], [
            _compress_ids(np.diff(bucket_slots, prepend=0))
        ], [None], [content]


def _encode_words(
    ranks: Mapping[bytes, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Replace the words in each message with their token ids. Layout messages pass through unchanged."""

    @cache
    def encode_word(word: bytes) -> bytes:
        return np.array(merge_bytes(ranks, word), TOKEN_ID_DTYPE).tobytes()

    for message in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        if message["doc_ids"][0].is_valid:
            yield message.columns
            continue
        ids = list(
            map(
                encode_word,
                zstandard.decompress(message["content"][0].as_py()).split(
                    _WORD_SEPARATOR
                ),
            )
        )
        sizes = (
            np.fromiter(map(len, ids), np.int64, len(ids)) // TOKEN_ID_DTYPE.itemsize
        )
        yield *message.columns[:4], [_compress_ids(sizes)], [
            _compress_ids(np.frombuffer(b"".join(ids), TOKEN_ID_DTYPE))
        ]


def _reassemble_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
    for start, stop in pairwise(find_run_offsets(batch["block"].to_numpy())):
        messages = batch.slice(start, stop - start).to_pylist()
        (layout,) = (message for message in messages if message["doc_ids"] is not None)
        slots = _decompress_ids(layout["slots"])
        sizes = _decompress_ids(layout["sizes"])
        ids_by_slot = _ids_by_slot(
            [message for message in messages if message is not layout]
        )
        if len(slots) and len(ids_by_slot) != slots.max() + 1:
            raise RuntimeError(
                "The input changed between two attempts at a task; store it before encoding it"
            )
        offsets = sizes_to_offsets(sizes)
        for first, last in split_balanced_ranges(sizes, _PRETOKENS_PER_BATCH):
            ids, word_offsets = flatten_bytes(
                ids_by_slot.take(slots[offsets[first] : offsets[last]])
            )
            doc_offsets = word_offsets[offsets[first : last + 1] - offsets[first]]
            yield layout["doc_ids"][first:last], np.diff(
                doc_offsets
            ) // TOKEN_ID_DTYPE.itemsize, to_binary_array(ids, doc_offsets)


def _ids_by_slot(messages: list[dict]) -> pa.BinaryArray:
    if not messages:
        return pa.array([], pa.binary())
    slots = np.concatenate(
        [np.cumsum(_decompress_ids(message["slots"])) for message in messages]
    )
    ids, sizes = (
        np.concatenate([_decompress_ids(message[field]) for message in messages])
        for field in ("content", "sizes")
    )
    return to_binary_array(ids, sizes_to_offsets(sizes)).take(np.argsort(slots))


def _compress_ids(values: np.ndarray) -> bytes:
    """Split 32-bit integers into byte planes, least significant first, and compress them.

    The low bytes are stably sorted by the second byte, so those of the most frequent values are contiguous.
    """
    planes = (
        values.astype(TOKEN_ID_DTYPE, copy=False).view(np.uint8).reshape(-1, 4).T.copy()
    )
    planes[0] = planes[0][np.argsort(planes[1], kind="stable")]
    return zstandard.compress(planes.tobytes(), _COMPRESSION_LEVEL)


def _decompress_ids(data: bytes) -> np.ndarray:
    stored_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    planes = stored_planes.copy()
    planes[0][np.argsort(planes[1], kind="stable")] = stored_planes[0]
    return planes.T.ravel().view(TOKEN_ID_DTYPE)
