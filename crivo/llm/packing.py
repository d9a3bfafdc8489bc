"""Pack documents into training sequences with Sum-of-Squares online bin packing.

A *window* is a bin, i.e. a sequence being filled, and its *level* is its token count. An array counts the open windows
at each level, and each document is assigned to the level that minimises the sum of the squared counts (Csirik et al.,
"On the Sum-of-Squares Algorithm for Bin Packing", 2006). This keeps a wide range of gap sizes available, so most
windows are closed by an exact fit. Each task packs its own partition in a streaming pass, so packing needs no shuffle.
"""

from collections import deque
from collections.abc import Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.llm.batches import Columns, iter_blocks, map_partitions, repartition_if_small
from crivo.llm.encoders import ENCODER_BLOCK_BYTES, JsonEncoder
from crivo.llm.pretokens import TOKEN_ID_DTYPE

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
_WINDOWS_PER_BATCH = 256


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | Path,
    sequence_tokens: int = 2048,
    eos_id: int = 1,
    min_piece: int = 8,
    max_open_windows: int = 4096,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece: ``doc_id``, ``start``, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``token_ids`` (little-endian unsigned 32-bit integers).

    Each ``text`` is encoded in full with a ``tokenizers`` JSON file, without special-token matching, and ``eos_id`` is
    appended. A document longer than a sequence fills whole sequences first. When a task finishes or exceeds
    ``max_open_windows``, the contents of its emptiest windows are split to fill the gaps in the others; gaps smaller
    than ``min_piece`` tokens are left as padding. Sequence ids are unique but not consecutive. Each task emits only
    complete sequences, so retrying a failed task does not affect the others.

    A null or empty text encodes to just ``eos_id``. Rows with a null or duplicate integer id are packed normally. Ties
    between levels go to the highest level. Other columns are ignored, and empty input returns an empty result.
    """
    if sequence_tokens < 1 or min_piece < 1:
        raise ValueError("Sequences and pieces need room for at least one token")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = JsonEncoder(tokenizer_json.value)
        packer = SumOfSquaresPacker(sequence_tokens, min_piece)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for block in iter_blocks(batches, ENCODER_BLOCK_BYTES):
            for doc_id, ids in zip(
                block["doc_id"].to_pylist(), tokenizer.encode(block["text"])
            ):
                packer.add(
                    Piece(
                        doc_id,
                        0,
                        len(ids) // TOKEN_ID_DTYPE.itemsize + 1,
                        ids + eos_bytes,
                    )
                )
                if packer.n_open > max_open_windows:
                    packer.top_up()
                if len(packer.closed) >= _WINDOWS_PER_BATCH:
                    yield _build_piece_columns(packer.take_closed(), sequence_ids)
        packer.finish()
        if packer.closed:
            yield _build_piece_columns(packer.take_closed(), sequence_ids)

    texts = repartition_if_small(docs.select(F.col("doc_id").cast("bigint"), "text"))
    return map_partitions(texts, f"{_PIECE_SCHEMA}, token_ids binary", pack_partition)


def build_padded_sequences(
    pieces: DataFrame, sequence_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``token_ids`` and the piece ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        F.col("pieces.token_ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        token_ids,
        sequence_tokens * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
    )
    grouped = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped.select(
        "sequence_id",
        padded.alias("token_ids"),
        F.col("pieces.length").alias("lengths"),
    )


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    token_ids: bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // TOKEN_ID_DTYPE.itemsize

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.token_ids[
            start * TOKEN_ID_DTYPE.itemsize : stop * TOKEN_ID_DTYPE.itemsize
        ]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


class SumOfSquaresPacker:
    """Per-task bin packer that tracks open windows by level and buffers ``closed`` ones until they are emitted."""

    def __init__(self, capacity: int, min_piece: int = 1):
        self.closed: list[list[Piece]] = []
        self.n_open = 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self._capacity = capacity
        self._min_piece = min_piece

    def add(self, document: Piece) -> None:
        for start in range(0, document.length, self._capacity):
            piece = document.part(start, start + self._capacity)
            level = self.best_level(piece.length)
            self._put([*self._take(level), piece], level + piece.length)

    def best_level(self, size: int) -> int:
        """Return the level at which a piece minimises the sum of squared counts; 0 means a new window."""
        source_counts = self.counts[: self._capacity - size + 1]
        target_counts = self.counts[size:]
        cost_deltas = 2 * (target_counts - source_counts) + 2
        # Empty and full windows are excluded from the sum.
        cost_deltas[0] -= 1
        cost_deltas[-1] -= 1
        cost_deltas[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())

    def top_up(self) -> None:
        """Fill and close the fullest windows with pieces from the emptiest, until at most one remains open."""
        windows = deque(
            self._take(level)
            for level in np.repeat(np.arange(len(self.counts)), self.counts)
        )
        while len(windows) > 1:
            gap = self._capacity - _count_window_tokens(windows[-1])
            if gap < self._min_piece:
                self.closed.append(windows.pop())
                continue
            piece = windows[0].pop()
            windows[-1].append(piece.part(0, gap))
            if piece.length > gap:
                windows[0].append(piece.part(gap, piece.length))
            elif not windows[0]:
                windows.popleft()
        for window in windows:
            self._put(window, _count_window_tokens(window))

    def finish(self) -> None:
        self.top_up()
        self.closed += [self._take(level) for level in np.flatnonzero(self.counts)]

    def take_closed(self) -> list[list[Piece]]:
        closed_windows, self.closed = self.closed, []
        return closed_windows

    def _take(self, level: int) -> list[Piece]:
        if level == 0:
            return []
        self.counts[level] -= 1
        self.n_open -= 1
        return self._windows[level].pop()

    def _put(self, window: list[Piece], level: int) -> None:
        if level == self._capacity:
            self.closed.append(window)
        else:
            self.counts[level] += 1
            self.n_open += 1
            self._windows[level].append(window)


def _count_window_tokens(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)


def _build_piece_columns(
    windows: list[list[Piece]], sequence_ids: Iterator[int]
) -> Columns:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window:
            doc_id, start, doc_tokens, token_ids = piece
            rows.append(
                (
                    doc_id,
                    start,
                    piece.length,
                    doc_tokens,
                    sequence_id,
                    offset,
                    token_ids,
                )
            )
            offset += piece.length
    return list(zip(*rows))
