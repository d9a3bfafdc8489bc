"""Align the tokens of two tokenizers, as needed for distillation between models with different vocabularies.

Each text is split into byte ranges, and each range produces a fragment (see ``fragments``). The ranges of a long text
are distributed across tasks, and their fragments are composed in a tree reduction with bounded fan-in.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.llm.arrays import byte_strings, find_run_offsets, flatten_bytes
from crivo.llm.batches import (
    Columns,
    iter_blocks,
    map_groups,
    map_partitions,
    columns_to_numpy,
    repartition_if_small,
    estimate_tasks_by_storage,
)
from crivo.llm.encoders import ENCODER_BLOCK_BYTES, JsonEncoder, SentencePieceEncoder
from crivo.llm.fragments import (
    FRAGMENT_FIELDS,
    TEXT_START,
    Fragment,
    compose,
    compose_all,
    build_fragment,
)
from crivo.llm.pretokens import TOKEN_ID_DTYPE
from crivo.runtime.frames import union_all
from crivo.runtime.scratch import materialize, small_row_group_options

# A range is bytes ``start`` to ``stop`` of its ``context``, which includes enough surrounding text to tokenize it.
_POSITION_FIELDS = "doc_id bigint, row_no bigint, part bigint, parts bigint"
_RANGE_SCHEMA = f"{_POSITION_FIELDS}, context binary, start bigint, stop bigint"
_FRAGMENT_SCHEMA = f"{_POSITION_FIELDS}, lossless boolean, {FRAGMENT_FIELDS}"
_POSITION_COLUMNS = ("doc_id", "row_no", "part", "parts")
_GROUP_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")

_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
    **small_row_group_options(512),
}
# Fragments are about ten times the size of their stored ranges.
_RANGE_BYTES_PER_TASK = 2 * 1024 * 1024
_INITIAL_SEARCH_BYTES = 64


def align_tokenizers(
    docs: DataFrame,
    byte_bpe_file: str | Path,
    piece_model_file: str | Path,
    range_bytes: int = 32_768,
    fan_in: int = 16,
) -> DataFrame:
    """Return one alignment per document: ``doc_id``, the token and group counts ``n_a``, ``n_b`` and ``n_groups``, the
    token ids ``a_ids`` and ``b_ids``, and the tokens per group ``a_sizes`` and ``b_sizes``. The last four are packed as
    little-endian unsigned 32-bit integers.

    Side A encodes the whole ``text``, prefixed with a space, using a byte-level BPE from a ``tokenizers`` JSON file.
    Side B uses a SentencePiece model, which adds that space itself. No string is treated as a special token. A group
    ends wherever both sides have a token boundary at the same byte offset. ``range_bytes`` and ``fan_in`` control the
    reduction tree and do not affect the result.

    A text has no tokens if it is null, empty or invalid UTF-8, or if either side's tokens do not round-trip byte for
    byte. Rows with a null or duplicate integer id are aligned like any other. Other columns are ignored. Empty input
    produces an empty result.
    """
    if range_bytes < 1 or fan_in < 2:
        raise ValueError("A range needs a byte, and a step of the tree two fragments")
    models = (
        Path(byte_bpe_file).read_text(encoding="utf-8"),
        Path(piece_model_file).read_bytes(),
    )
    split_table = _TokenizerPair(*models).cuts
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)

    def align_ranges(ranges: DataFrame) -> DataFrame:
        return map_partitions(
            ranges,
            _FRAGMENT_SCHEMA,
            lambda batches: _TokenizerPair(*broadcast_models.value).align(batches),
        )

    is_valid = F.is_valid_utf8("text") & (F.col("text") != "")
    context = (
        F.when(is_valid, F.concat(F.lit(" "), "text")).otherwise("").cast("binary")
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    is_long = F.coalesce(F.octet_length("text") >= range_bytes, F.lit(False))

    single_ranges = (
        repartition_if_small(texts.filter(~is_long))
        .select("doc_id", context.alias("context"))
        .selectExpr(
            "doc_id",
            "0L row_no",
            "0L part",
            "1L parts",
            "context",
            "0L start",
            "bigint(octet_length(context)) stop",
        )
    )
    completed = [materialize(align_ranges(single_ranges), **_WRITE_OPTIONS)]

    # Materialize the ranges to keep the row numbers stable; they distinguish documents with the same id.
    numbered_texts = texts.filter(is_long).select(
        "doc_id", F.monotonically_increasing_id(), context
    )
    ranges = materialize(
        map_partitions(
            numbered_texts,
            _RANGE_SCHEMA,
            _make_range_splitter(split_table, range_bytes),
        ),
        **_WRITE_OPTIONS,
    )
    n_tasks = estimate_tasks_by_storage(ranges, _RANGE_BYTES_PER_TASK)
    max_parts = ranges.agg(F.max("parts")).first()[0]
    pending = align_ranges(ranges.repartition(n_tasks, "row_no", "part"))
    while max_parts:
        level = materialize(
            _compose_neighbours(pending, fan_in, n_tasks),
            **_WRITE_OPTIONS | small_row_group_options(16),
        )
        completed.append(level.filter("parts = 1"))
        pending = level.filter("parts > 1")
        max_parts = -(-max_parts // fan_in) if max_parts > fan_in else 0

    group_columns = [
        F.when(F.col("lossless"), F.col(name)).otherwise(F.lit(b"")).alias(name)
        for name in _GROUP_COLUMNS
    ]
    count_sources = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}
    return (
        union_all(completed)
        .select("doc_id", *group_columns)
        .selectExpr(
            "doc_id",
            *(
                f"octet_length({source}) div {TOKEN_ID_DTYPE.itemsize} {name}"
                for name, source in count_sources.items()
            ),
            *_GROUP_COLUMNS,
        )
    )


class _TokenizerPair:
    """The two tokenizers used by a task. ``cuts`` marks the byte pairs that no token of either tokenizer spans."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        self._encoders = JsonEncoder(byte_bpe), SentencePieceEncoder(piece_model)
        if not self._encoders[0].is_byte_level:
            raise ValueError("The JSON file must hold a plain byte-level BPE")
        self.cuts = self._encoders[0].cuts & self._encoders[1].cuts
        self._spellings = [encoder.spellings() for encoder in self._encoders]

    def align(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each range's fragment and whether both tokenizers encode its context losslessly."""
        for block in iter_blocks(batches, ENCODER_BLOCK_BYTES):
            encoded = zip(
                *(encoder.encode(block["context"]) for encoder in self._encoders)
            )
            for sub_block in iter_blocks([block]):
                ranges = zip(
                    byte_strings(sub_block["context"]),
                    *columns_to_numpy(sub_block, "part", "start", "stop"),
                    encoded,
                )
                yield *sub_block.select(_POSITION_COLUMNS).columns, *zip(
                    *(self._fragment(*row) for row in ranges)
                )

    def _fragment(
        self,
        context: bytes,
        part: int,
        start: int,
        stop: int,
        encoded: tuple[bytes, bytes],
    ) -> tuple:
        sides = []
        for ids, token_bytes in zip(
            (np.frombuffer(side, TOKEN_ID_DTYPE) for side in encoded), self._spellings
        ):
            decoded, offsets = flatten_bytes(token_bytes.take(ids))
            if decoded.tobytes() != context:
                return False, *Fragment()
            token_slice = slice(*offsets[1:].searchsorted((start, stop), "right"))
            sides += ids[token_slice], offsets[1:][token_slice]
        return True, *compose(
            Fragment() if part else TEXT_START, build_fragment(*sides)
        )


def _make_range_splitter(
    split_table: np.ndarray, range_bytes: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]]:
    def split_into_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            rows = []
            for doc_id, row_no, text in zip(
                *(column.to_pylist() for column in block.columns)
            ):
                spans = list(
                    pairwise(
                        _iter_range_boundaries(
                            np.frombuffer(text, np.uint8), split_table, range_bytes
                        )
                    )
                )
                for part, (
                    (context_start, start, _),
                    (_, stop, context_stop),
                ) in enumerate(spans):
                    rows.append(
                        (
                            doc_id,
                            row_no,
                            part,
                            len(spans),
                            text[context_start:context_stop],
                            start - context_start,
                            stop - context_start,
                        )
                    )
            yield list(zip(*rows))

    return split_into_ranges


def _iter_range_boundaries(
    text: np.ndarray, split_table: np.ndarray, range_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each range boundary with the split points (offsets that no token can span) before and after it.

    The bytes between the two split points belong to both adjacent contexts. This overlap never contains another
    boundary, so even a text with no split points is tokenized only twice.
    """
    yield 0, 0, 0
    boundary = range_bytes
    while boundary < len(text):
        next_split = boundary - 1 + _find_first_split(text[boundary - 1 :], split_table)
        yield boundary + 1 - _find_first_split(
            text[boundary::-1], split_table.T
        ), boundary, next_split
        boundary = (next_split // range_bytes + 1) * range_bytes
    yield len(text), len(text), len(text)


def _find_first_split(text: np.ndarray, split_table: np.ndarray) -> int:
    """Return the first offset in ``text`` where ``split_table`` allows a split, or the text length if there is none."""
    offset = 0
    while offset < len(text):
        chunk = text[offset : 2 * offset + _INITIAL_SEARCH_BYTES + 1]
        matches = np.flatnonzero(split_table[chunk[:-1], chunk[1:]])
        if len(matches):
            return offset + int(matches[0]) + 1
        offset = 2 * offset + _INITIAL_SEARCH_BYTES
    return len(text)


def _compose_neighbours(fragments: DataFrame, fan_in: int, n_tasks: int) -> DataFrame:
    """Run one level of the tree reduction, composing every ``fan_in`` consecutive fragments of a document into one."""

    def compose_nodes(batch: pa.RecordBatch) -> Iterator[Columns]:
        row_numbers, parts = columns_to_numpy(batch, "row_no", "part")
        for start, stop in pairwise(find_run_offsets(row_numbers, parts // fan_in)):
            children = batch.slice(start, stop - start).to_pylist()
            doc_id, row_no, part, n_parts = (
                children[0][name] for name in _POSITION_COLUMNS
            )
            composed = compose_all(
                Fragment(*(child[name] for name in Fragment._fields))
                for child in children
            )
            lossless = all(child["lossless"] for child in children)
            yield [
                [value]
                for value in (
                    doc_id,
                    row_no,
                    part // fan_in,
                    -(-n_parts // fan_in),
                    lossless,
                    *composed,
                )
            ]

    nodes = fragments.withColumn(
        "node", F.xxhash64("row_no", F.expr(f"part div {fan_in}"))
    )
    return map_groups(
        nodes, ["node", "row_no", "part"], _FRAGMENT_SCHEMA, compose_nodes, n_tasks
    )
