"""Pack whole documents into as few sequences as possible, using a single corpus-wide plan.

The corpus is reduced to a histogram of piece lengths, from which ``length_patterns`` plans how many times to repeat
each length pattern. Each piece is then ranked among pieces of the same length, and that rank determines its slot in
the plan. Pieces are ranked in the task that tokenized them, so ranking only shuffles per-task counts by length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crivo.llm.batches import Columns, iter_blocks, map_partitions, repartition_if_small
from crivo.llm.encoders import ENCODER_BLOCK_BYTES, JsonEncoder
from crivo.llm.length_patterns import Pattern, plan_sequences
from crivo.llm.pretokens import TOKEN_ID_DTYPE
from crivo.runtime.frames import local_frame
from crivo.runtime.scratch import materialize, small_row_group_options
from crivo.runtime.skew import lookup_join

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, task int, rank_in_task bigint, token_ids binary"
_PLACEMENT_SCHEMA = "length bigint, first_rank bigint, seats bigint, per_sequence int, first_sequence bigint, first_offset int"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
    **small_row_group_options(4096),
}


def pack_by_patterns(
    docs: DataFrame,
    tokenizer_path: str | Path,
    sequence_tokens: int = 1024,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece: ``doc_id``, ``piece`` (its index), ``start``,
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and ``token_ids`` (little-endian unsigned 32-bit integers).

    Each ``text`` is encoded in full with a ``tokenizers`` JSON file, without special-token matching, and ``eos_id`` is
    appended. Only documents longer than a sequence are split; each piece fills a sequence, except that the first may
    be shorter. Sequence ids are consecutive from 0. Use ``build_padded_sequences`` to assemble the sequences.

    A null or empty text encodes to just ``eos_id``, and invalid UTF-8 is replaced with U+FFFD. Rows with a null or
    duplicate integer id are packed normally. Pieces of equal length are assigned slots in read order. Other columns
    are ignored, and empty input returns an empty result.
    """
    if sequence_tokens < 1:
        raise ValueError("Sequences need room for at least one token")
    spark = docs.sparkSession
    pieces = materialize(
        _tokenize_into_pieces(docs, tokenizer_path, sequence_tokens, eos_id),
        **_WRITE_OPTIONS
    )
    task_counts = pieces.groupBy("length", "task").count()

    histogram = np.zeros(sequence_tokens + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    placements = local_frame(
        spark, list(_iter_placements(plan_sequences(histogram))), _PLACEMENT_SCHEMA
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    rank_offsets = task_counts.select(
        "length", "task", preceding_count.alias("head_start")
    )
    # Compute the checksum before the joins so token_ids can be pruned if the caller does not select it.
    checksummed = pieces.withColumn("ids_crc32", F.crc32("token_ids"))
    ranked = lookup_join(checksummed, rank_offsets, ["length", "task"], "inner")
    joined = ranked.join(F.broadcast(placements), "length").selectExpr(
        "*", "head_start + rank_in_task - first_rank AS seat"
    )
    return joined.filter("seat >= 0 AND seat < seats").selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "first_sequence + seat div per_sequence AS sequence_id",
        "first_offset + seat % per_sequence * length AS offset",
        "token_ids",
    )


def _tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, sequence_tokens: int, eos_id: int
) -> DataFrame:
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = JsonEncoder(tokenizer_json.value)
        partition_id = TaskContext.get().partitionId()
        length_counts = Counter()
        for block in iter_blocks(batches, ENCODER_BLOCK_BYTES):
            encoded = encoder.encode(block["text"])
            for chunk in iter_blocks([block]):
                rows = []
                for doc_id, text_ids in zip(chunk["doc_id"].to_pylist(), encoded):
                    ids = text_ids + eos_bytes
                    for piece_index, stop in enumerate(
                        range(len(ids) // itemsize, 0, -sequence_tokens)[::-1]
                    ):
                        length = min(stop, sequence_tokens)
                        token_ids = ids[(stop - length) * itemsize : stop * itemsize]
                        rows.append(
                            (
                                doc_id,
                                piece_index,
                                stop - length,
                                length,
                                partition_id,
                                length_counts[length],
                                token_ids,
                            )
                        )
                        length_counts[length] += 1
                yield list(zip(*rows))

    texts = repartition_if_small(docs.select(F.col("doc_id").cast("bigint"), "text"))
    return map_partitions(
        texts.withColumn("text", F.make_valid_utf8("text")),
        _PIECE_SCHEMA,
        tokenize_partition,
    )


def _iter_placements(plan: Mapping[Pattern, int]) -> Iterator[tuple]:
    """Yield one row per pattern and distinct length, mapping a range of piece ranks to sequences and offsets."""
    first_sequence, next_rank = 0, Counter()
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            yield length, next_rank[
                length
            ], per_sequence * repeats, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        first_sequence += repeats
