"""Exact phrase (word n-gram) counting that only materializes the text of frequent phrases.

Each text block converts its phrases to *occurrence records*: a fingerprint, a count and a pointer to one occurrence. A
shuffle sums the counts by fingerprint. Pointers for frequent fingerprints are routed back to their source blocks, where
they are resolved to text and the counts are re-aggregated by phrase bytes. This separates phrases that share a
fingerprint, so fingerprints can be short: a collision only costs an unnecessary lookup of a rare phrase.

Records are shuffled as compressed messages, one per fingerprint range. If the corpus needs more ranges than a block
can fill messages for, it is partitioned over several shuffle rounds, each subdividing the previous round's ranges.
"""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.llm.arrays import byte_strings, find_run_offsets, sizes_to_offsets, run_sums
from crivo.llm.batches import (
    MAX_TASKS,
    Columns,
    iter_blocks,
    map_groups,
    map_partitions,
    columns_to_numpy,
    repartition_if_small,
    estimate_tasks_by_storage,
    rebatch_by_group,
)
from crivo.llm.phrase_blocks import PhraseBlock
from crivo.runtime.frames import union_all
from crivo.runtime.scratch import materialize, small_row_group_options
from crivo.runtime.tuning import session_settings

UNDETERMINED = "und"

# A message is keyed either by fingerprint range and lane (a salt), or by the block that its pointers refer to.
_MESSAGE_SCHEMA = "range bigint, lane bigint, block bigint, payload binary"
_PHRASE_KEY = ["lang", "phrase", "n_words"]
_PHRASE_SCHEMA = "lang string, phrase binary, n_words int, occurrences bigint"
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    **small_row_group_options(1),
}
_MESSAGE_WRITE_OPTIONS = _BLOCK_WRITE_OPTIONS | small_row_group_options(256)
# Shuffle files are safe to delete once the shuffle's result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

# Row indices in an array of occurrence records. A record that only marks its fingerprint as frequent has pointer 0.
_PRINT, _COUNT, _BLOCK, _POINTER = _FIELDS = range(4)
# Payload header: the record count, the byte width of each field and the minimum value of each field.
_HEADER = "<I4B4q"

# With eight possible fingerprints per phrase in the corpus, at most an eighth of the frequent ones collide.
_SPARE_BITS = 3
_GROUPS_PER_TASK = 8
_BLOCKS_PER_SUM = 4
_PHRASES_IN_MEMORY = 500_000


@dataclass(frozen=True)
class PhraseLayout:
    """Partitioning settings for phrase counting. They do not affect results.

    ``fingerprint_bits`` is derived from the corpus size unless set explicitly.
    """

    block_bytes: int = 4 * 1024 * 1024
    sightings_per_group: int = 2_000_000
    fan_out_bits: int = 12
    fingerprint_bits: int | None = None


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    layout: PhraseLayout = PhraseLayout(),
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized DataFrames: each ``lang`` and ``phrase`` with at least ``min_count`` ``occurrences``,
    along with its ``n_words`` (1 to ``max_words``); and the ``total_words`` for each ``lang``.

    ASCII letters are lowercased. Texts are split into segments on ``.,;:!?`` and line breaks, and segments into words
    on spaces and tabs. A phrase is a run of words within one segment, joined by spaces; occurrences may overlap.

    A null text is treated as empty and a null language as ``und``. Rows are not deduplicated. Other columns, including
    ids, are ignored, and empty input returns empty results.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("A phrase needs a word and an occurrence")
    blocks = materialize(
        _build_blocks(docs, layout.block_bytes), **_BLOCK_WRITE_OPTIONS
    )
    word_counts = blocks.select(
        F.inline(F.arrays_zip("langs", "word_counts")).alias("lang", "words")
    )
    totals = materialize(
        word_counts.groupBy("lang").agg(F.sum("words").alias("total_words"))
    )
    max_records = max_words * (totals.agg(F.sum("total_words")).first()[0] or 0)

    pointers = _find_frequent_pointers(
        blocks, _Sorter(max_records, min_count, max_words, layout)
    )
    candidates = _resolve_pointers(blocks, pointers, max_words).withColumn(
        "phrase", F.col("phrase").cast("string")
    )
    phrase_counts = candidates.groupBy(*_PHRASE_KEY).agg(
        F.sum("occurrences").alias("occurrences")
    )
    return materialize(phrase_counts.filter(F.col("occurrences") >= min_count)), totals


def _build_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for documents in iter_blocks(batches, block_bytes):
            langs, word_counts, text = PhraseBlock.of_documents(*documents.columns)
            yield [langs], [word_counts], [zstandard.compress(text)]

    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    )
    schema = "langs array<string>, word_counts array<bigint>, text binary"
    blocks = map_partitions(
        repartition_if_small(docs.select(lang.alias("lang"), "text")),
        schema,
        encode_partition,
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _read_block(row: pa.RecordBatch) -> PhraseBlock:
    langs, word_counts, text = (row[name][0].as_py() for name in PhraseBlock._fields)
    return PhraseBlock(langs, word_counts, zstandard.decompress(text))


def _find_frequent_pointers(blocks: DataFrame, sorter: "_Sorter") -> DataFrame:
    """Return messages keyed by block that hold the occurrence records of frequent fingerprints."""
    n_tasks = min(
        max(
            (1 << sorter.group_bits) // _GROUPS_PER_TASK,
            estimate_tasks_by_storage(blocks),
        ),
        MAX_TASKS,
    )
    messages = map_partitions(blocks, _MESSAGE_SCHEMA, sorter.sight)
    pointer_dfs = []
    for range_bits in range(0, max(sorter.group_bits, 1), sorter.fan_out_bits):
        keyed = messages.selectExpr(
            f"shiftleft(range, {sorter.group_bits}) + lane AS group", "lane", "payload"
        )
        summed = map_groups(
            keyed,
            ["group"],
            _MESSAGE_SCHEMA,
            sorter.summing(range_bits + sorter.fan_out_bits),
            n_tasks,
        )
        with session_settings(blocks.sparkSession, _SHUFFLE_CLEANUP_CONF):
            round_output = materialize(summed, **_MESSAGE_WRITE_OPTIONS)
        pointer_dfs.append(
            round_output.filter("block IS NOT NULL").select("block", "payload")
        )
        messages = round_output.filter("block IS NULL")
    return union_all(pointer_dfs)


class _Sorter:
    """Executor-side logic for finding frequent fingerprints in ``2 ** group_bits`` groups of bounded size.

    A group is keyed by fingerprint range and lane (a salt). Each shuffle round uses fewer lanes and narrower ranges,
    until one lane remains. A fingerprint that is frequent within a lane has its pointers emitted there and is forwarded
    as a single marker record. This avoids skew: a phrase found in every block never sends all its records to one task.
    """

    def __init__(
        self, max_records: int, min_count: int, max_words: int, layout: PhraseLayout
    ):
        self._min_count = min_count
        self._max_words = max_words
        self.fan_out_bits = layout.fan_out_bits
        self._print_bits = layout.fingerprint_bits or min(
            max_records.bit_length() + _SPARE_BITS, 63
        )
        self.group_bits = min(
            (max_records // layout.sightings_per_group).bit_length(), self._print_bits
        )

    def sight(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block_id = row["block"][0].as_py()
            records_by_length = []
            phrases = _read_block(row).fingerprints(self._max_words, self._print_bits)
            for n_words, (fingerprints, counts, starts) in enumerate(phrases, start=1):
                records_by_length.append(
                    (
                        fingerprints.view(np.int64),
                        counts,
                        block_id,
                        starts * self._max_words + n_words,
                    )
                )
            yield from self._parcels(
                records_by_length, self.fan_out_bits, lane=hash((block_id,))
            )

    def summing(self, range_bits: int) -> Callable[[pa.RecordBatch], Iterator[Columns]]:
        def sum_groups(batch: pa.RecordBatch) -> Iterator[Columns]:
            groups, lanes = columns_to_numpy(batch, "group", "lane")
            for start, stop in pairwise(find_run_offsets(groups)):
                records = _unpack_occurrences(batch["payload"][start:stop])
                order = records[_PRINT].argsort()
                run_offsets = find_run_offsets(records[_PRINT][order])
                is_frequent = (
                    run_sums(records[_COUNT][order], run_offsets) >= self._min_count
                )
                is_frequent_record = is_frequent.repeat(np.diff(run_offsets))
                yield from _build_block_messages(records[:, order[is_frequent_record]])
                if range_bits < self.group_bits:
                    markers = (
                        records[_PRINT][order[run_offsets[:-1][is_frequent]]],
                        self._min_count,
                        0,
                        0,
                    )
                    forwarded = [markers, records[:, order[~is_frequent_record]]]
                    yield from self._parcels(
                        forwarded, range_bits + self.fan_out_bits, int(lanes[start])
                    )

        return sum_groups

    def _parcels(self, chunks: list, range_bits: int, lane: int) -> Iterator[Columns]:
        """Partition records into messages for ``2 ** range_bits`` ranges. Each chunk must be sorted by fingerprint."""
        range_bits = min(range_bits, self.group_bits)
        lane %= 1 << (self.group_bits - range_bits)
        chunks = [np.broadcast_arrays(*chunk) for chunk in chunks]
        lower_bounds = np.arange(1 << range_bits) << (self._print_bits - range_bits)
        offsets = np.array(
            [
                np.append(chunk[_PRINT].searchsorted(lower_bounds), len(chunk[_PRINT]))
                for chunk in chunks
            ]
        )
        nonempty_ranges = np.flatnonzero(np.diff(offsets.sum(axis=0)))
        payloads = []
        for range_id in nonempty_ranges:
            slices = zip(chunks, offsets[:, range_id], offsets[:, range_id + 1])
            records = np.hstack(
                [
                    [values[start:stop] for values in chunk]
                    for chunk, start, stop in slices
                ]
            )
            payloads.append(
                _pack_occurrences(records[:, records[_PRINT].argsort(kind="stable")])
            )
        yield nonempty_ranges, np.full(len(nonempty_ranges), lane), pa.nulls(
            len(nonempty_ranges)
        ), payloads


def _build_block_messages(records: np.ndarray) -> Iterator[Columns]:
    pointer_records = records[:, records[_POINTER] > 0]
    if pointer_records.size:
        pointer_records[_PRINT] = 0
        pointer_records = pointer_records[:, pointer_records[_BLOCK].argsort()]
        run_offsets = find_run_offsets(pointer_records[_BLOCK])
        payloads = [
            _pack_occurrences(pointer_records[:, start:stop])
            for start, stop in pairwise(run_offsets)
        ]
        yield pa.nulls(len(payloads)), pa.nulls(len(payloads)), pointer_records[_BLOCK][
            run_offsets[:-1]
        ], payloads


def _resolve_pointers(
    blocks: DataFrame, pointers: DataFrame, max_words: int
) -> DataFrame:
    """Resolve pointers to phrase text and partially aggregate their counts across the blocks in each partition."""

    def lookup_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in rebatch_by_group(batches, "block"):
            for start, stop in pairwise(
                find_run_offsets(*columns_to_numpy(batch, "block"))
            ):
                if stop - start > 1:
                    records = _unpack_occurrences(batch["payload"][start + 1 : stop])
                    phrase_starts, extra_words = np.divmod(
                        records[_POINTER] - 1, max_words
                    )
                    phrase_columns = _read_block(batch.slice(start, 1)).phrases(
                        phrase_starts, extra_words + 1
                    )
                    yield pa.table(
                        [*phrase_columns, extra_words + 1, records[_COUNT]],
                        [*_PHRASE_KEY, "occurrences"],
                    )

    combined = blocks.unionByName(pointers, allowMissingColumns=True).repartition(
        estimate_tasks_by_storage(blocks), "block"
    )
    sorted_rows = combined.sortWithinPartitions("block", F.isnull("text"))
    return map_partitions(
        sorted_rows,
        _PHRASE_SCHEMA,
        lambda batches: _aggregate_phrase_counts(lookup_phrases(batches)),
    )


def _aggregate_phrase_counts(tables: Iterator[pa.Table]) -> Iterator[Columns]:
    """Sum counts by phrase, flushing the partial sums whenever they exceed ``_PHRASES_IN_MEMORY`` rows."""
    totals = []
    while chunk := list(islice(tables, _BLOCKS_PER_SUM)):
        grouped = pa.concat_tables(totals + chunk).group_by(
            _PHRASE_KEY, use_threads=False
        )
        totals = [
            grouped.aggregate([("occurrences", "sum")]).rename_columns(
                {"occurrences_sum": "occurrences"}
            )
        ]
        if len(totals[0]) > _PHRASES_IN_MEMORY:
            yield from (batch.columns for batch in totals.pop().to_batches())
    yield from (batch.columns for total in totals for batch in total.to_batches())


def _pack_occurrences(records: np.ndarray) -> bytes:
    """Serialize records, delta-encoding the sorted fingerprints and storing other fields relative to their minimum.

    Each field uses only as many bytes as it needs and is split into byte planes to improve compression.
    """
    min_values = records.min(axis=1)
    fields = records - min_values[:, None]
    fields[_PRINT, 1:] = np.diff(records[_PRINT])
    widths = [
        (max_value.bit_length() + 7) // 8 for max_value in fields.max(axis=1).tolist()
    ]
    planes = (
        (fields[field] >> 8 * byte).astype(np.uint8)
        for field in _FIELDS
        for byte in range(widths[field])
    )
    return struct.pack(
        _HEADER, fields.shape[1], *widths, *min_values
    ) + zstandard.compress(b"".join(planes), 1)


def _unpack_occurrences(payloads: pa.Array) -> np.ndarray:
    packed = byte_strings(payloads)
    offsets = sizes_to_offsets(
        [struct.unpack_from(_HEADER, payload)[0] for payload in packed]
    )
    records = np.zeros((len(_FIELDS), offsets[-1]), np.int64)
    for payload, (start, stop) in zip(packed, pairwise(offsets)):
        count, *metadata = struct.unpack_from(_HEADER, payload)
        body = zstandard.decompress(payload[struct.calcsize(_HEADER) :])
        planes = iter(np.frombuffer(body, np.uint8).reshape(-1, count))
        for field, values, width, min_value in zip(
            _FIELDS, records[:, start:stop], metadata, metadata[len(_FIELDS) :]
        ):
            for byte in range(width):
                values |= next(planes).astype(np.int64) << 8 * byte
            if field == _PRINT:
                np.cumsum(values, out=values)
            values += min_value
    return records
