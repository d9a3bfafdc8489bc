"""Removing passages that an earlier document already holds, behind a count-min prefilter.

The first pass counts every window in a count-min sketch, made per partition and merged. The second pass groups
exactly those windows that the sketch estimates to be repeated. An estimate is never too low, so no repeat is lost.

A window's cells follow from its *anchor*: the least hash among its runs of half as many words. Equal windows have
equal anchors, which is all that a count-min sketch asks of its hash functions. Neighbouring windows mostly share
theirs too, so that one update and one lookup serve about thirteen of them.

The sketch has four rows of counters that stop at two. It is a table of 64-counter *plates*, each with sixteen cells
of every row, and all cells of one window lie on one plate. It thus grows with the corpus, and no machine need hold it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from crivo.llm.arrays import (
    as_lists,
    byte_strings,
    find_run_offsets,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_sums,
    mix64,
)
from crivo.llm.batches import (
    Columns,
    iter_blocks,
    map_groups,
    map_partitions,
    columns_to_numpy,
    repartition_if_small,
    with_computed_columns,
)
from crivo.llm.grouping import join_on_keys, shuffle_join_on_keys
from crivo.llm.words import ngram_hashes, word_hashes
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import fits_broadcast, salted_join
from crivo.runtime.tuning import ROWS_PER_SLICE

_SKETCH_ROWS, _CELLS_PER_ROW = 4, 16
_BATCHES_PER_SKETCH = 100
_GROUPING_BLOCK_BYTES = 4 * 1024 * 1024
# Approximate number of anchor runs (consecutive windows with the same anchor) in a block of typical text.
_RUNS_PER_BLOCK = 32_768

# Rows with the same id can have different texts, so the row key includes a hash of both. Unlike the id or the
# text alone, that hash is evenly distributed across tasks.
_ROW_KEY_FIELDS = "id bigint, row_hash bigint"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, anchors_per_plate: int = 4
) -> DataFrame:
    """Remove from ``docs`` the words of every window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. A window is ``window_words`` consecutive
    input words, identified by a 128-bit digest. ``text`` keeps its whitespace between the remaining words. ``n_words``
    and ``n_removed`` are word counts, and ``removed_spans`` gives the zero-based positions of the removed words, with
    ``stop`` exclusive. Raising ``anchors_per_plate`` makes the sketch denser, which only slows down the second pass.

    A null text stays null and has no words. Repeats within a document, or among rows with the same id, are kept. A row
    with a null id is left unchanged and causes no removals in other rows. Other columns pass through unless they share
    a name with an output column. Empty input produces an empty result.
    """
    row_key = {
        "id": F.col("doc_id").cast("bigint"),
        "row_hash": F.xxhash64("doc_id", "text"),
    }
    keyed_text_columns = [
        *(value.alias(name) for name, value in row_key.items()),
        "text",
    ]
    texts = repartition_if_small(docs.select(*keyed_text_columns).dropna())
    runs = materialize(
        map_partitions(
            texts,
            f"{_ROW_KEY_FIELDS}, start int, stop int, anchor bigint",
            partial(_find_anchor_runs, window_words),
        )
    )
    n_runs = runs.count()
    candidate_spans = materialize(
        _merge_spans(
            _filter_candidate_runs(runs, plates=n_runs // anchors_per_plate + 1)
        )
    )
    n_salt_buckets = (
        n_runs // (_RUNS_PER_BLOCK * ROWS_PER_SLICE.of(docs.sparkSession)) + 1
    )

    # The texts are joined to spans twice. Broadcast the spans if they fit; otherwise shuffle the texts once for both joins.
    if fits_broadcast(candidate_spans):
        candidate_texts = texts.join(F.broadcast(candidate_spans), list(row_key))
        docs_with_spans = join_on_keys(
            repartition_if_small(docs),
            row_key,
            _find_duplicate_spans(candidate_texts, window_words, n_salt_buckets),
            "left",
        )
    else:
        candidate_texts = (
            shuffle_join_on_keys(docs, row_key, candidate_spans)
            .select(*keyed_text_columns, "spans")
            .dropna()
        )
        docs_with_spans = shuffle_join_on_keys(
            docs,
            row_key,
            _find_duplicate_spans(candidate_texts, window_words, n_salt_buckets),
        )
    docs_with_spans = docs_with_spans.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array().cast(_SPANS_TYPE))
    )
    schema = "text string, n_words bigint, n_removed bigint"
    return with_computed_columns(
        docs_with_spans, ["text", "removed_spans"], schema, lambda: _remove_spans
    )


def _find_anchor_runs(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit one row for each run of consecutive windows with the same anchor."""
    ngram_size = (window_words + 1) // 2
    ngrams_per_window = window_words - ngram_size + 1
    for block in iter_blocks(batches):
        min_hashes, ngram_offsets = ngram_hashes(
            *word_hashes(byte_strings(block["text"])), ngram_size
        )
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        window_counts = np.maximum(np.diff(ngram_offsets) - ngrams_per_window + 1, 0)
        anchors = min_hashes[concat_ranges(ngram_offsets[:-1], window_counts)]
        offsets = sizes_to_offsets(window_counts)
        row_indices = offsets_to_run_ids(offsets)
        run_offsets = find_run_offsets(anchors, row_indices)
        row_indices = row_indices[run_offsets[:-1]]
        ids, row_hashes = (
            column[row_indices] for column in columns_to_numpy(block, "id", "row_hash")
        )
        starts = run_offsets[:-1] - offsets[row_indices]
        stops = run_offsets[1:] - offsets[row_indices]
        yield ids, row_hashes, starts, stops, mix64(anchors[run_offsets[:-1]]).view(
            np.int64
        )


def _filter_candidate_runs(runs: DataFrame, plates: int) -> DataFrame:
    """Return the runs whose counters reached two in every row of the merged sketch."""
    sketch_rows = range(_SKETCH_ROWS)
    cell_mask_sql = " | ".join(
        f"shiftleft(1L, {row * _CELLS_PER_ROW} + int(anchor >> {4 * row} & 15))"
        for row in sketch_rows
    )
    runs_with_cells = runs.selectExpr(
        "id",
        "row_hash",
        "start",
        "stop",
        f"(anchor >>> 16) % {plates} plate",
        f"{cell_mask_sql} cells",
    )

    schema = "plate bigint, once bigint, twice bigint, count bigint"
    updates = runs_with_cells.selectExpr("plate", "cells once", "0L twice", "1L count")
    partition_sketches = map_partitions(updates, schema, _sketch_partition)
    merged_sketch = map_groups(
        partition_sketches,
        ["plate"],
        schema,
        lambda batch: [_merge_sketch_shards(batch)],
    )
    saturated_in_every_row = " AND ".join(
        f"(twice >> {row * _CELLS_PER_ROW} & 65535) != 0" for row in sketch_rows
    )
    candidate_shards = materialize(
        merged_sketch.filter(saturated_in_every_row).drop("once")
    )
    # The sketch grows with the corpus, so always shuffle the runs to their shards instead of broadcasting it.
    joined = salted_join(
        runs_with_cells,
        candidate_shards.drop("count"),
        ["plate"],
        "inner",
        sizes=candidate_shards,
    )
    return joined.filter("(twice & cells) = cells")


def _sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    while chunk := list(islice(batches, _BATCHES_PER_SKETCH)):
        yield _merge_sketch_shards(pa.concat_batches(chunk).sort_by("plate"))


def _merge_sketch_shards(batch: pa.RecordBatch) -> Columns:
    """Merge shards with the same ``plate`` and sum their update ``count``. The batch must be sorted by ``plate``.

    A counter's bit is set in ``once`` when it is at least 1, and in ``twice`` when it reaches 2.
    """
    shard_ids, once, twice, counts = (
        column.copy()
        for column in columns_to_numpy(batch, "plate", "once", "twice", "count")
    )
    counts = run_sums(counts, find_run_offsets(shard_ids))
    while len(run_offsets := find_run_offsets(shard_ids)) <= len(shard_ids):
        is_right = (
            concat_ranges(np.zeros(len(run_offsets) - 1, int), np.diff(run_offsets)) % 2
            == 1
        )
        right = np.flatnonzero(is_right)
        twice[right - 1] |= twice[right] | (once[right - 1] & once[right])
        once[right - 1] |= once[right]
        shard_ids = shard_ids[~is_right]
        once = once[~is_right]
        twice = twice[~is_right]
    return shard_ids, once, twice, counts


def _find_duplicate_spans(
    candidate_texts: DataFrame, window_words: int, n_salt_buckets: int
) -> DataFrame:
    """Group the windows that start within the candidate ``spans``, and merge those that also occur under a smaller id.

    A very common window produces one row per block. To limit skew in a corpus with many blocks, those rows are first
    deduplicated within ``n_salt_buckets`` buckets, and only the rows with each bucket's minimum id go to the same task.
    """
    schema = f"high bigint, low bigint, {_ROW_KEY_FIELDS}, start int, extent int, repeated boolean"
    windows = map_partitions(
        candidate_texts, schema, partial(_hash_windows, window_words)
    )
    if n_salt_buckets > 1:
        windows = _mark_repeated_windows(
            windows, F.pmod(F.xxhash64("id"), F.lit(n_salt_buckets))
        )
    duplicates = (
        _mark_repeated_windows(windows)
        .filter("repeated")
        .withColumn("stop", F.col("start") + F.col("extent") + window_words)
    )
    return _merge_spans(duplicates).withColumnRenamed("spans", "removed_spans")


def _mark_repeated_windows(windows: DataFrame, *lane: Column) -> DataFrame:
    """Flag windows that also occur under a smaller id as ``repeated``, and salt their now-unneeded digests to avoid skew."""
    is_duplicate = F.min("id").over(Window.partitionBy("high", "low", *lane)) < F.col(
        "id"
    )
    updated_columns = {
        "repeated": F.expr("repeated OR beaten"),
        "high": F.expr("if(beaten, xxhash64(high, id), high)"),
    }
    return (
        windows.withColumn("beaten", is_duplicate)
        .withColumns(updated_columns)
        .drop("beaten")
    )


def _hash_windows(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Hash the windows that start within each text's ``spans``, and pre-aggregate them within each block.

    For each digest, only the block's smallest id is compared across blocks, so a very common passage sends few rows
    to its task. The other occurrences are flagged as ``repeated`` immediately, and each run of them is emitted as one
    row, whose ``extent`` is the number of windows after the first.
    """
    for block in iter_blocks(batches, _GROUPING_BLOCK_BYTES):
        digests, positions = [], []
        for text, spans in zip(byte_strings(block["text"]), block["spans"].to_pylist()):
            normalized = b" ".join([b"", *text.split(), b""])
            space_offsets = np.flatnonzero(
                np.frombuffer(normalized, np.uint8) == ord(" ")
            )
            starts = np.concatenate(
                [np.arange(span["start"], span["stop"]) for span in spans]
            )
            bounds = zip(
                space_offsets[starts].tolist(),
                space_offsets[starts + window_words].tolist(),
            )
            digests.append(
                b"".join(
                    [xxh3_128_digest(normalized[start:stop]) for start, stop in bounds]
                )
            )
            positions.append(starts)
        starts, row_indices = np.concatenate(positions), offsets_to_run_ids(
            sizes_to_offsets([len(row_starts) for row_starts in positions])
        )
        ids, row_hashes = (
            column[row_indices] for column in columns_to_numpy(block, "id", "row_hash")
        )
        digest_buffer = pa.py_buffer(b"".join(digests))
        high, low = np.frombuffer(digest_buffer, np.int64).reshape(-1, 2).T

        groups = (
            pa.Array.from_buffers(pa.binary(16), len(ids), [None, digest_buffer])
            .dictionary_encode()
            .indices.to_numpy()
        )
        min_ids = np.full(len(ids), ids.max())
        np.minimum.at(min_ids, groups, ids)
        repeated = min_ids[groups] < ids
        window_indices = np.arange(len(ids))
        run_offsets = find_run_offsets(
            row_indices, starts - window_indices, np.where(repeated, -1, window_indices)
        )
        run_starts = run_offsets[:-1]
        # Rows already flagged as repeated need no further comparison. Salt their digests with the id to avoid skew.
        salted_high = np.where(
            repeated[run_starts],
            mix64((high[run_starts] ^ ids[run_starts]).view(np.uint64)).view(np.int64),
            high[run_starts],
        )
        yield salted_high, low[run_starts], ids[run_starts], row_hashes[
            run_starts
        ], starts[run_starts], np.diff(run_offsets) - 1, repeated[run_starts]


def _merge_spans(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` intervals into one row of ``spans`` per text."""

    def merge_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, row_hashes, starts, stops = columns_to_numpy(
            batch, "id", "row_hash", "start", "stop"
        )
        order = np.lexsort((starts, row_hashes, ids))
        ids = ids[order]
        row_hashes = row_hashes[order]
        starts = starts[order]
        stops = stops[order]
        text_offsets = find_run_offsets(ids, row_hashes)
        # Shift each text into a disjoint range so that a single running maximum works for all texts.
        shift = offsets_to_run_ids(text_offsets) << 32
        max_stops = np.maximum.accumulate(stops + shift)
        span_offsets = np.flatnonzero(
            np.append(True, (starts + shift)[1:] > max_stops[:-1])
        )
        spans = pa.StructArray.from_arrays(
            [starts[span_offsets], np.maximum.reduceat(stops, span_offsets)],
            ["start", "stop"],
        )
        yield ids[text_offsets[:-1]], row_hashes[text_offsets[:-1]], as_lists(
            spans, np.searchsorted(span_offsets, text_offsets)
        )

    return map_groups(
        intervals.select("id", "row_hash", "start", "stop"),
        ["row_hash"],
        f"{_ROW_KEY_FIELDS}, spans {_SPANS_TYPE}",
        merge_batch,
    )


def _remove_spans(texts: pa.Array, removed_spans: pa.Array) -> Columns:
    cleaned_texts, n_words, n_removed = [], [], []
    for text, spans in zip(
        texts.cast(pa.large_binary()).to_pylist(), removed_spans.to_pylist()
    ):
        is_whitespace = _IS_WHITESPACE.take(
            np.frombuffer(b" " + (text or b""), np.uint8)
        )
        word_starts = np.append(
            np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]),
            len(is_whitespace) - 1,
        )
        n_words.append(len(word_starts) - 1)
        n_removed.append(sum(span["stop"] - span["start"] for span in spans))
        if spans:
            boundaries = [
                0,
                *(
                    word_starts[span[field]]
                    for span in spans
                    for field in ("start", "stop")
                ),
                len(text),
            ]
            text = b"".join(
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
            if spans[-1]["stop"] == n_words[-1]:
                text = text.rstrip()
        cleaned_texts.append(text)
    return pa.array(cleaned_texts, pa.binary()).view(pa.string()), n_words, n_removed
