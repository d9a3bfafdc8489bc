"""Test pattern-based sequence packing against the tokenizers library, best-fit decreasing and the lower bound."""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crivo.llm.length_patterns import pack_best_fit, fit_repeats, plan_sequences
from crivo.llm.packing import build_padded_sequences
from crivo.llm.pattern_packing import pack_by_patterns
from crivo.llm.pretokens import TOKEN_ID_DTYPE
from crivo.llm.queries import pattern_packed_pieces, resolve_tokenizer_path
from tests.helpers import collect_dicts
from tests.llm.corpus import (
    make_documents,
    prose,
    make_edge_case_texts,
    with_conflicting_columns,
)


def reference_best_fit(histogram: list[int]) -> int:
    capacity, free_space = len(histogram) - 1, []
    for length in np.repeat(np.arange(capacity + 1), histogram)[::-1].tolist():
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_sequences(plan: dict, histogram) -> int:
    packed_counts = np.zeros(len(histogram), np.int64)
    for pattern, repeats in plan.items():
        assert repeats > 0 and sum(pattern) < len(histogram)
        np.add.at(packed_counts, list(pattern), repeats)
    assert packed_counts.tolist() == list(histogram)
    return sum(plan.values())


def assert_complete_and_contiguous(
    pieces: list[dict], doc_ids: list, texts: list, capacity: int
) -> int:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    expected = Counter()
    for doc_id, text in zip(doc_ids, texts):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        piece_index = 0
        while start < len(tokens):
            length = (len(tokens) - start) % capacity or capacity
            expected[
                doc_id,
                piece_index,
                start,
                length,
                crc32(np.array(tokens[start : start + length], TOKEN_ID_DTYPE)),
            ] += 1
            start = start + length
            piece_index = piece_index + 1
    compared_columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert (
        Counter(tuple(map(piece.get, compared_columns)) for piece in pieces) == expected
    )

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 12), min_size=1, max_size=20))
def test_plan_covers_any_histogram_exactly(counts):
    histogram = [0, *counts]
    assert count_sequences(
        pack_best_fit({}, histogram), histogram
    ) == reference_best_fit(histogram)
    count_sequences(plan_sequences(np.array(histogram)), histogram)


def test_fit_is_least_squares_optimum_over_all_full_patterns():
    histogram = np.append(
        0, np.random.default_rng(1).integers(1, 2000, 30) * np.arange(1, 31) // 30
    )
    fitted_repeats = fit_repeats(histogram)
    residuals = histogram.astype(float)
    for pattern, repeats in fitted_repeats.items():
        np.subtract.at(residuals, list(pattern), repeats)
    triples = [
        [first, second, 30 - first - second]
        for first in range(31)
        for second in range(31 - first)
    ]
    assert min(fitted_repeats.values()) > 0 and np.abs(residuals).max() > 100
    assert max(residuals[triple].sum() for triple in triples) < 0.5
    assert max(abs(residuals[list(pattern)].sum()) for pattern in fitted_repeats) < 0.5


@pytest.mark.parametrize("shortest, longest", [(100, 150), (150, 600)])
def test_pattern_packing_approaches_lower_bound_and_beats_best_fit(shortest, longest):
    histogram = np.bincount(
        np.random.default_rng(2).integers(shortest, longest, 30_000), minlength=1025
    )
    lower_bound = histogram @ np.arange(1025) / 1024
    assert (
        count_sequences(plan_sequences(histogram), histogram)
        < 1.001 * lower_bound
        < 0.998 * reference_best_fit(histogram)
    )


def test_plan_stays_small_for_a_trillion_pieces_and_long_sequences():
    histogram = np.append(
        0,
        np.random.default_rng(3).integers(10**8, 10**9, 5000)
        // np.arange(1, 5001) ** 0.2,
    )
    plan = plan_sequences(histogram := histogram.astype(np.int64))
    assert len(plan) < 30_000
    assert count_sequences(plan, histogram) < 1.002 * (
        histogram @ np.arange(5001) / 5000
    )


def test_packs_every_piece_without_overlap(spark, tiny_batches, either_route):
    rng = Random(4)
    boundary_texts = [" the" * 63, " the" * 64, " the" * 127]
    texts = [
        *make_edge_case_texts(),
        *boundary_texts,
        *(prose(rng, rng.randrange(40)) for _ in range(300)),
    ]
    doc_ids = [None, *(i // 2 for i in range(len(texts) - 1))]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, doc_ids), "length", "task", "piece"
    )
    packed_df = pack_by_patterns(
        docs_df.union(docs_df),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        sequence_tokens=64,
    )
    pieces = collect_dicts(packed_df)
    num_sequences = assert_complete_and_contiguous(pieces, doc_ids * 2, texts * 2, 64)
    assert (
        num_sequences
        <= reference_best_fit(np.bincount([piece["length"] for piece in pieces])) + 1
    )
    assert all(crc32(piece["token_ids"]) == piece["ids_crc32"] for piece in pieces)
    assert build_padded_sequences(packed_df, 64).count() == num_sequences


def test_query_packs_all_documents_with_little_padding(spark, data_dir):
    warehouse_dir = str(data_dir / "sf0.01")
    docs = collect_dicts(spark.read.parquet(f"{warehouse_dir}/documents.parquet"))
    pieces = collect_dicts(pattern_packed_pieces(spark, warehouse_dir))
    num_sequences = assert_complete_and_contiguous(
        pieces, [doc["doc_id"] for doc in docs], [doc["text"] for doc in docs], 1024
    )
    assert num_sequences < 1.01 * sum(piece["length"] for piece in pieces) / 1024


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_dicts(
            pack_by_patterns(
                make_documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
            )
        )
        == []
    )
