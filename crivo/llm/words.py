"""Tokenization of text blocks into characters, words and word n-grams."""

from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from crivo.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_CODE_POINTS = 0x110000
_BYTES_PER_CHUNK = 1 << 18


def code_points(texts: list[str], padding: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' code points and start offsets, with ``padding`` before the first text and after each one."""
    joined = padding.join(["", *texts, ""])
    offsets = len(padding) + sizes_to_offsets(
        [len(text) + len(padding) for text in texts]
    )
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets


def all_characters() -> np.ndarray:
    """Return every Unicode code point as a string, for building lookup tables."""
    return np.arange(_CODE_POINTS, dtype=np.uint32).view("U1")


def word_hashes(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash of every word, with the offsets of each text's words."""
    words = [text.split() for text in texts]
    offsets = sizes_to_offsets([len(text_words) for text_words in words])
    return (
        np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, offsets[-1]
        ),
        offsets,
    )


def ngram_hashes(
    words: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of every word n-gram within a text, with the offsets of each text's hashes."""
    count = max(len(words) - ngram_size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for shift in range(ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes += words[shift : shift + count]
    ngram_counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    return mix64(hashes[concat_ranges(offsets[:-1], ngram_counts)]), sizes_to_offsets(
        ngram_counts
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: position ``p`` holds ``distinct[slots[p]]``, and ``offsets`` mark text boundaries."""

    distinct: pa.Array
    slots: np.ndarray
    offsets: np.ndarray


def split_texts(texts: pa.Array, is_boundary: np.ndarray) -> TokenizedTexts:
    """Split texts losslessly between adjacent bytes ``a`` and ``b`` wherever ``is_boundary[a, b]`` is true."""
    data, offsets = flatten_bytes(texts)
    if not len(data):
        return TokenizedTexts(pa.array([], pa.binary()), np.zeros(0, np.int32), offsets)
    starts_by_chunk = []
    for chunk_offset in range(1, len(data), _BYTES_PER_CHUNK):
        chunk = data[chunk_offset - 1 : chunk_offset + _BYTES_PER_CHUNK].astype(
            np.uint16
        )
        is_start = is_boundary.take(chunk[:-1] << 8 | chunk[1:])
        is_start[
            offsets[
                (offsets >= chunk_offset) & (offsets < chunk_offset + len(is_start))
            ]
            - chunk_offset
        ] = True
        starts_by_chunk.append(
            (chunk_offset + np.flatnonzero(is_start)).astype(np.int32)
        )
    starts = np.concatenate([[0], *starts_by_chunk, [len(data)]], dtype=np.int32)
    starts_by_chunk.clear()
    encoded = to_binary_array(data, starts).dictionary_encode()
    pa.default_memory_pool().release_unused()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets.astype(np.int32)),
    )


def expand_slots(
    lists: pa.ListArray, slots: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each slot with the values of ``lists[slot]``, and adjust the text ``offsets`` to match."""
    values, value_offsets = flatten_lists(lists.take(slots))
    return values, value_offsets[offsets]
