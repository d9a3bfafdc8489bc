"""Blocks of normalised text, with Rabin-Karp fingerprinting of their phrases (word n-grams).

A block holds the words of many documents, grouped by language. Each word is followed by one delimiter byte: a line
feed at the end of a segment, otherwise a space. A phrase is therefore a contiguous span of the block, identified by
the index of its first word and its word count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from crivo.llm.arrays import (
    to_binary_array,
    byte_strings,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)
from crivo.llm.words import GOLDEN_RATIO_64

# Bytes that end a segment, and bytes that separate words within a segment.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

_SPACE, _LINE_FEED = b" \n"
_NORMALISATION_TABLE = bytes.maketrans(
    SEGMENT_DELIMITERS + WORD_DELIMITERS,
    b"\n" * len(SEGMENT_DELIMITERS) + b" " * len(WORD_DELIMITERS),
).lower()


class PhraseBlock(NamedTuple):
    """Normalised text by language: the first ``word_counts[0]`` words of ``text`` are in ``langs[0]``, and so on."""

    langs: list[str]
    word_counts: list[int]
    text: bytes

    @classmethod
    def of_documents(cls, langs: pa.Array, texts: pa.Array) -> "PhraseBlock":
        encoded = langs.dictionary_encode()
        texts_by_lang = [[] for _ in encoded.dictionary]
        for lang_index, text in zip(encoded.indices.to_pylist(), byte_strings(texts)):
            texts_by_lang[lang_index].append(text)
        parts = [_normalise(b"\n".join(lang_texts)) for lang_texts in texts_by_lang]
        word_counts = [part.count(_SPACE) + part.count(_LINE_FEED) for part in parts]
        return cls(encoded.dictionary.to_pylist(), word_counts, b"".join(parts))

    def fingerprints(
        self, max_words: int, bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield fingerprints, counts and the position of one occurrence, per phrase length from 1 to ``max_words``.

        Occurrences are counted together only after verifying that their words and language match. Phrases with
        colliding fingerprints may each be split over several entries, whose counts sum to the phrase's total.
        """
        data, word_offsets = self._words()
        word_ids, hashes = self._identify(data, word_offsets)
        has_next_word = data[word_offsets[1:] - 1] == _SPACE

        # The polynomial hash of words [i, j) is (prefix_sums[j] - prefix_sums[i]) / base^i, modulo 2^64.
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(hashes * _powers(int(GOLDEN_RATIO_64), len(hashes)))
        )
        inverse_powers = _powers(pow(int(GOLDEN_RATIO_64), -1, 1 << 64), len(hashes))
        starts = np.arange(len(hashes))
        for n_words in range(1, max_words + 1):
            fingerprints = mix64(
                (prefix_sums[starts + n_words] - prefix_sums[starts])
                * inverse_powers[starts]
            )
            fingerprints >>= np.uint64(64 - bits)
            order = fingerprints.argsort()
            fingerprints = fingerprints[order]
            positions = starts[order]

            duplicates = np.flatnonzero(fingerprints[1:] == fingerprints[:-1]) + 1
            for i in range(n_words):
                duplicates = duplicates[
                    word_ids[positions[duplicates] + i]
                    == word_ids[positions[duplicates - 1] + i]
                ]
            run_offsets = np.delete(np.arange(len(fingerprints) + 1), duplicates)
            yield fingerprints[run_offsets[:-1]], np.diff(run_offsets), positions[
                run_offsets[:-1]
            ]
            starts = starts[has_next_word[starts + n_words - 1]]

    def phrases(
        self, starts: np.ndarray, n_words: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Return the language and bytes of each phrase, given its first word index and word count."""
        data, word_offsets = self._words()
        lengths = word_offsets[starts + n_words] - 1 - word_offsets[starts]
        langs = pc.take(
            self.langs, np.searchsorted(np.cumsum(self.word_counts), starts, "right")
        )
        return langs, to_binary_array(
            data[concat_ranges(word_offsets[starts], lengths)],
            sizes_to_offsets(lengths),
        )

    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(self.text, np.uint8)
        return data, np.append(
            0, np.flatnonzero((data == _SPACE) | (data == _LINE_FEED)) + 1
        )

    def _identify(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a collision-free block-local id and a hash that is stable across blocks for each (word, language)."""
        words = to_binary_array(
            np.where(data == _LINE_FEED, _SPACE, data), word_offsets
        ).dictionary_encode()
        word_codes = words.indices.to_numpy()
        lang_codes = np.arange(len(self.langs)).repeat(self.word_counts)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, byte_strings(words.dictionary)), np.uint64
        )
        lang_hashes = np.fromiter(
            (xxh3_64_intdigest(lang.encode()) for lang in self.langs), np.uint64
        )
        return lang_codes * len(word_hashes) + word_codes, mix64(
            word_hashes[word_codes] + GOLDEN_RATIO_64 * lang_hashes[lang_codes]
        )


def _normalise(text: bytes) -> bytes:
    """Lowercase ASCII letters, strip leading delimiters and leave exactly one delimiter after each word."""
    data = np.frombuffer(
        (text + b"\n").translate(_NORMALISATION_TABLE).lstrip(b" \n"), np.uint8
    ).copy()
    is_delimiter = (data == _SPACE) | (data == _LINE_FEED)
    word_ends = np.flatnonzero(is_delimiter[1:] & ~is_delimiter[:-1]) + 1
    data[
        word_ends[
            np.searchsorted(word_ends, np.flatnonzero(data == _LINE_FEED), "right") - 1
        ]
    ] = _LINE_FEED
    is_delimiter[word_ends] = False
    return data[~is_delimiter].tobytes()


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)
