"""MinHash sketches of shingle sets, and multi-index hashing to find all signature pairs within a Hamming radius."""

from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from crivo.llm.arrays import to_binary_array, byte_strings, sizes_to_offsets, mix64
from crivo.llm.batches import Columns
from crivo.llm.words import GOLDEN_RATIO_64, ngram_hashes, word_hashes

SKETCH_SCHEMA = "n_shingles bigint, set_digest binary, signature binary, parity binary"

# Each MinHash value is truncated to its lowest 16 bits (Li and König, "b-Bit Minwise Hashing", 2010).
SYMBOL_DTYPE = np.dtype("<u2")
CHUNK_SYMBOLS = 5

_PARITY_BITS_PER_SHINGLE = 4
_MIN_PARITY_BITS = 512


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash configuration. Texts are near duplicates if their shingle Jaccard similarity is at least ``percent``.

    A signature has ``chunks`` chunks of five symbols. ``miss_chance`` bounds the probability that the signatures of two
    texts exactly at the threshold fall outside the Hamming radius; it drops quickly as similarity increases.
    """

    shingle_words: int = 5
    percent: int = 75
    chunks: int = 26
    miss_chance: float = 2e-4

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and self.chunk_errors < CHUNK_SYMBOLS
        ):
            raise ValueError(f"No index can serve {self}")

    @property
    def symbols(self) -> int:
        return self.chunks * CHUNK_SYMBOLS

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which two signatures are near-duplicate candidates."""
        match_prob, tail_prob = self.percent / 100, 1.0
        for errors in range(self.symbols):
            tail_prob -= (
                comb(self.symbols, errors)
                * (1 - match_prob) ** errors
                * match_prob ** (self.symbols - errors)
            )
            if tail_prob <= self.miss_chance:
                return errors
        return self.symbols

    @property
    def chunk_errors(self) -> int:
        """Mismatch limit per chunk. By the pigeonhole principle, signatures within the radius meet it in some chunk."""
        return self.radius // self.chunks

    def index_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of index keys per signature: one for each chunk and combination of masked positions.

        Any two signatures within the radius share a key (Norouzi et al., "Fast Search in Hamming Space with
        Multi-Index Hashing", 2012).
        """
        chunks = signatures.reshape(len(signatures), self.chunks, CHUNK_SYMBOLS)
        keys = []
        for pattern, positions in enumerate(
            combinations(range(CHUNK_SYMBOLS), CHUNK_SYMBOLS - self.chunk_errors)
        ):
            key = mix64(
                np.arange(self.chunks, dtype=np.uint64)
                + np.uint64(pattern * self.chunks + 1)
            )
            for position in positions:
                key = (key + chunks[:, :, position]) * GOLDEN_RATIO_64
            keys.append(key)
        return np.hstack(keys).view(np.int64)

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute each text's distinct shingle count, shingle set digest, MinHash signature and parity bitmap."""
        shingle_sets = self.hashed_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = mix64(np.arange(1, self.symbols + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        min_hashes = np.empty((self.symbols, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for row, multiplier in zip(min_hashes, multipliers):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(shingle_sets), self.symbols), SYMBOL_DTYPE)
        signatures[sizes > 0] = min_hashes.T.astype(SYMBOL_DTYPE)
        return (
            sizes,
            [xxh3_128_digest(shingles) for shingles in shingle_sets],
            to_binary_array(
                signatures.ravel(), np.arange(len(shingle_sets) + 1) * self.symbols
            ),
            [_build_parity_bitmap(shingles) for shingles in shingle_sets],
        )

    def confirm(self, left: pa.Array, right: pa.Array) -> Columns:
        """Check each pair of texts against the threshold, using the exact Jaccard similarity of unhashed shingles."""
        matches, cached_text, left_set = [], None, set()
        for left_text, right_text in zip(byte_strings(left), byte_strings(right)):
            if left_text != cached_text:
                cached_text = left_text
                left_set = self._shingles(left_text)
            right_set = self._shingles(right_text)
            overlap = len(left_set & right_set)
            matches.append(
                overlap > 0
                and 100 * overlap
                >= self.percent * (len(left_set) + len(right_set) - overlap)
            )
        return [matches]

    def most_unshared(self, left_size: int, right_size: int) -> int:
        """Return the maximum symmetric difference size for near duplicates with shingle sets of these sizes."""
        return (left_size + right_size) * (100 - self.percent) // (100 + self.percent)

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
        lowercased = [text.lower() for text in byte_strings(texts)]
        hashes, offsets = ngram_hashes(*word_hashes(lowercased), self.shingle_words)
        shingle_sets = []
        for text, (start, stop) in zip(lowercased, pairwise(offsets.tolist())):
            shingles = np.sort(hashes[start:stop])
            if start == stop and (words := text.split()):
                shingles = np.array([xxh3_64_intdigest(b" ".join(words))], np.uint64)
            shingle_sets.append(
                np.concatenate(
                    (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
                )
            )
        return shingle_sets


def _build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a power-of-two-sized bitmap in which a bit is set if an odd number of shingles hash to it."""
    n_bits = max(
        _MIN_PARITY_BITS, 1 << (_PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length()
    )
    counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(counts.astype(np.uint8) & 1, bitorder="little").tobytes()


def symmetric_difference_lower_bound(left_parity: bytes, right_parity: bytes) -> int:
    """Return a guaranteed lower bound on the symmetric difference size: each unshared shingle flips one XOR bit."""
    difference = int.from_bytes(left_parity, "little") ^ int.from_bytes(
        right_parity, "little"
    )
    n_bits = 8 * min(len(left_parity), len(right_parity))
    while high_bits := difference >> n_bits:
        difference ^= high_bits << n_bits ^ high_bits
    return difference.bit_count()
