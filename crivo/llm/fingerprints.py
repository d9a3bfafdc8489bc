"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a text's paragraph digests.
Each digest is inserted into one cell in each of four rows. Subtracting two tables cancels out any number of shared
paragraphs. The difference is decoded by peeling: a pure cell holds a single digest, which can be recovered and removed
from the table to expose more pure cells.
"""

import base64
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from crivo.llm.arrays import (
    as_lists,
    byte_strings,
    find_run_offsets,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    mix64,
)
from crivo.llm.batches import Columns, repartition_if_small, with_computed_columns

ROWS = 4
# Four rows of this width can recover about twenty differing paragraphs.
WIDTH = 8

# Each cell stores a digest count, a digest sum and a checksum sum. All three wrap around on overflow.
_CELL_DTYPE = np.dtype([("count", "i1"), ("digests", "<i8"), ("checksums", "<i4")])

_COMPARISON_FIELDS = (
    "old_fingerprint string",
    "new_fingerprint string",
    "removed_digests array<bigint>",
    "added_digests array<bigint>",
    "likeness double",
    "peeled_width int",
)


class ParagraphDiff(NamedTuple):
    """Digests of the paragraphs removed from the old version and added in the new version."""

    removed: list[int]
    added: list[int]


def hash_paragraphs(text: bytes) -> list[int]:
    """Return a signed 64-bit digest of each stripped, non-blank line. Duplicate lines get distinct digests."""
    occurrences: Counter[bytes] = Counter()
    digests = []
    for paragraph in filter(None, map(bytes.strip, text.splitlines())):
        digests.append(xxh3_64_intdigest(paragraph, occurrences[paragraph]) - (1 << 63))
        occurrences[paragraph] += 1
    return digests


def with_fingerprint(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Add a ``fingerprint`` column containing a fixed-size, Base64-encoded IBLT of the full ``text``.

    Fingerprints do not depend on paragraph order, and null text is treated as empty. Rows are processed independently.
    Other columns are preserved unless they share a name with the output column. Empty input produces an empty result.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [
            _encode_base64(
                _ParagraphDigests(texts).tables(np.arange(len(texts)), width)
            )
        ]

    return with_computed_columns(
        repartition_if_small(docs),
        ["text"],
        "fingerprint string",
        lambda: compute_fingerprints,
    )


def compare_versions(
    df: DataFrame, old_col: str, new_col: str, width: int = WIDTH
) -> DataFrame:
    """Compute a paragraph-level diff of the texts in ``old_col`` and ``new_col`` using their fingerprints.

    Adds ``old_fingerprint`` and ``new_fingerprint``; the sorted ``removed_digests`` and ``added_digests``; and
    ``likeness``, the Jaccard similarity of the paragraphs. If a diff is too large to decode, the table width is doubled
    until decoding succeeds. The final width is returned in ``peeled_width``.

    Null text is treated as empty, and two texts without paragraphs have a ``likeness`` of 1. Rows are processed
    independently, without a shuffle. Other columns are preserved unless they share a name with an output column. Empty
    input produces an empty result.
    """
    return compare_multiple_versions(df, old_col, {"": new_col}, width)


def compare_multiple_versions(
    df: DataFrame, old_col: str, version_cols: Mapping[str, str], width: int = WIDTH
) -> DataFrame:
    """Compare ``old_col`` with several columns in one pass, hashing each text once. See ``compare_versions``.

    ``version_cols`` maps each output column prefix to the column containing that version's text.
    """

    def compare_batch(old_texts: pa.Array, *new_texts: pa.Array) -> Columns:
        old_digests = _ParagraphDigests(old_texts)
        return [
            column
            for texts in new_texts
            for column in _compare(old_digests, _ParagraphDigests(texts), width)
        ]

    schema = ", ".join(
        prefix + field for prefix in version_cols for field in _COMPARISON_FIELDS
    )
    return with_computed_columns(
        df, [old_col, *version_cols.values()], schema, lambda: compare_batch
    )


def subtract_fingerprints(
    old_fingerprint: str, new_fingerprint: str
) -> ParagraphDiff | None:
    """Return the diff of two stored fingerprints of equal width, or None if decoding requires wider tables."""
    old, new = (
        np.frombuffer(base64.b64decode(fingerprint), _CELL_DTYPE)[None]
        for fingerprint in (old_fingerprint, new_fingerprint)
    )
    is_decoded, _, digests, signs = _peel_tables(old, new)
    return (
        ParagraphDiff(
            sorted(digests[signs > 0].tolist()), sorted(digests[signs < 0].tolist())
        )
        if is_decoded[0]
        else None
    )


class _ParagraphDigests:
    """The paragraph digests of a block of texts."""

    def __init__(self, texts: pa.Array):
        digests_per_text = [hash_paragraphs(text) for text in byte_strings(texts)]
        self.counts = np.array([len(digests) for digests in digests_per_text])
        self._digests = np.array(
            [digest for digests in digests_per_text for digest in digests], np.int64
        )

    def tables(self, text_indices: np.ndarray, width: int) -> np.ndarray:
        """Build an IBLT for each text selected by ``text_indices``."""
        tables = np.zeros((len(text_indices), ROWS * width), _CELL_DTYPE)
        digests = self._digests[
            concat_ranges(
                sizes_to_offsets(self.counts)[text_indices], self.counts[text_indices]
            )
        ]
        _insert_digests(
            tables,
            offsets_to_run_ids(sizes_to_offsets(self.counts[text_indices])),
            digests,
            np.ones(len(digests), np.int8),
        )
        return tables


def _compare(old: _ParagraphDigests, new: _ParagraphDigests, width: int) -> Columns:
    pending = np.arange(len(old.counts))
    widths = np.zeros(len(old.counts), np.int32)
    fingerprints, recovered = [], []
    while len(pending):
        tables = old.tables(pending, width), new.tables(pending, width)
        fingerprints = fingerprints or [
            _encode_base64(version_tables) for version_tables in tables
        ]
        is_decoded, pair_indices, digests, signs = _peel_tables(*tables)
        recovered.append(
            np.stack([pending[pair_indices], digests, signs])[
                :, is_decoded[pair_indices]
            ]
        )
        widths[pending] = width
        pending, width = pending[~is_decoded], 2 * width

    pair_indices, digests, signs = np.hstack(recovered)
    order = np.lexsort((digests, pair_indices))
    pair_indices, digests, signs = pair_indices[order], digests[order], signs[order]
    n_removed, n_added = (
        np.bincount(pair_indices[signs == sign], minlength=len(widths))
        for sign in (1, -1)
    )
    union_sizes = old.counts + n_added
    similarity = np.where(
        union_sizes > 0, (old.counts - n_removed) / np.maximum(union_sizes, 1), 1.0
    )
    removed = as_lists(digests[signs > 0], sizes_to_offsets(n_removed))
    added = as_lists(digests[signs < 0], sizes_to_offsets(n_added))
    return *fingerprints, removed, added, similarity, widths


def _peel_tables(old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, ...]:
    """Subtract a batch of IBLT pairs and decode the differences by peeling.

    Returns a mask of fully decoded pairs, then the pair index, value and sign (1 for old) of every recovered digest.
    """
    tables = np.zeros(old.shape, _CELL_DTYPE)
    for field in _CELL_DTYPE.names:
        tables[field] = old[field] - new[field]
    recovered = [np.zeros((3, 0), np.int64)]
    # Each iteration permanently empties a cell, so the cell count bounds the number of iterations.
    for _ in range(tables.shape[1]):
        pair_indices, cell_indices = np.nonzero(np.abs(tables["count"]) == 1)
        cells = tables[pair_indices, cell_indices]
        signs = cells["count"]
        digests = cells["digests"] * cells["count"]
        pure_indices = np.flatnonzero(_checksums(digests) == cells["checksums"] * signs)
        if not len(pure_indices):
            break
        pure_indices = pure_indices[
            np.lexsort((digests[pure_indices], pair_indices[pure_indices]))
        ]
        pure_indices = pure_indices[
            find_run_offsets(pair_indices[pure_indices], digests[pure_indices])[:-1]
        ]
        _insert_digests(
            tables,
            pair_indices[pure_indices],
            digests[pure_indices],
            -signs[pure_indices],
        )
        recovered.append(
            np.stack(
                [pair_indices[pure_indices], digests[pure_indices], signs[pure_indices]]
            )
        )
    return ~tables.view(np.uint8).any(axis=1), *np.hstack(recovered)


def _insert_digests(
    tables: np.ndarray,
    table_indices: np.ndarray,
    digests: np.ndarray,
    signs: np.ndarray,
) -> None:
    width = tables.shape[1] // ROWS
    # Seed the hashes with the width so digests that collided are unlikely to collide again in a wider table.
    seeds = mix64(np.arange(ROWS * width, ROWS * width + ROWS, dtype=np.uint64))
    columns = mix64(digests.view(np.uint64)[:, None] ^ seeds) % np.uint64(width)
    cell_indices = (
        table_indices[:, None],
        columns.astype(np.int64) + width * np.arange(ROWS),
    )
    for field, values in zip(
        _CELL_DTYPE.names, (signs, digests * signs, _checksums(digests) * signs)
    ):
        np.add.at(tables[field], cell_indices, values[:, None])


def _checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(digests.view(np.uint64)).astype(np.int32)


def _encode_base64(tables: np.ndarray) -> list[str]:
    return [base64.b64encode(table.tobytes()).decode() for table in tables]
