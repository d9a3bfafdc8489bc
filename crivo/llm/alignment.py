"""Bit-parallel longest common subsequence (LCS) of two sequences in linear space."""

from collections.abc import Hashable, Sequence

import numpy as np


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the sorted index pairs of a longest common subsequence of ``left`` and ``right``.

    Uses Hirschberg's algorithm ("A Linear Space Algorithm for Computing Maximal Common Subsequences", 1975).
    """
    pairs = []
    stack = [(list(range(len(left))), list(range(len(right))))]
    while stack:
        left_idx, right_idx = stack.pop()
        common = {left[i] for i in left_idx} & {right[j] for j in right_idx}
        left_idx, right_idx = [i for i in left_idx if left[i] in common], [
            j for j in right_idx if right[j] in common
        ]
        while left_idx and right_idx and left[left_idx[-1]] == right[right_idx[-1]]:
            pairs.append((left_idx.pop(), right_idx.pop()))
        if len(left_idx) == 1:
            pairs += [
                (left_idx[0], j) for j in right_idx if right[j] == left[left_idx[0]]
            ][:1]
        elif left_idx and right_idx:
            mid, right_items = len(left_idx) // 2, [right[j] for j in right_idx]
            forward = _lcs_prefix_lengths(
                [left[i] for i in left_idx[:mid]], right_items
            )
            backward = _lcs_prefix_lengths(
                [left[i] for i in reversed(left_idx[mid:])], right_items[::-1]
            )
            split = int(np.argmax(forward + backward[::-1]))
            stack += [
                (left_idx[:mid], right_idx[:split]),
                (left_idx[mid:], right_idx[split:]),
            ]
    return sorted(pairs)


def _lcs_prefix_lengths(
    left: Sequence[Hashable], right: Sequence[Hashable], block_size: int = 8192
) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``, starting with the empty prefix.

    Each row of the dynamic programming table is a bit vector whose zero bits mark length increments (Crochemore et al.,
    "A Fast and Practical Bit-Vector Algorithm for the Longest Common Subsequence Problem", 2001). Columns are
    processed in blocks to bound the memory used by the bit masks.
    """
    increments = [np.zeros(1, np.uint8)]
    carries = [0] * len(left)
    for start in range(0, len(right), block_size):
        columns = right[start : start + block_size]
        masks: dict[Hashable, int] = {}
        for i, item in enumerate(columns):
            masks[item] = masks.get(item, 0) | 1 << i
        row = full_mask = (1 << len(columns)) - 1
        for i, item in enumerate(left):
            matches = row & masks.get(item, 0)
            total = row + matches + carries[i]
            row, carries[i] = (total | (row - matches)) & full_mask, total >> len(
                columns
            )
        packed = np.frombuffer(
            (row ^ full_mask).to_bytes(len(columns) // 8 + 1, "little"), np.uint8
        )
        increments.append(np.unpackbits(packed, count=len(columns), bitorder="little"))
    return np.cumsum(np.concatenate(increments), dtype=np.int64)
