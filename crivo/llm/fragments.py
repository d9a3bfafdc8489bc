"""A monoid for aligning two tokenizations of a text in chunks.

A *cut* is a token boundary (byte offset) shared by both tokenizations, and the tokens between consecutive cuts form a
*group*. A fragment holds the tokens that end within a byte range: a prefix up to the first cut, complete groups, and a
suffix after the last cut. Composing adjacent fragments completes the group between them. Composition is associative,
so a text can be split at any offset and its fragments composed in any grouping.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from crivo.llm.pretokens import TOKEN_ID_DTYPE

FRAGMENT_FIELDS = (
    "a_prefix binary, b_prefix binary, has_cut boolean, "
    "a_ids binary, b_ids binary, a_sizes binary, b_sizes binary, a_suffix binary, b_suffix binary"
)


class Fragment(NamedTuple):
    """A partial alignment, with token ids and group sizes packed as ``TOKEN_ID_DTYPE``.

    If the fragment has no cut, all tokens are stored in the prefix.
    """

    a_prefix: bytes = b""
    b_prefix: bytes = b""
    has_cut: bool = False
    a_ids: bytes = b""
    b_ids: bytes = b""
    a_sizes: bytes = b""
    b_sizes: bytes = b""
    a_suffix: bytes = b""
    b_suffix: bytes = b""


# The cut at offset 0. Prepending it to the fragment of a full text leaves only complete groups.
TEXT_START = Fragment(has_cut=True)


def build_fragment(
    a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray
) -> Fragment:
    """Build a fragment from the tokens that end within one byte range, given their end offsets in ascending order."""
    a_cuts = np.flatnonzero(np.isin(a_ends, b_ends, kind="table")) + 1
    if not len(a_cuts):
        return Fragment(a_ids.tobytes(), b_ids.tobytes())
    b_cuts = np.searchsorted(b_ends, a_ends[a_cuts - 1], "right")
    tokenizations = ((a_ids, a_cuts), (b_ids, b_cuts))
    return Fragment(
        *(ids[: cuts[0]].tobytes() for ids, cuts in tokenizations),
        True,
        *(ids[cuts[0] : cuts[-1]].tobytes() for ids, cuts in tokenizations),
        *(
            (cuts[1:] - cuts[:-1]).astype(TOKEN_ID_DTYPE).tobytes()
            for _, cuts in tokenizations
        ),
        *(ids[cuts[-1] :].tobytes() for ids, cuts in tokenizations),
    )


def compose(left: Fragment, right: Fragment) -> Fragment:
    """Merge the fragments of two adjacent ranges. ``Fragment()`` is the identity element."""
    if not left.has_cut:
        return right._replace(
            a_prefix=left.a_prefix + right.a_prefix,
            b_prefix=left.b_prefix + right.b_prefix,
        )
    a_middle = left.a_suffix + right.a_prefix
    b_middle = left.b_suffix + right.b_prefix
    if not right.has_cut:
        return left._replace(a_suffix=a_middle, b_suffix=b_middle)
    return Fragment(
        left.a_prefix,
        left.b_prefix,
        True,
        left.a_ids + a_middle + right.a_ids,
        left.b_ids + b_middle + right.b_ids,
        left.a_sizes + _encode_token_count(a_middle) + right.a_sizes,
        left.b_sizes + _encode_token_count(b_middle) + right.b_sizes,
        right.a_suffix,
        right.b_suffix,
    )


def compose_all(fragments: Iterable[Fragment]) -> Fragment:
    """Merge the fragments of consecutive ranges, using a pairwise tree reduction to limit copying."""
    level = list(fragments) or [Fragment()]
    while len(level) > 1:
        level = [
            compose(left, right)
            for left, right in zip(level[::2], [*level[1::2], Fragment()])
        ]
    return level[0]


def _encode_token_count(ids: bytes) -> bytes:
    return (len(ids) // TOKEN_ID_DTYPE.itemsize).to_bytes(
        TOKEN_ID_DTYPE.itemsize, "little"
    )
