"""Pre-tokenization for byte-level BPE: split text into the spans within which bytes may be merged."""

import numpy as np
import pyarrow as pa
import regex

from crivo.llm.arrays import iter_string_chunks
from crivo.llm.words import TokenizedTexts, split_texts, expand_slots

# The split pattern of the GPT-2 family of tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are stored contiguously in this dtype, which is the format that training code reads.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Work per distinct word is repeated in each block, so larger blocks are cheaper. A block uses six times this in memory.
WORD_BLOCK_BYTES = 20 * 1024 * 1024

_MAX_WHITESPACE_CODE_POINT = 0x3000


def build_safe_split_table() -> np.ndarray:
    """Build a lookup table of byte pairs between which the split pattern starts a match regardless of context."""
    byte_values = np.arange(256)
    is_alphanumeric = np.array([bytes([value]).isalnum() for value in byte_values])
    is_whitespace = np.array([bytes([value]).isspace() for value in byte_values])
    is_punctuation = (byte_values > 0x20) & (byte_values < 0x7F) & ~is_alphanumeric
    whitespace_chars = regex.findall(
        r"\s", "".join(map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
    )
    may_end_whitespace = np.isin(
        byte_values, [character.encode()[-1] for character in whitespace_chars]
    )
    return np.outer(~may_end_whitespace, is_whitespace) | np.outer(
        is_alphanumeric, is_punctuation
    )


def explode_pretokens(texts: pa.Array) -> TokenizedTexts:
    """Split each text into pre-tokens. The split regex is slow, so it runs only once per distinct span."""
    spans = split_texts(texts, build_safe_split_table())
    find_all = regex.compile(SPLIT_PATTERN).findall
    list_type = pa.list_(pa.string())
    match_chunks = [
        pa.array(map(find_all, chunk), list_type)
        for chunk in iter_string_chunks(spans.distinct, 512)
    ]
    matches = pa.chunked_array(match_chunks, list_type).combine_chunks()
    encoded = matches.flatten().dictionary_encode()
    pa.default_memory_pool().release_unused()
    indices_by_span = pa.ListArray.from_arrays(matches.offsets, encoded.indices)
    return TokenizedTexts(
        encoded.dictionary, *expand_slots(indices_by_span, spans.slots, spans.offsets)
    )
