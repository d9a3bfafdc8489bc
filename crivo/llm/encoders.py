"""Text encoders that cache token ids per task and call the tokenizer only for uncached words.

Texts are split only at byte boundaries that no token can span, so concatenating the ids of the words gives the same
result as encoding the full text.
"""

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crivo.llm.arrays import (
    to_binary_array,
    byte_strings,
    split_balanced_ranges,
    flatten_bytes,
    sizes_to_offsets,
    decode_strings,
    iter_string_chunks,
)
from crivo.llm.pretokens import TOKEN_ID_DTYPE, build_safe_split_table
from crivo.llm.words import split_texts

# Bytes of text to pass to an encoder per call.
ENCODER_BLOCK_BYTES = 6 * 1024 * 1024

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 500
_WORDS_PER_GATHER = 1 << 17

# The marker SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


class WordwiseEncoder:
    """Encodes texts word by word. ``split_table[a, b]`` is true if no token can span adjacent bytes ``a`` and ``b``."""

    def __init__(self, split_table: np.ndarray):
        self.cuts = split_table
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text, packed as ``TOKEN_ID_DTYPE``. Null text is treated as empty."""
        distinct_words, slots, offsets = split_texts(texts, self.cuts)
        ids_by_slot = self._ids_of(distinct_words)
        for first, last in split_balanced_ranges(np.diff(offsets), _WORDS_PER_GATHER):
            ids, word_offsets = flatten_bytes(
                ids_by_slot.take(slots[offsets[first] : offsets[last]])
            )
            yield from byte_strings(
                to_binary_array(
                    ids, word_offsets[offsets[first : last + 1] - offsets[first]]
                )
            )

    def spellings(self) -> pa.BinaryArray:
        """Return the bytes of each token, indexed by token id."""
        raise NotImplementedError

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        raise NotImplementedError

    def _ids_of(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of distinct words, encoding only cache misses.

        The cache keeps the first words a task encounters, which tend to include the most frequent ones.
        """
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._known_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if len(ids) <= _WORD_CACHE_SIZE:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(indices)


class JsonEncoder(WordwiseEncoder):
    """Encoder for a ``tokenizers`` JSON definition that treats special tokens as ordinary text.

    Only plain byte-level BPE is encoded word by word; other tokenizers receive the full text.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(build_safe_split_table())
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
        self.is_byte_level = (
            {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
            <= pre_tokenizer.items()
            and config["normalizer"] is None
            and config["model"]["type"] == "BPE"
            and not any(
                map(
                    config["model"].get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and all(token["special"] for token in config["added_tokens"])
        )
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        if self.is_byte_level:
            return super().encode(texts)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in decode_strings(texts)
        )
        return (
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        )

    def spellings(self) -> pa.BinaryArray:
        # Space and non-printable bytes map to consecutive code points from U+0100; all other bytes map to themselves.
        remapped_bytes = [
            byte
            for byte in range(256)
            if chr(byte) == " " or not chr(byte).isprintable()
        ]
        unicode_to_byte = {
            256 + index: byte for index, byte in enumerate(remapped_bytes)
        }
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(len(self._token_bytes))
        )
        return pa.array(
            [
                token.translate(unicode_to_byte).encode("latin1", "replace")
                for token in tokens
            ],
            pa.binary(),
        )

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        chunks = iter_string_chunks(words, _WORDS_PER_CALL)
        encode = self._tokenizer.encode_batch_fast
        ids_per_chunk = (
            encode([chunk], is_pretokenized=True, add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(ids_per_chunk), TOKEN_ID_DTYPE)
        return to_binary_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
            ),
        )


class SentencePieceEncoder(WordwiseEncoder):
    """Encoder for a SentencePiece model with identity normalization. The model's dummy prefix space is omitted."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        probe = "Ａ\t  ﬁ "
        if self._processor.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK):
            raise ValueError(
                "The SentencePiece model must put a space before a text and change nothing else"
            )
        self._spellings = pa.array(
            map(self._spelling, range(len(self._processor))), pa.binary()
        )

        data, offsets = flatten_bytes(self._spellings)
        interior_offsets = np.setdiff1d(np.arange(len(data)), offsets)
        split_table = np.ones((256, 256), bool)
        split_table[data[interior_offsets - 1], data[interior_offsets]] = False
        # Use a guard character that never merges with others to separate each word from the dummy prefix space.
        guard_candidates = [
            byte
            for byte in range(1, 128)
            if split_table[byte].all() and split_table[:, byte].all()
        ]
        if not guard_candidates:
            raise ValueError(
                "The SentencePiece model must have an ASCII character that is part of no longer piece"
            )
        self._guard = chr(guard_candidates[0])
        self._guard_ids = len(self._processor.encode(self._guard))
        # Never split inside a UTF-8 character or next to a literal space marker, which the model treats as a space.
        first_byte, *_, last_byte = _SPACE_MARK.encode()
        split_table[:, 0x80:0xC0] = split_table[:, first_byte] = split_table[
            last_byte
        ] = False
        super().__init__(split_table)

    def spellings(self) -> pa.BinaryArray:
        return self._spellings

    def _spelling(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        is_byte = self._processor.is_byte(token_id)
        return (
            bytes([int(piece.strip("<>"), 16)])
            if is_byte
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        encoded_chunks = [pa.array([], pa.binary())]
        for chunk in iter_string_chunks(words):
            ids_with_guard = self._processor.encode(
                [self._guard + word for word in chunk], num_threads=1
            )
            ids_per_word = [ids[self._guard_ids :] for ids in ids_with_guard]
            encoded_chunks.append(
                to_binary_array(
                    np.fromiter(chain.from_iterable(ids_per_word), TOKEN_ID_DTYPE),
                    sizes_to_offsets(list(map(len, ids_per_word))),
                )
            )
        return pa.concat_arrays(encoded_chunks)
