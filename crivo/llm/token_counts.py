"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the pieces that occur in a text, and a Viterbi pass tracks only the best score and
its piece count. Texts are first split at offsets that no piece can span, so each distinct segment in a block is scored
once. Single-precision scores sum exactly in double precision, so splitting does not affect the result.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from crivo.llm.arrays import run_sums, iter_string_chunks
from crivo.llm.batches import Columns, repartition_if_small, with_computed_columns
from crivo.llm.pretokens import WORD_BLOCK_BYTES
from crivo.llm.words import split_texts

# Unigram tokenizers score an unknown character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores of a unigram model. With ``byte_fallback``, an unknown character counts as one token per byte.

    ``normalizer`` is a serialized SentencePiece model used to normalize each text; if omitted, texts are not
    normalized. The space mark and a plain space are treated as the same character in both pieces and texts.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None


def read_sentencepiece(path: str | Path) -> UnigramVocabulary:
    """Load a SentencePiece model's non-special pieces and scores as a unigram vocabulary, regardless of model type."""
    serialized = Path(path).read_bytes()
    model = SentencePieceProcessor(model_proto=serialized)
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    }
    return UnigramVocabulary(scores, any(map(model.is_byte, ids)), serialized)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens`` to ``docs``: the number of pieces in the best-scoring segmentation of each whole ``text``.

    As in the tokenizers, ties between paths to the same position are broken in favour of the longer last piece, and
    without byte fallback a run of unknown characters is one token. A null or empty text has zero tokens. Rows are
    counted independently, without a shuffle. Other columns pass through, but an existing ``n_tokens`` is replaced.
    Empty input produces an empty result.
    """
    if not any(vocabulary.scores):
        raise ValueError("The vocabulary has no pieces")
    counter_args = (
        dict(vocabulary.scores),
        vocabulary.byte_fallback,
        vocabulary.normalizer,
    )
    broadcast_args = docs.sparkSession.sparkContext.broadcast(counter_args)
    return with_computed_columns(
        repartition_if_small(docs),
        ["text"],
        "n_tokens bigint",
        lambda: _TokenCounter(*broadcast_args.value).count_texts,
        WORD_BLOCK_BYTES,
    )


class _TokenCounter:
    def __init__(
        self, scores: Mapping[str, float], byte_fallback: bool, normalizer: bytes | None
    ):
        pieces = {
            piece.replace(SPACE_MARK, " "): score
            for piece, score in scores.items()
            if piece
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = {piece for piece in pieces if len(piece) == 1}
        self._unknown_score = min(pieces.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._normalize = (
            SentencePieceProcessor(model_proto=normalizer).normalize
            if normalizer
            else str
        )

        # Splitting next to a known ASCII character never breaks a multi-byte character or a run of unknown characters.
        is_known_ascii = np.array(
            [byte < 0x80 and chr(byte) in self._characters for byte in range(256)]
        )
        self._cuts = is_known_ascii[:, None] | is_known_ascii[None, :]
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in pieces), np.uint8
        )
        self._cuts[piece_bytes[:-1], piece_bytes[1:]] = False

    def count_texts(self, texts: pa.Array) -> Columns:
        normalized = pa.concat_arrays(map(self._prepare, iter_string_chunks(texts, 64)))
        distinct_segments, segment_indices, offsets = split_texts(
            normalized, self._cuts
        )
        all_known = self._characters.issuperset
        segments = chain.from_iterable(iter_string_chunks(distinct_segments))
        counts = (
            (
                self._count(segment)
                if all_known(segment)
                else self._count_with_unknowns(segment)
            )
            for segment in segments
        )
        return [run_sums(np.fromiter(counts, np.int32)[segment_indices], offsets)]

    def _prepare(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [self._normalize(text).replace(SPACE_MARK, " ") for text in texts],
            pa.string(),
        )

    def _count(self, text: str) -> int:
        """Count tokens with Viterbi. Entry ``i`` is the best path through character ``i``; entry -1 is the empty prefix.

        The automaton reports matches by end offset, longest first, so a strict comparison implements the tie-break.
        """
        best_scores = [-inf] * len(text) + [0.0]
        token_counts = [0] * (len(text) + 1)
        for end, (length, score) in self._automaton.iter(text):
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                token_counts[end] = token_counts[end - length] + 1
        return token_counts[-2]

    def _count_with_unknowns(self, text: str) -> int:
        matches = [
            (end, end - length, score, False)
            for end, (length, score) in self._automaton.iter(text)
        ]
        unknown_positions = (
            pos
            for pos, character in enumerate(text)
            if character not in self._characters
        )
        matches += [
            (pos, pos - 1, self._unknown_score, True) for pos in unknown_positions
        ]
        best_scores = [-inf] * len(text) + [0.0]
        token_counts = [0] * (len(text) + 1)
        ends_unknown = [False] * (len(text) + 1)
        for end, prev_end, score, is_unknown in sorted(matches):
            if best_scores[prev_end] + score > best_scores[end]:
                n_added = 1
                if is_unknown:
                    n_added = (
                        len(text[end].encode())
                        if self._byte_fallback
                        else int(not ends_unknown[prev_end])
                    )
                best_scores[end], token_counts[end], ends_unknown[end] = (
                    best_scores[prev_end] + score,
                    token_counts[prev_end] + n_added,
                    is_unknown,
                )
        return token_counts[-2]
