"""Deobfuscate leetspeak, spaced-out letters and elongated words with a noisy channel model.

A character language model trained on the corpus scores candidate text, and the channel model assigns a cost to each
type of obfuscation. The candidates for each character of a suspicious span form a lattice, and the Viterbi algorithm
finds the minimum-cost path through it. All costs are negative natural log probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import inf, log
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.llm.arrays import decode_strings
from crivo.llm.batches import (
    Columns,
    iter_blocks,
    map_partitions,
    repartition_if_small,
    with_computed_columns,
)
from crivo.llm.words import all_characters, code_points

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
# Characters inserted between letters to split a word: spaces, punctuation, the soft hyphen and zero-width characters.
SEPARATORS = " .-_*,/~\xa0\xad​‌‍"
PUNCTUATION = ".,;:?!"

HOMOGLYPH_COST = 5.0
SEPARATOR_COST = 7.0
DOUBLING_COST = 10.0
# In a clearly spaced-out word, deleting a separator is cheap and keeping it is penalized.
SPACED_OUT_COST, WORD_BREAK_COST = 0.5, 3.0
# Cost of deleting each extra character in a run of three or more.
ELONGATION_COST = 0.3

# A character whose language model cost exceeds this threshold marks the surrounding word as suspicious.
SURPRISE_COST = 8.0

# The model's alphabet: whitespace, the letters a to z, and four character classes.
_BLANK = 0
_OTHER_LETTER = 27
_DIGIT = 28
_PUNCTUATION = 29
_SIGN = 30
_CLASS_COSTS = {_DIGIT: log(10), _PUNCTUATION: log(len(PUNCTUATION)), _SIGN: log(26)}
_SYMBOL_BITS, _ORDER = 5, 4
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_ORDER - 1)

# Bit flags stored above the symbol bits in each character table entry.
_IS_LETTER = 32
_IS_LOOK_ALIKE = 64
_IS_SEPARATOR = 128

_TEXT_PADDING = "\n" * 8
_SPAN_CACHE_SIZE = 1 << 16


@dataclass(frozen=True)
class CharacterModel:
    """The cost of each symbol given the previous three in the same word. Uses 4 MiB regardless of corpus size."""

    costs: np.ndarray


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character 4-gram model with Witten-Bell smoothing on the full ``text`` of every row.

    Counts are pre-aggregated within each task. Null texts are skipped, and an empty corpus produces a uniform model.
    """
    partial_counts_df = map_partitions(
        repartition_if_small(docs.select("text").dropna()),
        "gram int, count bigint",
        _count_ngrams,
    )
    totals = (
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel(
        _compute_smoothed_costs(counts.reshape((_NUM_SYMBOLS,) * _ORDER))
    )


def deobfuscate(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``restored_text``, the full deobfuscated ``text``, and ``n_restored``, the number of changed spans.

    Text outside those spans is unchanged, and ties favor the original span. Null text is restored as an empty string.
    Rows are decoded independently. Other columns are preserved unless they share a name with an output column.
    """
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(model.costs)
    schema = "restored_text string, n_restored bigint"
    return with_computed_columns(
        repartition_if_small(docs),
        ["text"],
        schema,
        lambda: Decoder(broadcast_costs.value).restore,
    )


class Decoder:
    """Deobfuscates blocks of texts within a single task."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs
        self._table = _build_character_table()
        self._decode = lru_cache(_SPAN_CACHE_SIZE)(self._viterbi)

    def restore(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the restored texts and the number of changed spans in each."""
        originals = decode_strings(texts)
        char_codes, offsets = code_points(originals, _TEXT_PADDING)
        starts, stops = self._doubtful_spans(char_codes)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        replacements: dict[int, list[tuple[int, int, str]]] = {}
        for row, start, stop in np.column_stack(
            [row_indices, starts - offsets[row_indices], stops - offsets[row_indices]]
        ).tolist():
            span = originals[row][start:stop]
            if (decoded := self._decode(span)) != span:
                replacements.setdefault(row, []).append((start, stop, decoded))

        restored = list(originals)
        change_counts = np.zeros(len(originals), np.int64)
        for row, spans in replacements.items():
            parts, cursor = [], 0
            for start, stop, decoded in spans:
                parts += [originals[row][cursor:start], decoded]
                cursor = stop
            restored[row], change_counts[row] = "".join(parts) + originals[row][
                cursor:
            ], len(spans)
        return restored, change_counts

    def _doubtful_spans(self, char_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of words, or runs of words, that may be obfuscated.

        Padding makes it safe to look up adjacent characters with ``np.roll`` and isolates the texts from each other.
        """
        entries = self._table.take(char_codes)
        symbols = entries & (_NUM_SYMBOLS - 1)
        is_letter, is_homoglyph, is_separator = (
            entries & flag != 0 for flag in (_IS_LETTER, _IS_LOOK_ALIKE, _IS_SEPARATOR)
        )
        is_word_char = is_letter | is_homoglyph
        is_space = symbols == _BLANK
        follows_word_char = np.roll(is_word_char, 1)
        precedes_word_char = np.roll(is_word_char, -1)

        is_high_cost = np.zeros(len(char_codes), bool)
        is_high_cost[_ORDER - 1 :] = (
            self._costs.take(_encode_ngrams(symbols)) > SURPRISE_COST
        )
        is_high_cost &= ~(is_space & np.roll(is_space, 1))
        near_high_cost = (
            is_high_cost
            | np.roll(is_high_cost, -1)
            | np.roll(is_high_cost, -2)
            | np.roll(is_high_cost, -3)
        )

        is_isolated = is_word_char & ~follows_word_char & ~precedes_word_char
        between_isolated = (
            is_separator & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
        )
        is_spaced_out = between_isolated & (
            np.roll(between_isolated, 2) | np.roll(between_isolated, -2)
        )
        is_unlikely_gap = (
            near_high_cost & np.roll(is_letter, 1) & np.roll(is_letter, -1)
        )
        splits_word = is_spaced_out | (
            is_separator
            & np.where(
                is_space, is_unlikely_gap, follows_word_char & precedes_word_char
            )
        )
        is_repeat = is_letter & (char_codes == np.roll(char_codes, 1))
        is_elongated = is_repeat & (near_high_cost | np.roll(is_repeat, 1))
        ends_word = (
            np.roll(is_letter, 1) & (symbols != _PUNCTUATION) & (char_codes != ord("*"))
        )
        is_leetspeak = is_homoglyph & (np.roll(is_letter, -1) | ends_word)

        boundaries = np.flatnonzero(is_space & ~splits_word)
        stop_indices = np.unique(
            np.searchsorted(
                boundaries, np.flatnonzero(splits_word | is_elongated | is_leetspeak)
            )
        )
        return boundaries[stop_indices - 1] + 1, boundaries[stop_indices]

    def _viterbi(self, span: str) -> str:
        """Return the minimum-cost decoding of a span.

        Each state encodes the last three symbols, and each path is a linked list of candidates.
        """
        if not any(map(str.isalpha, span)):
            return span
        costs = self._costs.data
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for candidates in self._lattice(span):
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for state, (path_cost, path) in paths.items():
                for candidate, symbol, channel_cost in candidates:
                    total_cost = path_cost + channel_cost
                    next_state = state
                    if candidate:
                        ngram = state << _SYMBOL_BITS | symbol
                        total_cost = total_cost + costs[ngram]
                        next_state = ngram % _NUM_CONTEXTS if symbol != _BLANK else 0
                    if total_cost < next_paths.get(next_state, (inf,))[0]:
                        next_paths[next_state] = total_cost, (path, candidate)
            paths = next_paths

        best_state = min(
            paths,
            key=lambda state: paths[state][0] + costs[state << _SYMBOL_BITS | _BLANK],
        )
        path, characters = paths[best_state][1], []
        while path:
            path, candidate = path
            characters.append(candidate)
        return "".join(reversed(characters))

    def _lattice(self, span: str) -> Iterator[list[tuple[str, int, float]]]:
        """Yield the (text, symbol, channel cost) candidates for each character. Empty text represents a deletion."""
        table = self._table.data
        padded = f"  {span}  "
        for pos, character in enumerate(span, start=2):
            entry = table[ord(character)]
            symbol = entry % _NUM_SYMBOLS
            literal_cost = _CLASS_COSTS.get(symbol, 0.0)
            deletion_cost = None
            if entry & _IS_SEPARATOR and 2 < pos <= len(span):
                context_chars = padded[pos - 2], padded[pos + 2]
                if character in context_chars and not any(
                    map(str.isalpha, context_chars)
                ):
                    literal_cost = literal_cost + WORD_BREAK_COST
                    deletion_cost = SPACED_OUT_COST
                else:
                    deletion_cost = SEPARATOR_COST
            elif character == padded[pos - 1] and character.isalnum():
                deletion_cost = (
                    ELONGATION_COST
                    if character in (padded[pos - 2], padded[pos + 1])
                    else DOUBLING_COST
                )

            candidates = [(character, symbol, literal_cost)]
            if entry & _IS_LOOK_ALIKE:
                candidates += [
                    (letter, table[ord(letter)] % _NUM_SYMBOLS, HOMOGLYPH_COST)
                    for letter in HOMOGLYPHS[character]
                ]
            if deletion_cost is not None:
                candidates.append(("", 0, deletion_cost))
            yield candidates


def _build_character_table() -> np.ndarray:
    """Build a lookup table from each code point to its symbol and flags."""
    characters = all_characters()
    table = np.full(len(characters), _SIGN, np.uint8)
    table[np.char.isspace(characters)] = _BLANK
    table[np.char.isdigit(characters)] = _DIGIT
    table[np.char.isalpha(characters)] = _OTHER_LETTER | _IS_LETTER
    table[list(map(ord, PUNCTUATION))] = _PUNCTUATION
    for letters in (ascii_lowercase, ascii_uppercase):
        table[list(map(ord, letters))] = np.arange(1, len(letters) + 1) | _IS_LETTER
    table[list(map(ord, HOMOGLYPHS))] |= _IS_LOOK_ALIKE
    table[list(map(ord, SEPARATORS))] |= _IS_SEPARATOR
    return table


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Pack each 4-gram of symbols into a single integer."""
    bigrams = symbols[:-1].astype(np.int32) << _SYMBOL_BITS | symbols[1:]
    return bigrams[:-2] << 2 * _SYMBOL_BITS | bigrams[2:]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    symbol_table = _build_character_table() % _NUM_SYMBOLS
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
    for block in iter_blocks(batches):
        char_codes, _ = code_points(decode_strings(block["text"]), _TEXT_PADDING)
        np.add.at(counts, _encode_ngrams(symbol_table.take(char_codes)), 1)
    observed_ngrams = np.flatnonzero(counts)
    yield observed_ngrams, counts[observed_ngrams]


def _compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    # Reset the context at whitespace so a span's decoding does not depend on the previous word.
    counts[:, :, _BLANK, _BLANK] = 0
    counts[_BLANK, _BLANK] = counts[:, _BLANK].sum(axis=0)
    counts[1:, _BLANK] = 0
    word_start_counts = counts[:, :, _BLANK].sum(axis=(0, 1))
    counts[:, :, _BLANK] = 0
    counts[_BLANK, _BLANK, _BLANK] = word_start_counts

    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for n_summed_axes in reversed(range(_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(n_summed_axes)))
        n_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (ngram_counts + n_distinct * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return -np.log(probabilities).astype(np.float32).ravel()
