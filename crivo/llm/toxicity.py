"""Toxicity scoring for deobfuscated text.

The classifier first learns a lexicon of terms (words or word stems) as a noisy-OR model: each term independently makes
a text toxic with a probability called its *strength*. Unlike a sum over all words, this keeps a long benign text from
accumulating weak evidence. A logistic regression on term density then separates abuse from incidental use of an
ambiguous word. A term that almost never occurs in clean texts counts at full strength, regardless of text length.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.llm.arrays import (
    as_lists,
    find_run_offsets,
    flatten_lists,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    mix64,
    decode_strings,
)
from crivo.llm.batches import (
    Columns,
    iter_blocks,
    map_partitions,
    columns_to_numpy,
    repartition_if_small,
    with_computed_columns,
)
from crivo.llm.deobfuscation import (
    CharacterModel,
    Decoder,
    deobfuscate,
    train_character_model,
)
from crivo.llm.words import GOLDEN_RATIO_64, all_characters, code_points
from crivo.runtime.scratch import materialize

THRESHOLD = 0.3

STEM_LENGTHS = range(4, 9)

# Grid of candidate values for a term's strength.
_STRENGTHS = np.array([0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.95, 0.99, 0.999])
_UNAMBIGUOUS, _SUPPORTING = 0.99, 0.8
_FIT_ITERATIONS = 3
_FEATURES, _RIDGE, _NEWTON_STEPS = 3, 0.2, 25
_BLOCKS_PER_AGGREGATION = 8
_PREFILTER_SIZE = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of ``terms`` with their ``strengths``, and the ``weights`` of the logistic regression.

    ``leak`` is the noisy-OR leak probability: the score of a text that contains none of the terms.
    """

    characters: CharacterModel
    terms: np.ndarray
    strengths: np.ndarray
    weights: np.ndarray
    leak: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    min_gain: float = 6.0,
) -> ToxicityModel:
    """Train the character model on all ``docs``, and fit the classifier on the deobfuscated texts that have ``labels``.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). The classifier uses at most ``max_examples`` labelled
    documents, sampled by a hash of their ids. A term is selected if it raises the log-likelihood by ``min_gain``.
    Candidates are the terms overrepresented in toxic texts with a log-likelihood ratio of at least half that value.

    Null labels and ids are ignored. Identical texts are deduplicated into one example, which is toxic if any of its
    labels is. Without toxic examples the model has no terms and scores every text 0.
    """
    character_model = train_character_model(docs)
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    distinct_texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = materialize(
        deobfuscate(distinct_texts, character_model).select("restored_text", "toxic")
    )
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not n_toxic:
        return ToxicityModel(
            character_model,
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(_FEATURES),
            0.0,
        )

    terms, clean_counts, term_counts = _select_candidate_terms(
        examples, n_toxic / (n_toxic + n_clean + 1), min_gain / 2
    )
    toxic_matches = _collect_term_matches(examples.filter("toxic"), terms)[0]
    strengths, leak = _fit_noisy_or(
        toxic_matches, clean_counts, term_counts, n_clean, min_gain
    )
    terms = terms[strengths > 0]
    strengths = strengths[strengths > 0]

    matches, is_toxic = _collect_term_matches(examples, terms)
    matched_text_ids, features = matches.features(strengths)
    return ToxicityModel(
        character_model,
        terms,
        strengths,
        _fit_logistic(features, is_toxic[matched_text_ids]),
        leak,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` column with the probability that the full deobfuscated ``text`` is toxic.

    ``predicted`` is 1 if the score is at least ``threshold``, else 0, and ``n_restored`` counts the obfuscated spans.
    A null or empty text scores the model's leak probability. Rows are scored independently, without a shuffle. Other
    columns pass through unless their names collide with an output column. Empty input gives an empty result.
    """
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(model.characters.costs)
    terms = model.terms
    strengths = model.strengths
    weights = model.weights
    leak = model.leak

    def score_block(decoder: Decoder, finder: _TermFinder, texts: pa.Array) -> Columns:
        restored, n_restored = decoder.restore(texts)
        matches = finder.find(restored)
        scores = np.full(len(texts), leak)
        matched_text_ids, features = matches.features(strengths)
        scores[matched_text_ids] = np.maximum(_sigmoid(features @ weights), leak)
        np.maximum.at(
            scores,
            matches.owners,
            np.where(strengths >= _UNAMBIGUOUS, strengths, 0)[matches.terms],
        )
        return scores, (scores >= threshold).astype(np.int32), n_restored

    schema = "score double, predicted int, n_restored bigint"
    return with_computed_columns(
        repartition_if_small(docs),
        ["text"],
        schema,
        lambda: partial(
            score_block, Decoder(broadcast_costs.value), _TermFinder(terms)
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    scored = score_toxicity(
        docs.select(F.struct("*").alias("row"), "text"), model, threshold
    )
    return scored.filter("predicted = 0").select("row.*")


def _terms(
    texts: list[str], is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word or stem occurrence, and the word count of each text.

    A word is a run of letters. Hashes are case-insensitive.
    """
    points, offsets = code_points([text.lower() for text in texts], " ")
    boundaries = np.flatnonzero(np.diff(is_letter.take(points))) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    # Sort the longest words first, so the words with letters left to hash are always a leading slice.
    order = np.argsort(
        -np.minimum(lengths, STEM_LENGTHS.stop).astype(np.int8), kind="stable"
    )
    word_offsets = np.searchsorted(starts, offsets)
    text_ids, starts, lengths = (
        offsets_to_run_ids(word_offsets)[order],
        starts[order],
        lengths[order],
    )

    hashes = np.zeros(len(starts), np.uint64)
    stems = []
    for length in range(1, STEM_LENGTHS.stop):
        count = np.count_nonzero(lengths >= length)
        hashes[:count] = (
            hashes[:count] + points.take(starts[:count] + length - 1)
        ) * GOLDEN_RATIO_64
        if length in STEM_LENGTHS:
            stems.append(hashes[:count].copy())
    # Each letter past the longest stem adds a hash of its code point and position.
    suffix_lengths = lengths[lengths >= STEM_LENGTHS.stop] - STEM_LENGTHS[-1]
    positions = concat_ranges(
        np.full(len(suffix_lengths), STEM_LENGTHS[-1]), suffix_lengths
    )
    letters = (
        points.take(starts[: len(suffix_lengths)].repeat(suffix_lengths) + positions)
        + positions.astype(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[: len(suffix_lengths)] += np.add.reduceat(
        mix64(letters), sizes_to_offsets(suffix_lengths)[:-1]
    )
    hash_groups = [hashes + lengths.astype(np.uint64), *stems]
    text_ids = np.concatenate([text_ids[: len(group)] for group in hash_groups])
    return (
        text_ids,
        mix64(np.concatenate(hash_groups)).view(np.int64),
        np.diff(word_offsets),
    )


class _TermMatches(NamedTuple):
    """Sparse counts (``uses``) by text index (``owners``) and term index (``terms``), plus ``n_words`` per text."""

    owners: np.ndarray
    terms: np.ndarray
    uses: np.ndarray
    n_words: np.ndarray

    def features(self, strengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched text indices and their features: intercept, log term density and log noisy-OR evidence."""
        matched_text_ids, rows = np.unique(self.owners, return_inverse=True)
        per_hundred_words = (
            100
            * np.bincount(rows, self.uses * strengths[self.terms])
            / self.n_words[matched_text_ids]
        )
        evidence = np.bincount(rows, -np.log1p(-strengths[self.terms]))
        return matched_text_ids, np.column_stack(
            [
                np.ones(len(matched_text_ids)),
                np.log(per_hundred_words),
                np.log(evidence),
            ]
        )


class _TermFinder:
    """Matches a block of texts against ``terms``, a sorted array of term hashes."""

    def __init__(self, terms: np.ndarray):
        self._terms = terms
        self._is_letter = np.char.isalpha(all_characters())
        self._sieve = np.zeros(_PREFILTER_SIZE, bool)
        self._sieve[terms & (_PREFILTER_SIZE - 1)] = True

    def find(self, texts: list[str]) -> _TermMatches:
        text_ids, hashes, n_words = _terms(texts, self._is_letter)
        passes_prefilter = self._sieve.take(hashes & (_PREFILTER_SIZE - 1))
        text_ids = text_ids[passes_prefilter]
        hashes = hashes[passes_prefilter]
        term_ids = np.searchsorted(self._terms, hashes)
        is_match = self._terms.take(term_ids, mode="clip") == hashes
        pairs, term_counts = np.unique(
            text_ids[is_match] * len(self._terms) + term_ids[is_match],
            return_counts=True,
        )
        return _TermMatches(
            *np.divmod(pairs, max(len(self._terms), 1)), term_counts, n_words
        )

    def as_lists(self, texts: pa.Array) -> Columns:
        matches = self.find(decode_strings(texts))
        offsets = np.searchsorted(matches.owners, np.arange(len(texts) + 1))
        return (
            as_lists(matches.terms, offsets),
            as_lists(matches.uses, offsets),
            matches.n_words,
        )


def _collect_term_matches(
    examples: DataFrame, terms: np.ndarray
) -> tuple[_TermMatches, np.ndarray]:
    """Collect the examples' term matches and labels to the driver. The number of examples is bounded."""
    schema = "terms array<int>, uses array<int>, n_words bigint"
    with_matches = with_computed_columns(
        examples, ["restored_text"], schema, lambda: _TermFinder(terms).as_lists
    )
    table = with_matches.select("toxic", "terms", "uses", "n_words").toArrow()
    is_toxic, term_ids, term_counts, n_words = (
        column.combine_chunks() for column in table.columns
    )
    flat_term_ids, offsets = flatten_lists(term_ids)
    return _TermMatches(
        offsets_to_run_ids(offsets),
        flat_term_ids,
        flatten_lists(term_counts)[0],
        np.array(n_words),
    ), np.array(is_toxic)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each term's toxic document count, total document count and occurrence count per group of blocks."""
    is_letter = np.char.isalpha(all_characters())

    def count_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        text_ids, hashes, _ = _terms(decode_strings(block["restored_text"]), is_letter)
        encoded = pa.array(hashes).dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        pairs = np.sort(term_ids * len(block) + text_ids)
        pair_term_ids, pair_text_ids = np.divmod(
            pairs[find_run_offsets(pairs)[:-1]], len(block)
        )
        (is_toxic,) = columns_to_numpy(block, "toxic")
        counts = [
            np.bincount(ids, minlength=len(encoded.dictionary))
            for ids in (pair_term_ids[is_toxic[pair_text_ids]], pair_term_ids, term_ids)
        ]
        return np.array(encoded.dictionary), np.array(counts, np.int32)

    block_counts = map(count_block, iter_blocks(batches))
    while group := list(islice(block_counts, _BLOCKS_PER_AGGREGATION)):
        terms, counts = map(np.hstack, zip(*group))
        order = np.argsort(terms)
        run_starts = find_run_offsets(terms[order])[:-1]
        yield terms[order[run_starts]], *np.add.reduceat(
            counts[:, order], run_starts, axis=1, dtype=np.int32
        )


def _select_candidate_terms(
    examples: DataFrame, base_rate: float, min_log_ratio: float
) -> list[np.ndarray]:
    """Return the terms significantly overrepresented in toxic texts, with their clean document and occurrence counts."""
    partial_counts = map_partitions(
        examples, "term bigint, toxic int, texts int, uses bigint", _count_terms
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "texts", "uses"))
    )
    n_toxic = F.col("toxic")
    n_clean = F.col("texts") - F.col("toxic")
    toxic_rate = n_toxic / (F.col("texts") + 0.5)
    log_likelihood_ratio = n_toxic * F.log(toxic_rate / base_rate) + n_clean * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    candidates = counts.filter(
        (n_toxic > 1)
        & (toxic_rate > base_rate)
        & (log_likelihood_ratio >= min_log_ratio)
    )
    table = (
        candidates.select("term", n_clean.alias("clean"), "uses")
        .toArrow()
        .sort_by("term")
    )
    return [column.to_numpy() for column in table.columns]


def _fit_noisy_or(
    toxic_matches: _TermMatches,
    clean_counts: np.ndarray,
    term_counts: np.ndarray,
    n_clean: int,
    min_gain: float,
) -> tuple[np.ndarray, float]:
    """Fit the noisy-OR model and return each term's strength (0 if not selected) and the leak probability.

    Terms are selected greedily by log-likelihood gain. An example explained by one term is not evidence for another,
    which excludes benign words that toxic texts happen to share. Gains only decrease as terms are selected, so a
    stale gain is an upper bound. Predictive but redundant terms are added last, as supporting evidence: a few insults
    may cover a small training set, but unseen texts will use the others.
    """
    n_toxic = len(toxic_matches.n_words)
    order = np.argsort(toxic_matches.terms, kind="stable")
    text_ids_by_term = np.split(
        toxic_matches.owners[order],
        np.searchsorted(toxic_matches.terms[order], np.arange(1, len(term_counts))),
    )

    def find_best_gain(term: int) -> tuple[float, float]:
        current_p_clean = p_clean[text_ids_by_term[term], None]
        toxic_gains = np.log(
            (1 - current_p_clean * (1 - _STRENGTHS)) / (1 - current_p_clean)
        ).sum(axis=0)
        # Smooth with a pseudocount of 0.5 clean examples to avoid overconfidence in rare terms.
        gains = toxic_gains + (clean_counts[term] + 0.5) * np.log1p(-_STRENGTHS)
        return gains.max(), _STRENGTHS[gains.argmax()]

    leak = base_rate = n_toxic / (n_toxic + n_clean + 1)
    for _ in range(_FIT_ITERATIONS):
        strengths, p_clean = np.zeros(len(clean_counts)), np.full(n_toxic, 1 - leak)
        queue = [
            (-np.inf, -count, term) for term, count in enumerate(term_counts.tolist())
        ]
        heapq.heapify(queue)
        while queue:
            _, tiebreaker, term = heapq.heappop(queue)
            gain, strength = find_best_gain(term)
            if gain < min_gain:
                continue
            if queue and queue[0] < (-gain, tiebreaker, term):
                heapq.heappush(queue, (-gain, tiebreaker, term))
            else:
                strengths[term] = strength
                p_clean[text_ids_by_term[term]] *= 1 - strength
        expected_leak_count = np.sum(leak / (1 - p_clean))
        leak = float((expected_leak_count + 0.5) / (n_toxic + n_clean + 1))

    p_clean = np.full(n_toxic, 1 - base_rate)
    for term, fitted_strength in enumerate(strengths.tolist()):
        gain, standalone_strength = find_best_gain(term)
        if fitted_strength and standalone_strength >= _UNAMBIGUOUS:
            strengths[term] = standalone_strength
        elif (
            not fitted_strength
            and gain >= min_gain
            and standalone_strength >= _SUPPORTING
        ):
            strengths[term] = _SUPPORTING
    return strengths, leak


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method and return its weights."""
    weights = np.zeros(_FEATURES)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ weights)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + _RIDGE * np.eye(_FEATURES)
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + _RIDGE * weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
