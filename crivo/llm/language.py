"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
from crivo.runtime.scratch import materialize

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS

# The model uses 0.5 MiB per language, so this caps the broadcast size at 128 MiB.
MAX_LANGUAGES = 256

_TEXT_PADDING = " " * MAX_NGRAM_LENGTH
_CHARACTERS_PER_STEP = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters.

    ``languages`` is sorted, and ``log_probabilities`` has one row per language and one column per n-gram bucket.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(docs_df: DataFrame, smoothing: float = 0.05) -> LanguageModel:
    """Train a model on the n-grams of each full ``text``, labelled by ``lang``. Counts are pre-aggregated per task.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time. If there are no usable
    rows, the model has no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled_df = repartition_if_small(
        docs_df.select(F.col("lang").cast("string"), "text").dropna()
    )
    partial_counts_df = map_partitions(
        labelled_df, "lang string, bucket int, count bigint", _count_ngrams
    )
    totals_df = materialize(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang
        for row in totals_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

    totals_table = totals_df.toArrow()
    counts = np.zeros((len(languages), NUM_BUCKETS + 1))
    lang_indices = pc.index_in(
        totals_table["lang"], pa.array(languages, totals_table["lang"].type)
    )
    counts[lang_indices.to_numpy(), totals_table["bucket"].to_numpy()] = totals_table[
        "count"
    ].to_numpy()
    ngram_counts = counts[:, :NUM_BUCKETS] + smoothing
    doc_counts = counts[:, NUM_BUCKETS]
    log_probabilities = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    return LanguageModel(
        tuple(languages), np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred`` and its posterior probability as ``score``.

    The posterior includes a random-character baseline, so text in an unseen script scores near 0. Ties resolve to the
    first language in sorted order. Null text and text with no letters get ``und`` with score 0, as does all text if
    the model has no languages. Rows are scored independently, without a shuffle. Other columns pass through unless
    they share a name with an output column. Empty input returns an empty result.
    """
    weights_bc = docs_df.sparkSession.sparkContext.broadcast(model.log_probabilities)
    languages = model.languages
    log_priors = model.log_priors
    return with_computed_columns(
        repartition_if_small(docs_df),
        ["text"],
        "lang_pred string, score double",
        lambda: partial(
            _classify, _build_letter_table(), languages, log_priors, weights_bc.value
        ),
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows classified as one of ``languages`` (default: any) with at least ``min_score``."""
    scored_df = identify_language(
        docs_df.select(F.struct("*").alias("row"), "text"), model
    )
    is_target_language = F.col("lang_pred").isin(
        [name for name in languages or model.languages if name != UNDETERMINED]
    )
    return scored_df.filter(is_target_language & (F.col("score") >= min_score)).select(
        "row.*"
    )


def _build_letter_table() -> np.ndarray:
    return np.char.isalpha(all_characters())


def _build_letter_stream(
    texts: pa.Array, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as one code point array, along with each text's offset.

    Each word is followed by one separator and each text by padding.
    """
    codes, offsets = code_points(
        [text.lower() for text in decode_strings(texts)], _TEXT_PADDING
    )
    letter_mask = is_letter.take(codes)
    keep_mask = letter_mask.copy()
    keep_mask[1:] |= letter_mask[:-1]
    keep_mask[offsets[:, None] - np.arange(1, MAX_NGRAM_LENGTH)] = True
    keep_indices = np.flatnonzero(keep_mask)
    return (codes * letter_mask).take(keep_indices), np.searchsorted(
        keep_indices, offsets
    )


def _has_letters(offsets: np.ndarray) -> np.ndarray:
    return np.diff(offsets) >= MAX_NGRAM_LENGTH


def _hash_ngrams(stream: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's start offset and the hash buckets of the n-grams ending in it, one row per n-gram length."""
    for start in range(MAX_NGRAM_LENGTH - 1, len(stream), _CHARACTERS_PER_STEP):
        stop = min(start + _CHARACTERS_PER_STEP, len(stream))
        hashes = np.ones(stop - start, np.uint32)
        buckets = np.empty((MAX_NGRAM_LENGTH, stop - start), np.intp)
        for lag in range(MAX_NGRAM_LENGTH):
            hashes += stream[start - lag : stop - lag]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint32(15)
            buckets[lag] = hashes >> np.uint32(32 - BUCKET_BITS)
        yield start, buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count a partition's n-grams by language and bucket. An extra final bucket holds the document count."""
    is_letter = _build_letter_table()
    counts = defaultdict(lambda: np.zeros(NUM_BUCKETS + 1, np.int64))
    for block in iter_blocks(batches):
        for language in block["lang"].unique().to_pylist():
            stream, offsets = _build_letter_stream(
                block["text"].filter(pc.equal(block["lang"], language)), is_letter
            )
            counts[language][NUM_BUCKETS] += _has_letters(offsets).sum()
            for _, buckets in _hash_ngrams(_drop_blank_texts(stream, offsets)):
                counts[language][:NUM_BUCKETS] += np.bincount(
                    buckets.ravel(), minlength=NUM_BUCKETS
                )
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.repeat(language, len(nonzero_buckets)), nonzero_buckets, bucket_counts[
            nonzero_buckets
        ]


def _drop_blank_texts(stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    blank_starts = offsets[:-1][~_has_letters(offsets)]
    return (
        np.delete(stream, blank_starts[:, None] + np.arange(MAX_NGRAM_LENGTH - 1))
        if len(blank_starts)
        else stream
    )


def _classify(
    is_letter: np.ndarray,
    languages: tuple[str, ...],
    log_priors: np.ndarray,
    weights: np.ndarray,
    texts: pa.Array,
) -> Columns:
    """Return the predicted language and posterior probability of each text.

    Multiplies the sparse n-gram count matrix, stored as bucket indices and row offsets, by the dense ``weights``.
    """
    if not languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    stream, offsets = _build_letter_stream(texts, is_letter)
    log_scores = np.tile(log_priors, (len(texts), 1))
    for start, buckets in _hash_ngrams(stream):
        first = np.searchsorted(offsets, start, "right") - 1
        stop = np.searchsorted(offsets, start + buckets.shape[1])
        row_starts = np.maximum(offsets[first:stop] - start, 0)
        for lang_idx, lang_weights in enumerate(weights):
            log_scores[first:stop, lang_idx] += np.add.reduceat(
                lang_weights.take(buckets).sum(axis=0), row_starts, dtype=float
            )

    best_scores = log_scores.max(axis=1)
    baseline_scores = -np.log(NUM_BUCKETS) * MAX_NGRAM_LENGTH * np.diff(offsets)
    # N-grams of different lengths overlap, so divide by the number of lengths to avoid overcounting the evidence.
    log_ratios = (
        np.column_stack([log_scores, baseline_scores]) - best_scores[:, None]
    ) / MAX_NGRAM_LENGTH
    posterior = np.exp(-np.logaddexp.reduce(log_ratios, axis=1))
    has_letters = _has_letters(offsets)
    labels = np.array([*languages, UNDETERMINED], object)
    return (
        labels[np.where(has_letters, log_scores.argmax(axis=1), -1)],
        posterior * has_letters,
    )
