"""Test deobfuscation, language identification and boilerplate removal against naive reference implementations.

The obfuscated words and the websites are synthetic test data.
"""

from collections import Counter, defaultdict
from functools import cache
from itertools import groupby, product
from math import exp, log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from crivo.llm import queries
from crivo.llm.deobfuscation import DOUBLING_COST, Decoder
from crivo.llm.language import (
    BUCKET_BITS,
    NUM_BUCKETS,
    MAX_NGRAM_LENGTH,
    identify_language,
    train_language_model,
)
from crivo.runtime.frames import local_frame
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, make_documents, prose

CHARACTER_MODEL_SHAPE = (32,) * 4


def path_cost(path, costs: np.ndarray) -> float:
    """Return a lattice path's channel cost plus the character model cost of its text and a trailing space."""
    total = sum(channel_cost for _, _, channel_cost in path)
    context = (0, 0, 0)
    for symbol in [*(symbol for output, symbol, _ in path if output), 0]:
        total += float(costs[(*context, symbol)])
        context = (*context[1:], symbol) if symbol else (0, 0, 0)
    return total


def test_viterbi_finds_minimum_cost_path():
    rng, n_changed = Random(1), 0
    costs = (
        np.random.default_rng(1)
        .uniform(0, 14, CHARACTER_MODEL_SHAPE)
        .astype(np.float32)
    )
    decoder = Decoder(costs.ravel())
    for _ in range(300):
        span = "".join(
            rng.sample(["d", *rng.choices([*"aoé01!*$. -", "oo", "sss"], k=5)], 6)
        )
        min_costs = defaultdict(lambda: np.inf)
        for path in product(*decoder._lattice(span)):
            text = "".join(output for output, _, _ in path)
            min_costs[text] = min(min_costs[text], path_cost(path, costs))
        decoded = decoder._viterbi(span)
        assert min_costs[decoded] == pytest.approx(min(min_costs.values()))
        n_changed += decoded != span
    assert n_changed > 200


@pytest.mark.parametrize(
    ("surcharge", "restored"), [(0, ["oof", "oother"]), (0.01, ["of", "other"])]
)
def test_span_is_unchanged_when_costs_tie(surcharge, restored):
    costs = np.full(CHARACTER_MODEL_SHAPE, DOUBLING_COST + surcharge, np.float32)
    assert Decoder(costs.ravel()).restore(pa.array(["oof", "oother"]))[0] == restored


def count_hashed_ngrams(text: str | None) -> Counter[int]:
    words = [
        "".join(run)
        for is_word, run in groupby((text or "").lower(), str.isalpha)
        if is_word
    ]
    padding = "\0" * (MAX_NGRAM_LENGTH - 1)
    bucket_counts = Counter()
    stream = padding + "".join(f"{word}\0" for word in words) + padding if words else ""
    for stop in range(MAX_NGRAM_LENGTH, len(stream) + 1):
        hash_value = 1
        for character in reversed(stream[stop - MAX_NGRAM_LENGTH : stop]):
            hash_value = (hash_value + ord(character)) * 0x9E3779B1 % 2**32
            hash_value ^= hash_value >> 15
            bucket_counts[hash_value >> (32 - BUCKET_BITS)] += 1
    return bucket_counts


def test_languages_and_scores_match_reference_naive_bayes(spark, tiny_batches):
    rng, smoothing = Random(2), 0.05
    train_rows = [
        (prose(rng, 30, language), language)
        for language in rng.choices(list(SYLLABLES), [1, 2, 4], k=90)
    ]
    train_rows += [
        (None, "de"),
        ("12 34", "en"),
        (EDGE_CASE_TEXTS[6], "es"),
        train_rows[0],
        (prose(rng, 15_000, "de"), "de"),
    ]
    ngram_counts = defaultdict(Counter)
    doc_counts = Counter()
    for text, language in train_rows:
        if ngrams := count_hashed_ngrams(text):
            ngram_counts[language].update(ngrams)
            doc_counts[language] += 1

    def predict_language(text: str | None) -> tuple[str, float]:
        if not (ngrams := count_hashed_ngrams(text)):
            return "und", 0.0
        log_probs = {}
        for language, counts in sorted(ngram_counts.items()):
            total = counts.total() + smoothing * NUM_BUCKETS
            log_likelihood = sum(
                count * log((counts[bucket] + smoothing) / total)
                for bucket, count in ngrams.items()
            )
            log_probs[language] = (
                log(doc_counts[language] / doc_counts.total()) + log_likelihood
            )
        best = max(log_probs, key=log_probs.get)
        logits = [*log_probs.values(), -log(NUM_BUCKETS) * ngrams.total()]
        return best, 1 / sum(
            exp((logit - log_probs[best]) / MAX_NGRAM_LENGTH) for logit in logits
        )

    texts = [
        f"{prose(rng, 1, lang_a)} {prose(rng, 1, lang_b)}"
        for lang_a, lang_b in product([*SYLLABLES] * 3, repeat=2)
    ]
    texts += [*EDGE_CASE_TEXTS, *"aeno"]
    model = train_language_model(
        local_frame(spark, train_rows, "text string, lang string"), smoothing
    )
    actual = collect_dicts(
        identify_language(make_documents(spark, texts), model).orderBy("doc_id")
    )
    languages, scores = zip(*map(predict_language, texts))
    assert tuple(row["lang_pred"] for row in actual) == languages
    assert [row["score"] for row in actual] == pytest.approx(scores, abs=1e-4)
    assert sum(0.05 < score < 0.95 for score in scores) > 5


@cache
def common_lines(ours: tuple[str, ...], theirs: tuple[str, ...]) -> frozenset[str]:
    if not ours or not theirs:
        return frozenset()
    if ours[0] == theirs[0]:
        return common_lines(ours[1:], theirs[1:]) | {ours[0]}
    return max(common_lines(ours[1:], theirs), common_lines(ours, theirs[1:]), key=len)


def test_page_texts_match_reference_pairing_and_alignment(
    spark, tmp_path, tiny_batches
):
    rng, pages, expected = Random(3), [], []
    for host, n_pages in (
        ("a.example", 40),
        ("b.example", 7),
        ("c.example", 2),
        ("d.example", 1),
    ):
        # The template and articles use the same markup, and every fifth article quotes a paragraph of the previous one.
        header, footer = ([prose(rng, 12) for _ in range(3)] for _ in range(2))
        articles = [
            [prose(rng, 25) for _ in range(rng.randint(2, 5))] for _ in range(n_pages)
        ]
        for i in range(3, n_pages, 5):
            articles[i].insert(1, articles[i - 1][0])
        site_pages = [(*header, *article, *footer) for article in articles]
        paths = sorted(f"/{number}" for number in rng.sample(range(1000), n_pages))
        for i, (path, lines) in enumerate(zip(paths, site_pages)):
            overlaps = [
                common_lines(lines, site_pages[j])
                for j in (i - 1, i + 1)
                if 0 <= j < n_pages
            ]
            text = "\n\n".join(
                line
                for line in lines
                if not overlaps or not all(line in overlap for overlap in overlaps)
            )
            page_id = rng.getrandbits(40)
            url = f"https://{host}{path}"
            pages.append((page_id, url, "".join(f"<p>{line}</p>" for line in lines)))
            expected.append(
                (page_id, url, text, len(text), len(frozenset().union(*overlaps)))
            )

    pages_df = local_frame(
        spark, rng.sample(pages, len(pages)), "page_id bigint, url string, html string"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_tuples(queries.page_texts(spark, str(tmp_path))) == sorted(
        expected, key=repr
    )
