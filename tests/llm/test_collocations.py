"""Test phrase counts and collocations against pure Python and SQL reference implementations."""

import re
from collections import Counter
from random import Random

import pytest

from crivo.llm import collocations
from crivo.llm.collocations import select_top_collocations, mine_collocations
from crivo.llm.phrases import PhraseLayout, count_phrases
from crivo.llm.queries import TOP_COLLOCATIONS_SQL, top_collocations
from crivo.runtime.frames import local_frame
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    fetch_sql_rows,
    collect_tuples,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

# Use so few fingerprint bits that most fingerprints collide, and force three consecutive shuffles.
HASH_COLLISION_LAYOUT = PhraseLayout(
    block_bytes=700, sightings_per_group=3000, fan_out_bits=2, fingerprint_bits=9
)
MULTI_PASS_LAYOUT = PhraseLayout(
    block_bytes=700, sightings_per_group=3000, fan_out_bits=3
)


def make_corpus() -> list[tuple[str | None, str | None]]:
    rng = Random(5)
    words = [
        "a",
        "B",
        "é",
        "É",
        "漢",
        "🙂",
        "",
        "x\xa0y",
        "\x00",
        "new York city",
        "one two three four five six",
    ]
    separators = [" "] * 12 + ["  ", "\t", " \t ", *".,;:!?\n\x0b\x0c\r", " . ", "\x1c"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(30))
        )
        for _ in range(200)
    ]
    rows = [
        (rng.choice(["en", "de", "und", "", None]), text)
        for text in (*texts, *EDGE_CASE_TEXTS, "ha " * 3000)
    ]
    return [*rows, *rows[:50], ("fr", None)]


def reference_counts(rows: list[tuple]) -> tuple[Counter, Counter]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update(
                    (lang, tuple(words[start : start + size]))
                    for start in range(len(words) - size + 1)
                )
    return counts, totals


def reference_collocations(
    rows: list[tuple], min_count: int, nested_percent: int, limit: int
) -> list[tuple]:
    counts, totals = reference_counts(rows)
    result = []
    for lang, total_words in totals.items():
        frequent = {
            words: count
            for (phrase_lang, words), count in counts.items()
            if phrase_lang == lang and count >= min_count and words[1:]
        }
        scored = []
        for words, count in frequent.items():
            enclosing_counts = (
                freq
                for enclosing, freq in frequent.items()
                if f" {' '.join(words)} " in f" {' '.join(enclosing)} "
            )
            if (
                sum(100 * freq >= nested_percent * count for freq in enclosing_counts)
                == 1
            ):
                splits = [
                    (counts[lang, words[:k]], counts[lang, words[k:]])
                    for k in range(1, len(words))
                ]
                left, right = min(
                    splits,
                    key=lambda split: 1000
                    * count
                    * total_words
                    // (split[0] * split[1]),
                )
                scored.append(
                    (
                        " ".join(words),
                        count,
                        left,
                        right,
                        total_words,
                        1000 * count * total_words // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[:limit], start=1)
        ]
    return sorted(result, key=repr)


def make_corpus_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        local_frame(spark, rows, "lang string, text string").coalesce(3),
        "phrase",
        "a",
        "n",
    )


@pytest.mark.parametrize(
    "layout",
    [PhraseLayout(), HASH_COLLISION_LAYOUT, MULTI_PASS_LAYOUT],
    ids=["plain", "crowded", "relayed"],
)
def test_counts_are_exact_despite_hash_collisions(spark, tiny_batches, layout):
    phrases_df, totals_df = count_phrases(
        make_corpus_df(spark, make_corpus()), min_count=4, layout=layout
    )
    counts, expected_totals = reference_counts(make_corpus())
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts.items()
        if count >= 4
    ]
    assert collect_tuples(phrases_df) == sorted(expected, key=repr)
    assert dict(collect_tuples(totals_df)) == dict(expected_totals)


@pytest.mark.parametrize("nested_percent, limit", [(100, 2000), (60, 7)])
def test_scores_splits_nesting_and_ties_match_reference(
    spark, nested_percent, limit, request
):
    if limit < 10:
        request.getfixturevalue("cramped")
    result_df = mine_collocations(
        make_corpus_df(spark, make_corpus()), min_count=4, nested_percent=nested_percent
    )
    assert collect_tuples(
        select_top_collocations(result_df, limit)
    ) == reference_collocations(make_corpus(), 4, nested_percent, limit)


def test_products_beyond_64_bits_are_exact(spark, monkeypatch):
    count = 10**13 + 7
    left = 3 * 10**13 + 1
    right = 7 * 10**13 + 3
    total_words = 10**15 + 9
    phrase_rows = [("en", "a b", 2, count), ("en", "a", 1, left), ("en", "b", 1, right)]
    phrases_df = local_frame(
        spark,
        phrase_rows,
        "lang string, phrase string, n_words int, occurrences bigint",
    )
    totals_df = local_frame(
        spark, [("en", total_words)], "lang string, total_words bigint"
    )
    monkeypatch.setattr(
        collocations, "count_phrases", lambda *_: (phrases_df, totals_df)
    )
    assert collect_tuples(mine_collocations(phrases_df), "score") == [
        (1000 * count * total_words // (left * right),)
    ]


@pytest.mark.parametrize(
    "rows", [[], [("en", None), (None, " . ")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert (
        collect_dicts(
            select_top_collocations(mine_collocations(make_corpus_df(spark, rows)))
        )
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    result_df = top_collocations(spark, str(data_dir / "sf0.01"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]
    expected = fetch_sql_rows(connect_duckdb(data_dir / "sf0.01"), TOP_COLLOCATIONS_SQL)
    assert expected
    assert_same_rows(result_df, expected)
