"""Test near-duplicate and passage deduplication against reference SQL on synthetic texts with injected duplicates."""

from collections import Counter
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from crivo.llm import near_duplicates, queries, substrings
from crivo.llm.grouping import in_tiles
from crivo.llm.minhash import MinHashScheme, symmetric_difference_lower_bound
from crivo.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from crivo.llm.substrings import remove_repeated_passages
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    fetch_sql_rows,
    collect_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    random_words,
)


def make_near_duplicate_texts() -> list[str | None]:
    """Generate clusters that straddle the similarity threshold, a chain of edits, and many texts sharing a passage."""
    rng, texts = Random(1), []

    def mutate_words(words: list[str], n_edits: int) -> list[str]:
        words = list(words)
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = f"x{rng.randrange(10**6)}"
        return words

    for n_words, edit_range, n_copies in (
        (200, (0, 8), 60),
        (120, (2, 2), 40),
        (30, (0, 1), 12),
        (3000, (40, 110), 4),
    ):
        original = random_words(rng, n_words)
        texts += [
            " ".join(mutate_words(original, rng.randint(*edit_range)))
            for _ in range(n_copies)
        ]
    chain = random_words(rng, 150)
    for _ in range(15):
        texts.append("\n".join(chain := mutate_words(chain, 3)))
    passage = prose(rng, 70)
    texts += [
        f"{prose(rng, rng.randint(0, 20))} {passage}\t{prose(rng, 5)}"
        for _ in range(60)
    ]
    texts += [prose(rng, count) for count in (49, 50, 51, 100, 400)] * 2
    texts += [
        "la " * 300,
        "la " * 60,
        "A b",
        "a  B",
        "a b c",
        "É a",
        "é a",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


def run_reference_sql(docs, sql: str) -> list[dict]:
    connection = duckdb.connect()
    connection.register("documents", docs.select("doc_id", "text").toArrow())
    return fetch_sql_rows(connection, sql)


@pytest.mark.parametrize(
    "scheme", [MinHashScheme(), MinHashScheme(percent=60), MinHashScheme(percent=95)]
)
def test_signatures_within_radius_always_share_an_index_key(scheme):
    rng = np.random.default_rng(2)
    round_robin_positions = (
        np.arange(scheme.symbols).reshape(scheme.chunks, -1).T.ravel()
    )
    for positions in (
        round_robin_positions,
        *(rng.permutation(scheme.symbols) for _ in range(200)),
    ):
        signatures = np.tile(
            rng.integers(0, 1 << 16, scheme.symbols, np.uint16), (2, 1)
        )
        signatures[1, positions[: scheme.radius]] += 1
        left_keys, right_keys = scheme.index_keys(signatures)
        assert (left_keys == right_keys).any()


def test_parity_bound_never_exceeds_symmetric_difference():
    scheme = MinHashScheme(shingle_words=1)
    rng = Random(3)
    for _ in range(200):
        left, right = (
            set(rng.sample(range(700), rng.randint(1, 700))) for _ in range(2)
        )
        parities = scheme.sketch(
            pa.array([" ".join(map(str, shingles)) for shingles in (left, right)])
        )[3]
        assert 0 < symmetric_difference_lower_bound(*parities) <= len(left ^ right)


def test_near_duplicates_match_brute_force(spark, tiny_batches):
    texts = make_near_duplicate_texts()
    docs = with_conflicting_columns(
        make_documents(spark, texts, range(-(2**62), 2**62, 2**63 // len(texts))),
        "kept",
        "first",
    )
    assert_same_rows(
        group_near_duplicates(docs, tile_rows=16),
        run_reference_sql(docs, queries.NEAR_DUPLICATES_SQL),
    )


def test_shared_template_candidates_are_pruned_without_missing_duplicates(
    spark, monkeypatch
):
    rng, tile_dfs = Random(7), []
    template = prose(rng, 130)
    long_text = prose(rng, 200_000)
    texts = [f"{template} {prose(rng, 70)}" for _ in range(2000)]
    texts += [
        *(f"{template} {prose(rng, 21)}" for _ in range(3)),
        texts[5] + " more",
        long_text,
        long_text + " x",
    ]
    monkeypatch.setattr(
        near_duplicates,
        "in_tiles",
        lambda *args: tile_dfs.append(in_tiles(*args)) or tile_dfs[-1],
    )
    duplicates_df = group_near_duplicates(make_documents(spark, texts)).filter(
        "NOT kept"
    )
    assert collect_tuples(duplicates_df, "doc_id", "component_id") == [
        (2001, 2000),
        (2002, 2000),
        (2003, 5),
        (2005, 2004),
    ]
    assert sum(df.count() for df in tile_dfs) < len(texts) / 4


def test_template_heavy_documents_skip_pairwise_comparison_without_missing_duplicates(
    spark, monkeypatch
):
    rng, candidate_dfs = Random(8), []
    template = prose(rng, 164)
    # The texts with 30 and 31 unique words meet the similarity threshold only with the last text. No other pair does.
    suffix_lengths = [*rng.choices(range(44, 51), k=400), 30, 31, 16]
    texts = [
        " ".join([template, *(f"w{i}x{j}" for j in range(length))])
        for i, length in enumerate(suffix_lengths)
    ]
    monkeypatch.setattr(
        near_duplicates,
        "in_tiles",
        lambda *args: candidate_dfs.append(args[0]) or in_tiles(*args),
    )
    docs = make_documents(spark, texts)
    result_df = group_near_duplicates(docs, tile_rows=16)
    assert_same_rows(result_df, run_reference_sql(docs, queries.NEAR_DUPLICATES_SQL))
    assert collect_tuples(result_df.filter("NOT kept"), "doc_id", "component_id") == [
        (401, 400),
        (402, 400),
    ]
    largest = (
        candidate_dfs[0]
        .groupBy("group")
        .count()
        .orderBy("count", ascending=False)
        .first()
    )
    assert (
        largest["count"] > 300
        and candidate_dfs[0].filter(f"group = {largest.group} AND NOT passive").count()
        <= 3
    )


def test_drop_near_duplicates_handles_duplicate_rows_and_null_ids(spark):
    text = prose(Random(4), 100)
    docs = make_documents(
        spark,
        [text, text, text, text + " more", text + " more", None, None],
        [None, 1, 1, 2, 2, 3, 4],
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs, "kept"))
    assert deduplicated_df.dtypes == with_conflicting_columns(docs, "kept").dtypes
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (1,),
        (1,),
        (3,),
        (4,),
        (None,),
    ]


def test_repeated_passages_match_brute_force(
    spark, tiny_batches, either_route, tmp_path
):
    docs = make_documents(spark, make_near_duplicate_texts())
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.repeated_passages(spark, str(tmp_path)),
        run_reference_sql(docs, queries.REPEATED_PASSAGES_SQL),
    )


def test_two_stage_window_deduplication_matches_brute_force(
    spark, tiny_batches, cramped, monkeypatch, tmp_path
):
    monkeypatch.setattr(substrings, "_RUNS_PER_BLOCK", 100)
    docs = make_documents(spark, make_near_duplicate_texts())
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("Window [")
        == 2
    )
    assert_same_rows(result_df, run_reference_sql(docs, queries.REPEATED_PASSAGES_SQL))


def test_passage_removal_preserves_whitespace_with_saturated_sketch(
    spark, either_route
):
    long_text = " ".join(map(str, range(300_000)))
    rows = [
        (None, "a b c d", "a b c d"),
        (1, "a b c d a b c", "a b c d a b c"),
        (1, "a b c d a b c", "a b c d a b c"),
        (2, " x\ny  a b\tc d z\n", " x\ny  z\n"),
        (2, "q r\na b c\n", "q r"),
        (3, "b c d", ""),
        (4, None, None),
        (5, long_text, long_text),
        (6, f"before {long_text} after", "before after"),
    ]
    docs = make_documents(
        spark, [text for _, text, _ in rows], [doc_id for doc_id, _, _ in rows]
    )
    actual = collect_dicts(
        remove_repeated_passages(
            with_conflicting_columns(docs, "n_words", "row_hash"),
            3,
            anchors_per_plate=10**6,
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        row[::2] for row in rows
    )
    (cleaned,) = (row for row in actual if row["text"] == " x\ny  z\n")
    assert (cleaned["n_words"], cleaned["n_removed"], cleaned["removed_spans"]) == (
        7,
        4,
        [{"start": 2, "stop": 6}],
    )
    assert cleaned["row_hash"] == cleaned["id"] == "extra"


def test_texts_are_shuffled_once_when_spans_cannot_be_broadcast(
    spark, cramped, tmp_path
):
    text = prose(Random(5), 80)
    docs = with_conflicting_columns(
        make_documents(spark, [text] * 21 + [None], [1, *[2] * 20, 3]),
        "spans",
        "removed_spans",
    )
    docs.write.parquet(path := str(tmp_path / "documents"))
    cleaned_df = remove_repeated_passages(spark.read.parquet(path)).select(
        "doc_id", "n_removed", "spans"
    )
    assert Counter(map(tuple, cleaned_df.collect())) == {
        (1, 0, "extra"): 1,
        (2, 80, "extra"): 20,
        (3, 0, "extra"): 1,
    }
    final_plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert "ReusedExchange [_row#" in final_plan


def test_texts_with_same_id_and_colliding_hash_keep_separate_spans(spark):
    candidates_df = spark.range(500_000).selectExpr("md5(string(id)) || ' b c' text")
    by_hash_df = (
        candidates_df.selectExpr("hash(text) short", "text")
        .groupBy("short")
        .agg({"text": "collect_list"})
    )
    duplicate, unique = (
        by_hash_df.toDF("short", "texts").filter("size(texts) = 2").first()["texts"]
    )
    cleaned_df = remove_repeated_passages(
        make_documents(spark, [duplicate, duplicate, unique], [1, 2, 2]), window_words=3
    )
    assert collect_tuples(cleaned_df, "doc_id", "text") == [
        (1, duplicate),
        (2, ""),
        (2, unique),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents(spark, [])).count() == 0
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0
