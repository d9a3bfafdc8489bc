"""Test paragraph diffs decoded from fingerprints by peeling against a direct set difference."""

from collections import Counter
from random import Random

import pytest

from crivo.llm.fingerprints import (
    WIDTH,
    compare_versions,
    compare_multiple_versions,
    hash_paragraphs,
    subtract_fingerprints,
    with_fingerprint,
)
from crivo.runtime.frames import local_frame
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)


def count_paragraphs(text: str | None) -> Counter:
    return Counter(
        line.strip() for line in (text or "").encode().splitlines() if line.strip()
    )


def test_recovers_complete_diffs_of_any_size(spark):
    rng = Random(1)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS] + [
        ("a\n" * 700, "a\n" * 444),
        ("a\nb", " b\r\n\na"),
    ]
    for num_shared, num_changed in [
        (20_000, 2),
        (0, 5000),
        *((rng.randrange(50), size) for size in range(60)),
    ]:
        shared_paragraphs = [prose(rng, 5) for _ in range(num_shared)]
        pairs.append(
            tuple(
                "\n".join(
                    shared_paragraphs + [prose(rng, 5) for _ in range(num_changed)]
                )
                for _ in range(2)
            )
        )
    versions_df = with_conflicting_columns(
        local_frame(spark, pairs + pairs[:3], "old string, new string"), "likeness"
    )

    comparisons = collect_dicts(compare_versions(versions_df, "old", "new"))
    assert (
        len(comparisons) == len(pairs) + 3
        and max(row["peeled_width"] for row in comparisons) > 100 * WIDTH
    )
    for row in comparisons:
        old, new = count_paragraphs(row["old"]), count_paragraphs(row["new"])
        old_digests, new_digests = (
            set(hash_paragraphs((row[column] or "").encode()))
            for column in ("old", "new")
        )
        expected_diff = (
            sorted(old_digests - new_digests),
            sorted(new_digests - old_digests),
        )
        assert (row["removed_digests"], row["added_digests"]) == expected_diff
        assert row["likeness"] == pytest.approx(
            (old & new).total() / (old | new).total() if old | new else 1
        )
        assert (row["old_fingerprint"] == row["new_fingerprint"]) == (old == new)
        decoded_diff = subtract_fingerprints(
            row["old_fingerprint"], row["new_fingerprint"]
        )
        assert decoded_diff == (expected_diff if row["peeled_width"] == WIDTH else None)


def test_multi_version_comparison_matches_pairwise_comparisons(spark):
    texts = [None, "", "a\nb", "b\nc\nc", "\n".join(map(str, range(300)))]
    triples = [
        (old, draft, final) for old in texts for draft in texts for final in texts
    ]
    versions_df = with_conflicting_columns(
        local_frame(spark, triples, "old string, draft string, final string"),
        "draft_likeness",
    )
    multi_version_df = compare_multiple_versions(
        versions_df, "old", {"draft_": "draft", "final_": "final"}
    )
    result_columns = [
        "old_fingerprint",
        "new_fingerprint",
        "removed_digests",
        "added_digests",
        "likeness",
        "peeled_width",
    ]
    for version in ("draft", "final"):
        comparisons = collect_dicts(compare_versions(multi_version_df, "old", version))
        assert len(comparisons) == len(triples)
        assert all(
            row[name] == row[f"{version}_{name}"]
            for row in comparisons
            for name in result_columns
        )


def test_stored_fingerprints_have_fixed_size_and_recover_an_edit(spark):
    text = "\n".join(map(str, range(10_000)))
    docs_df = with_conflicting_columns(
        make_documents(spark, [text, text + "\nnew", None, ""]), "fingerprint"
    )
    old, new, null, empty = (
        fingerprint
        for _, fingerprint in collect_tuples(
            with_fingerprint(docs_df), "doc_id", "fingerprint"
        )
    )
    assert subtract_fingerprints(old, new) == ([], hash_paragraphs(b"new"))
    assert null == empty and len(old) == len(empty)
    assert (
        with_fingerprint(docs_df.limit(0)).count()
        == compare_versions(docs_df.limit(0), "text", "text").count()
        == 0
    )
