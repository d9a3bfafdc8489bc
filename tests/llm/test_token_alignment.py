"""Test tokenizer alignment against a naive reference implementation built on the public tokenizer libraries."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crivo.llm.byte_bpe import read_ranks
from crivo.llm.fragments import (
    TEXT_START,
    Fragment,
    compose,
    compose_all,
    build_fragment,
)
from crivo.llm.pretokens import TOKEN_ID_DTYPE
from crivo.llm.queries import tokenizer_alignment, resolve_tokenizer_path
from crivo.llm.token_alignment import align_tokenizers
from crivo.llm.token_links import link_counts, count_document_links, with_link_support
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpus import (
    make_documents,
    prose,
    make_edge_case_texts,
    unpack_token_ids,
    with_conflicting_columns,
)

RESULT_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)


def vocabularies():
    return resolve_tokenizer_path("byte_bpe_50k.json"), resolve_tokenizer_path(
        "piece_bpe_32k.model"
    )


def reference_groups(
    texts: list[str | None],
) -> list[list[tuple[list[int], list[int]]]]:
    a_tokenizer = Tokenizer.from_file(str(vocabularies()[0]))
    b_tokenizer = SentencePieceProcessor(str(vocabularies()[1]))
    a_tokenizer.encode_special_tokens = True
    a_bytes = {
        rank: token
        for token, rank in read_ranks(
            resolve_tokenizer_path("byte_bpe_50k.tiktoken")
        ).items()
    }
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(b_tokenizer.id_to_piece, range(len(b_tokenizer)))
    ]

    def align_text(text: str) -> list:
        a_ids = a_tokenizer.encode(" " + text, add_special_tokens=False).ids
        b_ids = b_tokenizer.encode(text)
        decoded = [a_bytes[token] for token in a_ids], [
            b_bytes[token] for token in b_ids
        ]
        if any(b"".join(side) != f" {text}".encode() for side in decoded):
            return []
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(map(len, side), initial=0))}
            for side in decoded
        )
        spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
        return [
            (a_ids[a_ends[start] : a_ends[stop]], b_ids[b_ends[start] : b_ends[stop]])
            for start, stop in spans
        ]

    return [align_text(text) if text else [] for text in texts]


def reference_result(doc_ids: list[int | None], texts: list[str | None]) -> list[dict]:
    doc_groups = reference_groups(texts)
    doc_links = [
        Counter(pair for group in groups for pair in product(*group))
        for groups in doc_groups
    ]
    doc_freqs = Counter(pair for links in doc_links for pair in links)
    max_doc_freqs = defaultdict(int)
    for (a_id, _), doc_freq in doc_freqs.items():
        max_doc_freqs[a_id] = max(max_doc_freqs[a_id], doc_freq)
    rows = []
    for doc_id, groups, links in zip(doc_ids, doc_groups, doc_links):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(
            count
            for pair, count in links.items()
            if doc_freqs[pair] == max_doc_freqs[pair[0]]
        )
        count_sum = sum(count * doc_freqs[pair] for pair, count in links.items())
        digest = serialized and sha256(serialized.encode()).hexdigest()
        rows.append(
            dict(
                zip(
                    RESULT_COLUMNS,
                    (
                        doc_id,
                        *token_counts,
                        len(groups),
                        links.total(),
                        n_best,
                        count_sum,
                        digest,
                    ),
                )
            )
        )
    return rows


@given(*[st.sets(st.integers(1, 29))] * 3)
def test_fragment_composition_is_independent_of_split_points(
    a_boundaries, b_boundaries, split_points
):
    a_ends, b_ends = (
        np.array(sorted({*boundaries, 30}))
        for boundaries in (a_boundaries, b_boundaries)
    )

    def build_span_fragment(start: int, stop: int) -> Fragment:
        a_slice, b_slice = (
            ends[(ends > start) & (ends <= stop)] for ends in (a_ends, b_ends)
        )
        return build_fragment(
            a_slice.astype(TOKEN_ID_DTYPE),
            a_slice,
            (100 + b_slice).astype(TOKEN_ID_DTYPE),
            b_slice,
        )

    fragments = [
        build_span_fragment(*span) for span in pairwise([0, *sorted(split_points), 30])
    ]
    assert compose_all(fragments) == build_span_fragment(0, 30)
    for left, middle, right in zip(fragments, fragments[1:], fragments[2:]):
        assert compose(compose(left, middle), right) == compose(
            left, compose(middle, right)
        )
        assert compose(Fragment(), middle) == middle == compose(middle, Fragment())
    merged = compose(TEXT_START, compose_all(fragments))
    assert (
        unpack_token_ids(merged.a_ids) == tuple(a_ends)
        and len(unpack_token_ids(merged.b_sizes))
        == len(a_boundaries & b_boundaries) + 1
    )


def test_tree_reduction_over_small_ranges_matches_full_text_alignment(
    spark, tiny_batches, either_route
):
    text_with_lossy_char = prose(Random(2), 200) + "▁" + prose(Random(3), 200)
    texts = [text and text[:3000] for text in make_edge_case_texts()] + [
        text_with_lossy_char,
        "=" * 999,
        "🙂" * 99,
    ]
    doc_ids = [None, None, *(i // 2 for i in range(len(texts) - 2))]
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_ids), "part", "context", "a_ids"
    )
    aligned_df = align_tokenizers(
        docs.union(docs), *vocabularies(), range_bytes=23, fan_in=6
    )
    result_df = with_link_support(
        with_conflicting_columns(aligned_df, "n_links", "batch_no"),
        link_counts(aligned_df),
        digests=True,
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS), reference_result(doc_ids * 2, texts * 2)
    )


def test_query_aligns_full_texts_of_any_length(spark, tmp_path):
    texts = make_edge_case_texts()
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = tokenizer_alignment(spark, str(tmp_path))
    assert result_df.dtypes == [
        (name, "string" if name == "groups_sha256" else "bigint")
        for name in RESULT_COLUMNS
    ]
    assert_same_rows(result_df, reference_result(list(range(len(texts))), texts))


def test_counts_links_in_large_group_without_materializing_cross_product():
    a_ids = np.tile([7, 8], 500_000)
    b_ids = np.append(np.full(1_000_000, 3), 4)
    pairs, counts = count_document_links(
        a_ids, b_ids, np.array([len(a_ids)]), np.array([len(b_ids)])
    )
    assert [divmod(pair, 1 << 32) for pair in pairs.tolist()] == [
        (7, 3),
        (7, 4),
        (8, 3),
        (8, 4),
    ]
    assert counts.tolist() == [500_000 * 1_000_000, 500_000] * 2


def test_empty_input_and_invalid_utf8_produce_no_tokens(spark):
    empty_df = align_tokenizers(make_documents(spark, []), *vocabularies())
    assert collect_dicts(with_link_support(empty_df, link_counts(empty_df))) == []
    invalid_utf8_df = make_documents(spark, ["x"]).withColumn(
        "text", F.lit(b"caf\xe9 au lait").cast("string")
    )
    assert collect_tuples(
        align_tokenizers(invalid_utf8_df, *vocabularies()), "n_a", "n_b", "n_groups"
    ) == [(0, 0, 0)]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokenizers(
            make_documents(spark, ["x"]),
            resolve_tokenizer_path("word_bpe_49k.json"),
            vocabularies()[1],
        )
