"""Test the corpus queries on a stored dataset, checking their digests against reference implementations."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from crivo.llm import queries
from crivo.llm.pretokens import TOKEN_ID_DTYPE
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    fetch_sql_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def test_bpe_round_trip_digests_match_reference(spark, folder, texts, token_ids):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, TOKEN_ID_DTYPE)).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in token_ids.items()
    ]
    result_df = queries.bpe_round_trip(spark, folder)
    assert collect_tuples(
        result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == sorted(expected, key=repr)


def test_packed_piece_checksums_match_reference(spark, folder, token_ids):
    pieces = collect_dicts(queries.packed_pieces(spark, folder))
    for piece in pieces:
        ids = np.array([*token_ids[piece["doc_id"]], 1], TOKEN_ID_DTYPE)
        assert (piece["doc_tokens"], piece["ids_crc32"]) == (
            len(ids),
            crc32(ids[piece["start"] :][: piece["length"]]),
        )
    assert sum(piece["length"] for piece in pieces) == sum(
        len(ids) + 1 for ids in token_ids.values()
    )


def test_every_document_has_a_token_count(spark, folder, texts):
    counts = dict(
        collect_tuples(
            queries.unigram_token_counts(spark, folder), "doc_id", "n_tokens"
        )
    )
    assert counts.keys() == texts.keys()
    assert all(
        len(text.split()) <= counts[doc_id] <= len(text.encode()) + 1
        for doc_id, text in texts.items()
    )


def test_every_page_has_text_and_length(spark, folder):
    pages = collect_dicts(queries.page_texts(spark, folder))
    assert len(pages) == pq.read_metadata(f"{folder}/pages.parquet").num_rows
    assert all(page["n_chars"] == len(page["text"]) > 0 for page in pages)


def test_near_duplicates_match_reference_sql(spark, folder):
    assert_same_rows(
        queries.near_duplicates(spark, folder),
        fetch_sql_rows(connect_duckdb(folder), queries.NEAR_DUPLICATES_SQL),
    )


def test_embedding_link_counts_match_brute_force(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet")
    vectors = np.array(table["embedding"].to_pylist(), np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = dict(
        zip(
            table["vec_id"].to_pylist(),
            (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1,
        )
    )
    assert (
        dict(
            collect_tuples(
                queries.embedding_duplicates(spark, folder), "vec_id", "n_links"
            )
        )
        == expected
    )
