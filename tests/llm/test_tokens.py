"""Test encoding, token counting and sequence packing against the public tokenizer libraries."""

from collections import Counter, defaultdict
from random import Random

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from crivo.llm import byte_bpe
from crivo.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_sequences,
    build_padded_sequences,
)
from crivo.llm.pretokens import SPLIT_PATTERN
from crivo.llm.queries import resolve_tokenizer_path
from crivo.llm.token_counts import UnigramVocabulary, count_tokens, read_sentencepiece
from crivo.runtime.frames import local_frame
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    unpack_token_ids,
    with_conflicting_columns,
)

# Appending these bytes to a SentencePiece model sets its model type (field 3 of the trainer spec) to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_bpe_matches_tiktoken_and_round_trips(spark, tiny_batches, name):
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(name))
    texts = make_edge_case_texts()
    tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    doc_ids = [None, *(i // 2 for i in range(len(texts) - 1))]
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_ids), "token_ids", "route"
    )
    rows = collect_dicts(
        byte_bpe.decode(byte_bpe.encode(docs.union(docs), ranks), ranks)
    )

    filled_texts = [text or "" for text in texts]
    expected = [
        (doc_id, tuple(tokenizer.encode_ordinary(text)), text.encode())
        for doc_id, text in zip(doc_ids, filled_texts)
    ]
    actual = [
        (row["doc_id"], unpack_token_ids(row["token_ids"]), row["decoded"])
        for row in rows
    ]
    assert Counter(actual) == Counter(expected * 2)
    assert all(
        row["n_tokens"] == len(unpack_token_ids(row["token_ids"])) for row in rows
    )


def test_each_word_bucket_maps_to_its_own_partition(spark):
    partitioned_df = byte_bpe._partition_by_bucket(
        make_documents(spark, [" ".join(map(str, range(1000)))]), 16
    )
    rows = collect_tuples(
        partitioned_df.selectExpr("doc_ids IS NULL", "route", "spark_partition_id()")
    )
    assert sorted(
        (bucket, partition_id) for has_words, bucket, partition_id in rows if has_words
    ) == [(i, i) for i in range(16)]


def test_bpe_handles_empty_input_and_rejects_unknown_ids(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    assert byte_bpe.encode(make_documents(spark, []), ranks).count() == 0
    assert collect_tuples(
        byte_bpe.encode(make_documents(spark, [None, ""]), ranks)
    ) == [(0, 0, b""), (1, 0, b"")]
    assert collect_tuples(
        byte_bpe.decode(local_frame(spark, [(None,)], "token_ids binary"), ranks)
    ) == [(None, b"")]
    with pytest.raises(Exception, match="not in the vocabulary"):
        byte_bpe.decode(
            local_frame(spark, [(b"\0\1\0\0",)], "token_ids binary"), ranks
        ).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.encode(make_documents(spark, []), {b"a": 0})


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_token_counts_match_unigram_tokenizer_tie_breaking(spark, byte_fallback):
    rng = Random(2)
    # Scores proportional to piece length make most segmentations tie even though their token counts differ.
    pieces = {"".join(rng.choices("abé ", k=rng.randint(2, 5))) for _ in range(60)} | {
        "a",
        "b",
        " ",
        ",",
    }
    scores = {
        piece: -float(len(piece) + (rng.random() < 0.2)) for piece in sorted(pieces)
    }
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    tokenizer = Tokenizer(
        Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)
    )
    texts = [
        "".join(rng.choices("aabbé  ,x漢", k=rng.randrange(60))) for _ in range(500)
    ] + ["ab é" * 30_000]

    counts_df = count_tokens(
        make_documents(spark, texts), UnigramVocabulary(scores, byte_fallback)
    )
    assert dict(collect_tuples(counts_df, "text", "n_tokens")) == {
        text: len(tokenizer.encode(text).ids) for text in texts
    }


def test_token_counts_match_sentencepiece_and_tokenizers_on_real_vocabulary(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    texts = make_edge_case_texts()
    vocabulary = read_sentencepiece(path)
    docs = with_conflicting_columns(
        make_documents(spark, texts + ["Hello world, é🙂!"]), "n_tokens"
    )
    counts = dict(collect_tuples(count_tokens(docs, vocabulary), "text", "n_tokens"))
    assert (
        counts[None]
        == counts[""]
        == count_tokens(docs.limit(0), vocabulary).count()
        == 0
    )

    # SentencePiece sums scores in single precision, so only compare against it on short texts.
    processor = SentencePieceProcessor(
        model_proto=path.read_bytes() + UNIGRAM_TRAINER_SPEC
    )
    assert counts["Hello world, é🙂!"] == len(processor.encode("Hello world, é🙂!"))
    byte_pieces = [
        (f"<0x{byte:02X}>", min(vocabulary.scores.values())) for byte in range(256)
    ]
    tokenizer = Tokenizer(
        Unigram([("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()], 0, True)
    )
    assert all(
        counts[text] == len(tokenizer.encode(processor.normalize(text)).ids)
        for text in filter(None, texts)
    )


def test_packer_selects_fill_level_that_minimizes_sum_of_squares():
    rng, packer = Random(3), SumOfSquaresPacker(12)

    def compute_placement_cost(level: int, size: int) -> int:
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for doc_id in range(600):
        size = rng.randint(1, 12)
        levels = [
            level for level in range(13 - size) if level == 0 or packer.counts[level]
        ]
        assert packer.best_level(size) == min(
            reversed(levels), key=lambda level: compute_placement_cost(level, size)
        )
        packer.add(Piece(doc_id, 0, size, bytes(4 * size)))
    assert len(packer.closed) > 5 * packer.n_open


@pytest.mark.parametrize(
    ("name", "open_windows"), [("byte_bpe_50k.json", 4096), ("word_bpe_49k.json", 3)]
)
def test_packs_every_token_exactly_once_without_gaps(
    spark, tiny_batches, name, open_windows
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    texts = make_edge_case_texts()
    tokenizer.encode_special_tokens = True
    docs = with_conflicting_columns(make_documents(spark, texts), "start", "offset")
    pieces_df = pack_sequences(
        docs,
        resolve_tokenizer_path(name),
        128,
        min_piece=2,
        max_open_windows=open_windows,
    )

    by_document = defaultdict(tuple)
    by_sequence = defaultdict(tuple)
    rows = collect_dicts(pieces_df)
    for row in sorted(rows, key=lambda row: row["start"]):
        assert (
            row["start"] == len(by_document[row["doc_id"]])
            and row["length"] == len(unpack_token_ids(row["token_ids"])) > 0
        )
        by_document[row["doc_id"]] += unpack_token_ids(row["token_ids"])
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == len(by_sequence[row["sequence_id"]])
        assert row["doc_tokens"] == len(by_document[row["doc_id"]])
        by_sequence[row["sequence_id"]] += unpack_token_ids(row["token_ids"])

    expected = [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for text in texts
    ]
    assert by_document == dict(enumerate(expected))
    assert max(map(len, by_sequence.values())) == 128
    assert sum(map(len, expected)) >= 0.98 * 128 * len(by_sequence)
    sequences = collect_dicts(build_padded_sequences(pieces_df, 128, pad_id=7))
    padded = {
        row["sequence_id"]: unpack_token_ids(row["token_ids"]) for row in sequences
    }
    assert padded == {
        sequence_id: ids + (7,) * (128 - len(ids))
        for sequence_id, ids in by_sequence.items()
    }


def test_packing_handles_empty_input_and_null_or_duplicate_ids(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    assert pack_sequences(make_documents(spark, []), path).count() == 0
    pieces_df = pack_sequences(
        make_documents(spark, [None, "a", "a"], [None, 5, 5]), path
    )
    assert collect_tuples(pieces_df, "doc_id", "length") == [(5, 2), (5, 2), (None, 1)]
