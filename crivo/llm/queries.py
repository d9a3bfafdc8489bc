"""Queries that run each corpus operator on a folder of Parquet tables, replacing large outputs with digests.

The SQL constants are DuckDB reference implementations of some of the queries, written for clarity rather than scale.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crivo.llm import byte_bpe
from crivo.llm.collocations import select_top_collocations, mine_collocations
from crivo.llm.language import identify_language, train_language_model
from crivo.llm.main_text import extract_main_text
from crivo.llm.near_duplicates import group_near_duplicates
from crivo.llm.neighbour_descent import group_duplicate_embeddings
from crivo.llm.packing import pack_sequences
from crivo.llm.pattern_packing import pack_by_patterns
from crivo.llm.substrings import remove_repeated_passages
from crivo.llm.token_alignment import align_tokenizers
from crivo.llm.token_counts import count_tokens, read_sentencepiece
from crivo.llm.token_links import link_counts, with_link_support
from crivo.llm.toxicity import score_toxicity, train_toxicity_model
from crivo.sources.warehouse import Warehouse


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` fold (one of four)."""
    docs, labels = Warehouse(spark, folder).tables("documents", "labels").values()
    held_out = _assign_fold(4) == 2
    scored = score_toxicity(
        docs.select("doc_id", "text"),
        train_toxicity_model(docs, labels.filter(~held_out)),
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_restored"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted = extract_main_text(Warehouse(spark, folder).table("pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared_lines")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group (Jaccard similarity of at least 0.75 on five-word shingles)."""
    return group_near_duplicates(Warehouse(spark, folder).table("documents"))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[first:first + 4], ' ') FOR first IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT source, target
    FROM (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes s ON s.doc_id = source JOIN sizes t ON t.doc_id = target
    WHERE 100 * shared >= 75 * (s.n_shingles + t.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    decoded = byte_bpe.decode(
        byte_bpe.encode(Warehouse(spark, folder).table("documents"), ranks), ranks
    )
    return decoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) ids_sha256",
        "sha2(decoded, 256) decoded_sha256",
    )


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens with a unigram tokenizer using the pieces and scores of a 32,000-token model."""
    vocabulary = read_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    docs = Warehouse(spark, folder).table("documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary).select("doc_id", "n_tokens")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold (one of five)."""
    docs = Warehouse(spark, folder).table("documents")
    held_out = _assign_fold(5) == 0
    predictions = identify_language(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word windows found in an earlier document, returning word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        Warehouse(spark, folder).table("documents").select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH worded AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS first,
        unnest([array_to_string(words[start:start + 49], ' ') FOR start IN range(1, len(words) - 48)]) AS passage
    FROM worded
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + 50)) AS place
    FROM (SELECT * FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group (cosine similarity of at least 0.95)."""
    return group_duplicate_embeddings(Warehouse(spark, folder).table("embeddings"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each piece."""
    docs = Warehouse(spark, folder).table("documents")
    return with_checksums(
        pack_sequences(docs, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    ).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so that readers can verify them."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and summarise the alignment groups and link frequencies."""
    paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    alignments = align_tokenizers(Warehouse(spark, folder).table("documents"), *paths)
    alignment_stats = with_link_support(
        alignments, link_counts(alignments), digests=True
    )
    return alignment_stats.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def pattern_packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return document placements in as few 1,024-token sequences as can be found. Only longer documents are split."""
    docs = Warehouse(spark, folder).table("documents")
    return pack_by_patterns(
        docs, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    ).drop("token_ids")


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to five-word phrases that occur at least 100 times."""
    return select_top_collocations(
        mine_collocations(Warehouse(spark, folder).table("documents"))
    )


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), worded AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM worded GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM (
        SELECT lang, unnest([array_to_string(words[at_:at_ + more], ' ') FOR at_ IN range(1, len(words) - more + 1)])
            AS phrase
        FROM worded, range(5) AS sizes(more)
    )
    GROUP BY lang, phrase HAVING count(*) >= 100
), scored AS (
    SELECT whole.lang, whole.phrase, whole.a, head.a AS l, tail.a AS r, n,
        (1000::HUGEINT * whole.a * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM frequent) whole
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN frequent tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1:]
    JOIN totals ON totals.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
WHERE NOT EXISTS (
    FROM frequent longer
    WHERE longer.lang = scored.lang AND longer.a = scored.a AND longer.phrase != scored.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' ')
)
QUALIFY rank <= 2000
"""


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
