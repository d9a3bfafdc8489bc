"""Compute co-occurrence statistics between two vocabularies from a corpus of aligned tokens.

A *link* pairs a side A token with a side B token in the same group. The functions take the output of
``align_tokenizers``. A row without tokens has no links, and duplicate rows are each counted.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crivo.llm.arrays import (
    byte_strings,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from crivo.llm.batches import (
    Columns,
    iter_blocks,
    map_partitions,
    with_computed_columns,
)
from crivo.llm.pretokens import TOKEN_ID_DTYPE
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import salted_join
from crivo.runtime.tuning import BROADCAST_BYTES

_GROUP_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
_SUPPORT_FIELDS = "n_links bigint, n_best bigint, count_sum bigint"

# A pair of ids is packed into one integer, with the A id in the high bits.
_ID_BITS = 32
_BYTES_PER_PAIR = 17

# A document with more links per token than this has very large groups, whose ids are deduplicated before linking.
_LINKS_PER_TOKEN = 8
_PAIRS_PER_AGGREGATION = 2_000_000
_TOKENS_PER_LOOKUP = 4_000_000


def link_counts(alignments: DataFrame) -> DataFrame:
    """Return one row per linked ``a_id`` and ``b_id``, with the number of ``documents`` that link them. ``is_best``
    flags the pairs with the highest count for their A id, including ties."""
    partial_counts = map_partitions(
        alignments.select(*_GROUP_COLUMNS),
        "pair bigint, documents bigint",
        _count_pair_documents,
    )
    id_columns = F.shiftright("pair", _ID_BITS).alias("a_id"), (
        F.col("pair") % (1 << _ID_BITS)
    ).alias("b_id")
    counts = materialize(
        partial_counts.groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .select(*id_columns, "documents")
    )
    # Safe to broadcast: at most one row per vocabulary entry.
    max_counts = F.broadcast(
        counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    return counts.join(max_counts, "a_id").selectExpr(
        "a_id", "b_id", "documents", "documents = highest AS is_best"
    )


def with_link_support(
    alignments: DataFrame, counts: DataFrame, digests: bool = False
) -> DataFrame:
    """Add per-document link statistics: ``n_links``, ``n_best`` (links flagged as best in ``counts``) and ``count_sum``
    (the sum of all its links' counts). Pairs missing from ``counts`` count as 0. With ``digests``, the same pass adds
    ``groups_sha256``, the digest of the groups serialized as ``a1,a2|b1;a3|b2,b3``, or an empty string if there are no
    tokens. Existing columns with these names are replaced.

    The counts are broadcast if their measured size is within the threshold. Otherwise each bounded batch of documents
    looks up the counts it needs with a shuffle join.
    """
    lookup_table = counts.select(
        (F.shiftleft("a_id", _ID_BITS) + F.col("b_id")).alias("pair"),
        "documents",
        "is_best",
    )
    spark = alignments.sparkSession
    support_schema = _SUPPORT_FIELDS + (", groups_sha256 string" if digests else "")
    if lookup_table.count() * _BYTES_PER_PAIR > BROADCAST_BYTES.of(spark):
        return _support_by_shuffle(
            alignments, lookup_table, StructType.fromDDL(support_schema), digests
        )
    broadcast_counts = spark.sparkContext.broadcast(
        _sorted_columns(lookup_table.toArrow())
    )
    return with_computed_columns(
        alignments,
        _GROUP_COLUMNS,
        support_schema,
        lambda: _LinkSupportScorer(*broadcast_counts.value, digests).describe,
    )


def count_document_links(
    a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray
) -> list[np.ndarray]:
    """Return a document's distinct linked pairs in ascending order, and the link count of each."""
    if a_sizes @ b_sizes <= _LINKS_PER_TOKEN * (len(a_ids) + len(b_ids)):
        a_positions, b_positions = _linked_positions(a_sizes, b_sizes)
        return list(
            np.unique(
                a_ids[a_positions] << _ID_BITS | b_ids[b_positions], return_counts=True
            )
        )
    (a_ids, a_counts, a_sizes), (b_ids, b_counts, b_sizes) = _deduplicate_group_ids(
        a_ids, a_sizes
    ), _deduplicate_group_ids(b_ids, b_sizes)
    a_positions, b_positions = _linked_positions(a_sizes, b_sizes)
    pairs, pair_indices = np.unique(
        a_ids[a_positions] << _ID_BITS | b_ids[b_positions], return_inverse=True
    )
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, pair_indices, a_counts[a_positions] * b_counts[b_positions])
    return [pairs, counts]


def _decode_documents(
    group_columns: tuple[pa.Array, ...],
) -> Iterator[list[np.ndarray]]:
    for row in zip(*map(byte_strings, group_columns)):
        yield [np.frombuffer(value, TOKEN_ID_DTYPE).astype(np.int64) for value in row]


def _linked_positions(
    a_sizes: np.ndarray, b_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    fan_out = b_sizes.repeat(a_sizes)
    return np.arange(len(fan_out)).repeat(fan_out), concat_ranges(
        sizes_to_offsets(b_sizes)[:-1].repeat(a_sizes), fan_out
    )


def _deduplicate_group_ids(
    ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct ids, their occurrence counts, and the deduplicated group sizes."""
    packed_keys, counts = np.unique(
        np.arange(len(sizes)).repeat(sizes) << _ID_BITS | ids, return_counts=True
    )
    return packed_keys % (1 << _ID_BITS), counts, np.bincount(packed_keys >> _ID_BITS)


def _count_pair_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial document counts per pair, pre-aggregated over many documents at a time."""
    buffered_pairs, n_buffered = [], 0
    for block in iter_blocks(batches):
        for document in _decode_documents(block.columns):
            buffered_pairs.append(count_document_links(*document)[0])
            n_buffered += len(buffered_pairs[-1])
        if n_buffered >= _PAIRS_PER_AGGREGATION:
            yield np.unique(np.concatenate(buffered_pairs), return_counts=True)
            buffered_pairs, n_buffered = [], 0
    if buffered_pairs:
        yield np.unique(np.concatenate(buffered_pairs), return_counts=True)


def _sorted_columns(table: pa.Table) -> list[np.ndarray]:
    """Return the pairs, counts and flags sorted by pair, with a trailing sentinel entry for missing pairs."""
    sorted_table = table.sort_by("pair")
    sentinels = {"pair": np.iinfo(np.int64).max, "documents": 0, "is_best": False}
    return [
        np.append(sorted_table[name].to_numpy(), sentinel)
        for name, sentinel in sentinels.items()
    ]


class _LinkSupportScorer:
    """Scores documents by looking up their links in the count arrays returned by ``_sorted_columns``."""

    def __init__(
        self, pairs: np.ndarray, counts: np.ndarray, is_best: np.ndarray, digests: bool
    ):
        self._pairs = pairs
        self._counts = counts
        self._is_best = is_best
        self._writer = _GroupWriter() if digests else None

    def describe(self, *group_columns: pa.Array) -> Columns:
        return list(zip(*map(self._describe_one, _decode_documents(group_columns))))

    def _describe_one(self, document: list[np.ndarray]) -> tuple:
        doc_pairs, links_per_pair = count_document_links(*document)
        indices = self._pairs.searchsorted(doc_pairs)
        indices[self._pairs[indices] != doc_pairs] = -1
        support = (
            links_per_pair.sum(),
            links_per_pair @ self._is_best[indices],
            links_per_pair @ self._counts[indices],
        )
        return (*support, self._writer.digest(*document)) if self._writer else support


def _support_by_shuffle(
    alignments: DataFrame,
    lookup_table: DataFrame,
    support_schema: StructType,
    digests: bool,
) -> DataFrame:
    total_id_bytes = (
        alignments.agg(
            F.sum(F.octet_length("a_ids") + F.octet_length("b_ids"))
        ).first()[0]
        or 0
    )
    n_batches = total_id_bytes // (TOKEN_ID_DTYPE.itemsize * _TOKENS_PER_LOOKUP) + 1
    # Spread duplicate documents across batches to avoid skew. Materialize so that both reads see the same batch numbers.
    batch_no = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(n_batches)
    ).alias("batch_no")
    nested_rows = alignments.drop(*support_schema.names).select(
        F.struct("*").alias("row"), batch_no
    )
    batched_rows = materialize(nested_rows, bulky=True, compression="zstd")
    batches = batched_rows.repartition(n_batches, "batch_no").groupBy("batch_no")

    def get_group_columns(documents: pa.Table) -> tuple[pa.Array, ...]:
        return tuple(map(documents["row"].combine_chunks().field, _GROUP_COLUMNS))

    def build_lookup_keys(documents: pa.Table) -> pa.Table:
        pairs = np.unique(
            np.concatenate(
                [
                    count_document_links(*document)[0]
                    for document in _decode_documents(get_group_columns(documents))
                ]
            )
        )
        return pa.table(
            {"asker": pa.repeat(documents["batch_no"][0], len(pairs)), "pair": pairs}
        )

    def score_batch(documents: pa.Table, batch_counts: pa.Table) -> pa.Table:
        support = _LinkSupportScorer(*_sorted_columns(batch_counts), digests).describe(
            *get_group_columns(documents)
        )
        return pa.table([documents["row"], *support], ["row", *support_schema.names])

    lookup_keys = materialize(
        batches.applyInArrow(build_lookup_keys, "asker bigint, pair bigint")
    )
    counts_by_batch = (
        salted_join(lookup_keys, lookup_table, ["pair"], "inner")
        .repartition(n_batches, "asker")
        .groupBy("asker")
    )
    schema = StructType([batched_rows.schema["row"], *support_schema])
    return (
        batches.cogroup(counts_by_batch)
        .applyInArrow(score_batch, schema)
        .select("row.*", *support_schema.names)
    )


class _GroupWriter:
    """Serializes groups by looking up each id and its trailing delimiter in a table that grows on demand."""

    _SIGNS = ",|;"

    def __init__(self):
        self._entries = pa.array([], pa.string())

    def digest(
        self,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        a_sizes: np.ndarray,
        b_sizes: np.ndarray,
    ) -> str:
        if not len(a_ids):
            return ""
        a_ends = a_sizes.cumsum()
        b_ends = b_sizes.cumsum()
        indices = np.empty(len(a_ids) + len(b_ids), np.int64)
        indices[np.arange(len(a_ids)) + (b_ends - b_sizes).repeat(a_sizes)] = a_ids
        indices[np.arange(len(b_ids)) + a_ends.repeat(b_sizes)] = b_ids
        self._cover(int(indices.max()))
        indices *= len(self._SIGNS)
        indices[a_ends + b_ends - b_sizes - 1] += self._SIGNS.index("|")
        indices[a_ends + b_ends - 1] += self._SIGNS.index(";")
        return sha256(flatten_bytes(self._entries.take(indices))[0][:-1]).hexdigest()

    def _cover(self, max_token_id: int) -> None:
        if max_token_id * len(self._SIGNS) >= len(self._entries):
            token_ids = range(1 << max_token_id.bit_length())
            self._entries = pa.array(
                (
                    f"{token_id}{delimiter}"
                    for token_id in token_ids
                    for delimiter in self._SIGNS
                ),
                pa.string(),
            )
