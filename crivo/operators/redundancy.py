"""Detect duplicates in descriptive columns. Values are trimmed and compared in full; placeholders are ignored.

The functions take tables keyed by name and analyze every column the caller has selected from each.
"""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.functions.data_types import as_text
from crivo.functions.text import DIGEST_BYTES, fingerprint, nullify_placeholders
from crivo.runtime.frames import local_frame, union_all
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import (
    lookup_join,
    sketch_merge_salt,
    estimate_row_bytes,
    apply_bloom_filter,
    top_n_per_group,
)
from crivo.runtime.tuning import BROADCAST_BYTES

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error below 1%.
SKETCH_PRECISION = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of a column of any type into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
    )


def duplicate_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each column's values (``evaluated_rows``) and duplicates after the first occurrence (``invalid_rows``)."""
    columns, values = _unpivot_tables(tables)
    value_counts = values.groupBy("column_no", fingerprint(F.col("value"))).agg(
        F.count("value").alias("occurrences")
    )
    column_totals = value_counts.groupBy("column_no").agg(
        F.sum("occurrences").alias("evaluated_rows"),
        F.sum(F.greatest(F.col("occurrences") - 1, F.lit(0))).alias("invalid_rows"),
    )
    return columns.join(column_totals, "column_no", "left").fillna(0).drop("column_no")


def fingerprint_counts(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return all ``(table_name, column_name)`` pairs, and the ``occurrences`` of each ``digest`` per column."""
    columns, values = _unpivot_tables(tables)
    digest = fingerprint(F.col("value")).alias("digest")
    counts = (
        values.groupBy("column_no", digest)
        .agg(F.count("value").alias("occurrences"))
        .filter("occurrences > 0")
    )
    counts_with_names = F.broadcast(columns).join(counts, "column_no")
    return columns.drop("column_no"), counts_with_names.drop("column_no")


def top_duplicates(tables: Mapping[str, DataFrame], limit: int = 5) -> DataFrame:
    """Return each column's most frequent duplicates, with its total number of redundant rows in ``surplus_rows``.

    Values are counted by fingerprint. Short values are not hashed, so only columns with a long candidate are rescanned.
    """
    columns, values = _unpivot_tables(tables)
    digest = fingerprint(F.col("value")).alias("digest")
    value_counts = values.groupBy("column_no", digest).agg(
        F.count("value").alias("occurrences")
    )
    duplicates = materialize(value_counts.filter(F.col("occurrences") > 1))
    duplicate_totals = duplicates.groupBy("column_no").agg(
        F.sum(F.col("occurrences") - 1).alias("surplus_rows")
    )

    top_digests = materialize(
        top_n_with_ties(duplicates, "column_no", limit, few_keys=True)
    )
    is_hashed = F.octet_length("digest") == DIGEST_BYTES
    candidates = top_digests.filter(~is_hashed).select(
        "column_no", F.col("digest").cast("string").alias("value"), "occurrences"
    )
    if bytes_per_column := dict(
        top_digests.filter(is_hashed)
        .groupBy("column_no")
        .agg(F.sum(estimate_row_bytes(top_digests)))
        .collect()
    ):
        _, rescanned = _unpivot_tables(tables, only=bytes_per_column)
        rescanned = rescanned.select("*", digest)
        hashes = top_digests.filter(is_hashed)
        join_key = ["column_no", "digest"]
        can_broadcast = sum(bytes_per_column.values()) <= BROADCAST_BYTES.of(
            hashes.sparkSession
        )
        long_values = lookup_join(
            (
                rescanned
                if can_broadcast
                else apply_bloom_filter(rescanned, hashes, join_key)
            ),
            hashes,
            join_key,
            "inner",
            can_broadcast,
        )
        candidates = candidates.unionByName(long_values.drop("digest").distinct())

    top_values = top_n_per_group(
        candidates, ["column_no"], [F.desc("occurrences"), "value"], limit
    )
    joined = columns.join(top_values, "column_no").join(duplicate_totals, "column_no")
    return joined.select(
        "table_name", "column_name", "pos", "value", "occurrences", "surplus_rows"
    )


def top_n_with_ties(
    counts: DataFrame, key: str, limit: int, few_keys: bool
) -> DataFrame:
    """Return the top ``limit`` rows per ``key`` by ``occurrences``, including ties. ``counts`` is read twice.

    ``few_keys`` indicates whether a lookup table with one row per key is small enough to broadcast.
    """
    top_counts = top_n_per_group(
        counts.select(key, "occurrences"), [key], [F.desc("occurrences")], limit
    )
    cutoffs = top_counts.groupBy(key).agg(F.min("occurrences").alias("cutoff"))
    return (
        lookup_join(counts, cutoffs, [key], "inner", few_keys)
        .filter("occurrences >= cutoff")
        .drop("cutoff")
    )


def frequent_values(
    tables: Mapping[str, DataFrame], min_support: float = 0.01
) -> DataFrame:
    """Find each column's heavy hitters using a fixed-size sketch instead of shuffling the values.

    Every value with a relative frequency of at least ``min_support`` is reported, and none below ``min_support / 2``.
    Frequency error is at most ``min_support / 4``. These bounds always hold because the sketch's error is at most
    2.7 / ``max_items_tracked``.
    """
    columns, values = _unpivot_tables(tables)
    max_items_tracked = F.lit(math.ceil(12 / min_support))
    top_k = F.lit(math.ceil(2 / min_support) + 1)
    partial_sketches = values.groupBy("column_no", sketch_merge_salt()).agg(
        F.count("value").alias("evaluated_rows"),
        F.call_function("approx_top_k_accumulate", "value", max_items_tracked).alias(
            "sketch"
        ),
    )
    merged_sketches = partial_sketches.groupBy("column_no").agg(
        F.sum("evaluated_rows").alias("evaluated_rows"),
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
    )
    top_values = merged_sketches.select(
        "column_no",
        F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k)).alias(
            "value", "approx_occurrences"
        ),
        "evaluated_rows",
    )
    is_frequent = F.isnotnull("value") & (
        F.col("approx_occurrences") >= F.col("evaluated_rows") * min_support * 0.75
    )
    return columns.join(top_values.filter(is_frequent), "column_no").drop("column_no")


def _unpivot_tables(
    tables: Mapping[str, DataFrame], only: Collection[int] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return a numbered list of all columns and their unpivoted ``(column_no, value)`` rows, scanning each table once.

    ``only`` restricts the unpivoted rows to the given column numbers.
    """
    columns, unpivoted_tables = [], []
    for name, table in tables.items():
        value_structs = []
        for field in table.schema:
            if only is None or len(columns) in only:
                value_structs.append(
                    F.struct(
                        F.lit(len(columns)).alias("column_no"),
                        as_text(field).alias("text"),
                    )
                )
            columns.append((len(columns), name, field.name))
        if value_structs:
            unpivoted_tables.append(table.select(F.inline(F.array(*value_structs))))
    values = union_all(unpivoted_tables).select(
        "column_no", nullify_placeholders("text").alias("value")
    )
    return (
        local_frame(
            values.sparkSession,
            columns,
            "column_no int, table_name string, column_name string",
        ),
        values,
    )
