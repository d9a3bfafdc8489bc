"""Joins, rankings and list aggregations that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from crivo.runtime.frames import named, estimate_size_bytes
from crivo.runtime.scratch import materialize
from crivo.runtime.tuning import BROADCAST_BYTES, ROWS_PER_SLICE

# Limits on the broadcast table of hot keys. Any key beyond the limit accounts for less than 0.01% of the rows
# and is joined without salting.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 10_000

SKETCH_MERGE_BUCKETS = 512

# List aggregates fall back to sort-based aggregation at 128 groups per task. Top-k lists are small enough to keep
# many more groups in memory.
TOP_K_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 32_768
}

_BYTES_PER_FIELD = 16
_BLOOM_FILTER_WORDS = 1 << 19


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, erring on the high side."""
    return F.octet_length(F.struct(*df.columns).cast("string")) + _BYTES_PER_FIELD * (
        len(df.columns) + 1
    )


def measure_total_bytes(df: DataFrame) -> int:
    """Return the sum of ``estimate_row_bytes`` over all rows."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether it is small enough to broadcast."""
    return measure_total_bytes(df) <= BROADCAST_BYTES.of(df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    small: bool | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has only a few rows per key.

    The lookup table is materialized and measured. If small enough, it is broadcast to avoid shuffling ``df``;
    otherwise ``salted_join`` is used. Callers that already know whether it fits can pass ``small`` to skip the check.
    """
    if small is None:
        lookup_df = materialize(lookup_df)
        # Skip the scan if the on-disk size already exceeds the broadcast threshold.
        small = estimate_size_bytes(lookup_df) <= BROADCAST_BYTES.of(
            df.sparkSession
        ) and fits_broadcast(lookup_df)
    return (
        df.join(F.broadcast(lookup_df), list(keys), how)
        if small
        else salted_join(df, lookup_df, keys, how)
    )


def shuffle_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Force a sort-merge join so that neither side is collected to the driver.

    By default, Spark broadcasts a side whose compressed files look small, even if it is ten times larger in memory.
    """
    return df.join(lookup_df.hint("merge"), list(keys), how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join (inner, left, semi or anti) with salting to spread the hot keys of ``df`` across tasks.

    Only lookup rows for hot keys are replicated. The salt is derived from a row's values and input partition ID, so
    it spreads both single-partition keys and exact duplicates while staying deterministic across task retries.
    Detecting hot keys requires a pass over ``df``, unless ``sizes`` provides an approximate ``count`` per key.
    """
    key_hash = F.xxhash64(*keys)
    limit = ROWS_PER_SLICE.of(df.sparkSession)
    source_df, count = (
        (df, F.count("*"))
        if sizes is None
        else (sizes.filter(F.col("count") > limit), F.max("count"))
    )
    hot_keys_df = F.broadcast(
        source_df.groupBy(key_hash.alias("_key_hash"))
        .agg(F.ceil(count / limit).alias("_slices"))
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )
    num_salts = F.least(F.coalesce("_slices", F.lit(1)), F.lit(MAX_SALT_BUCKETS)).cast(
        "int"
    )

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.withColumn("_key_hash", key_hash).join(
            hot_keys_df, "_key_hash", "left"
        )
        return joined_df.withColumn("_slice", salt).drop("_key_hash", "_slices")

    salted_df = with_salt(
        df,
        F.pmod(
            F.hash(F.spark_partition_id(), *_select_salt_columns(df, keys)), num_salts
        ),
    )
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return shuffle_join(salted_df, replicated_df, [*keys, "_slice"], how).drop("_slice")


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows of ``df`` whose keys are not in ``lookup_df``. Key types must match on both sides.

    The Bloom filter has a fixed size, so it can be broadcast even when the lookup table cannot. This avoids shuffling
    large rows.
    """
    word = F.pmod(F.xxhash64(*keys), _BLOOM_FILTER_WORDS).alias("_word")
    bit = F.pmod(F.hash(*keys), 64)
    bloom_df = lookup_df.groupBy(word).agg(
        F.bit_or(F.call_function("shiftleft", F.expr("1L"), bit)).alias("_bits")
    )
    filtered_df = (
        df.select("*", word)
        .join(F.broadcast(bloom_df), "_word")
        .filter(F.getbit("_bits", bit) == 1)
    )
    return filtered_df.drop("_word", "_bits")


def _select_salt_columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Select non-key columns that are cheap to hash for the salt: integers if there are any, otherwise strings."""
    non_key_dtypes = [(name, dtype) for name, dtype in df.dtypes if name not in keys]
    integer_columns = [
        name for name, dtype in non_key_dtypes if dtype in ("int", "bigint")
    ]
    return [
        named(name)
        for name in integer_columns
        or [name for name, dtype in non_key_dtypes if dtype == "string"]
    ]


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key exceeds the per-task row limit."""
    return (
        not df.groupBy(*keys)
        .count()
        .filter(F.col("count") > ROWS_PER_SLICE.of(df.sparkSession))
        .isEmpty()
    )


def ordered_block_id(df: DataFrame, order_col: str) -> Column:
    """Return an ID that splits a group into ordered blocks of bounded size.

    ``order_col`` must be an integer column that is unique within the group.
    """
    return F.call_function(
        "div", F.col(order_col), F.lit(ROWS_PER_SLICE.of(df.sparkSession))
    )


def with_group_row_numbers(
    df: DataFrame, keys: Sequence[str], order_col: str, position: str, total: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_col``, and the group's row count.

    Rows are numbered per block, so only the block counts are shuffled to a single task.
    """
    blocked_df = df.withColumn("_block", ordered_block_id(df, order_col))
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.count(order_col).alias("_size"))
        .select(
            *keys,
            "_block",
            (
                F.sum("_size").over(group_window.orderBy("_block")) - F.col("_size")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias(total),
        )
    )
    block_row_num = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(order_col)
    )
    numbered_df = blocked_df.join(offsets_df, [*keys, "_block"]).withColumn(
        position, F.col("_offset") + block_row_num
    )
    return numbered_df.select(*df.columns, position, total)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``pos``.

    The limit is first applied per input partition to shrink hot groups before the final shuffle. Spark does this
    automatically up to ``windowGroupLimitThreshold``; larger limits require an extra shuffle.
    """

    def take_top_n(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        ranked_df = input_df.withColumn(
            "pos",
            F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by)),
        )
        return ranked_df.filter(F.col("pos") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df.withColumn("_origin", F.spark_partition_id()), [*keys, "_origin"]
        ).drop("_origin")
    return take_top_n(df, keys)


def sketch_merge_salt() -> Column:
    """Return an extra grouping key so that no single task merges the sketches of all input partitions."""
    return (F.spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("_lane")


def collect_smallest(column: Column, limit: int) -> Column:
    """Collect the ``limit`` smallest non-null values per group in ascending order, including duplicates.

    Each task keeps a bounded heap per group and the heaps are then merged, so this can run in the same aggregation as
    counts. It uses the top-k aggregate behind Spark's recommenders, which is not yet exposed in ``functions``.
    """
    return InternalFunction.collect_top_k(column, limit, True)


def collect_sorted(column: Column, order_by: Column | str) -> Column:
    """Collect each group's non-null values into an array sorted by ``order_by``."""
    entry = F.when(column.isNotNull(), F.struct(order_by, column.alias("entry")))
    return F.sort_array(F.collect_list(entry))["entry"]
