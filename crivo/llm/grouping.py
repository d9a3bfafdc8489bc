"""Skew-safe grouping utilities that bound the group size per task: tiling, range blocks and connected components."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.llm.batches import (
    Columns,
    map_partitions,
    columns_to_numpy,
    get_shuffle_partitions,
    with_computed_columns,
)
from crivo.operators.graphs import component_stars
from crivo.runtime.frames import with_projection_barrier, named
from crivo.runtime.skew import fits_broadcast, lookup_join, salted_join

# A row's side within its tile. BOTH rows are compared with each other; LEFT rows are compared with RIGHT rows.
BOTH, LEFT, RIGHT = 0, 1, 2

# Caps the number of range boundaries in ``assign_range_blocks``, since they are broadcast.
MAX_BLOCKS = 100_000

_BLOCKS_PER_PARTITION = 8
_BATCHES_PER_CONTRACTION = 100


def join_on_keys(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame, how: str
) -> DataFrame:
    """Run a ``lookup_join`` on computed ``keys``, avoiding name collisions with the columns of ``df``.

    Columns added from ``lookup_df`` replace existing columns with the same name.
    """
    return _join_with_computed_keys(
        df, keys, lambda keyed_df: lookup_join(keyed_df, lookup_df, list(keys), how)
    )


def shuffle_join_on_keys(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Left join a large lookup table, with the same column handling as ``join_on_keys``.

    Within a query, joins with the same ``df`` and ``keys`` reuse one shuffle.
    """

    def join(keyed_df: DataFrame) -> DataFrame:
        joined_df = salted_join(keyed_df, lookup_df, list(keys))
        # Spark only reuses a shuffle with identical rows and columns, so block filter and projection pushdown.
        return with_projection_barrier(joined_df, *joined_df.columns)

    return _join_with_computed_keys(df, keys, join)


def filter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` whose ``id`` is in the materialized ``ids_df``.

    If the ids are small enough to broadcast, only matching rows are shuffled.
    """
    can_broadcast = fits_broadcast(ids_df.select("id"))
    lookup_df = ids_df.select("id") if can_broadcast else ids_df.select("id").distinct()
    return lookup_join(df, lookup_df, ["id"], "left_semi", can_broadcast).distinct()


def salt_large_groups(members_df: DataFrame, rows_per_slice: int) -> DataFrame:
    """Assign each ``id`` in a ``group`` to one ``tile``: the whole group, or a salted slice if the group is large.

    ``members_df`` is scanned twice.
    """
    sliced_df = _with_slice_counts(
        members_df.withColumn("passive", F.lit(False)), rows_per_slice
    )
    return sliced_df.selectExpr(
        "xxhash64(group, pmod(xxhash64(group, id), actives)) tile", "id"
    )


def in_tiles(members_df: DataFrame, rows_per_side: int) -> DataFrame:
    """Assign ``tile`` and ``side`` values to each ``id`` in a ``group`` so that every pair is compared exactly once.

    Pairs of ``passive`` members may be skipped. Groups larger than ``rows_per_side`` are split into slices of
    roughly that size, with one tile per pair of slices. ``members_df`` is scanned twice.
    """
    sliced_df = _with_slice_counts(members_df, rows_per_side)
    replicated_df = sliced_df.selectExpr(
        "group",
        "id",
        "passive",
        "if(passive AND passives > 0, actives + pmod(xxhash64(id), passives), pmod(xxhash64(id), actives)) own",
        "explode(sequence(0, if(passive, actives, actives + passives) - 1)) other",
    )
    return replicated_df.selectExpr(
        "xxhash64(group, least(own, other), greatest(own, other)) tile",
        f"CASE WHEN own < other THEN {LEFT} WHEN own > other THEN {RIGHT} ELSE {BOTH} END side",
        "id",
        "passive",
    )


def assign_range_blocks(
    df: DataFrame, key: str, cyclic: bool = False, count: int | None = None
) -> DataFrame:
    """Split rows into overlapping ranges of a short, non-null ``key`` so each can be compared with both neighbours.

    Each row is assigned a ``block`` with ``place`` 0. The last row of a block is also copied to the next block with
    ``place`` -1, and the first row to the previous block with ``place`` 1. If ``cyclic``, the last block wraps around
    to the first. Sorting a block by place and key therefore puts each original row between its neighbours, regardless
    of the boundaries. Boundaries are computed from two scans of the key column, so the full rows need only one
    shuffle. There are about ``count`` boundaries, by default a few per shuffle partition of the session.
    """
    sc = df.sparkSession.sparkContext
    keys_df = df.select(F.col(key).alias("key"))
    count = min(
        MAX_BLOCKS,
        (
            _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
            if count is None
            else count
        ),
    )
    sample_df = (
        keys_df.sample(min(1.0, 2 * count / max(keys_df.count(), 1)), seed=0)
        .orderBy(F.xxhash64("key"))
        .limit(count)
    )
    boundaries_bc = sc.broadcast(sorted({row.key for row in sample_df.collect()}))

    def find_blocks(values: pa.Array) -> Columns:
        return [
            [bisect_left(boundaries_bc.value, value) for value in values.to_pylist()]
        ]

    key_blocks_df = with_computed_columns(
        keys_df, ["key"], "block int", lambda: find_blocks
    )
    ranges = sorted(
        key_blocks_df.groupBy("block")
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .collect()
    )
    overlaps = defaultdict(list)
    for prev_range, next_range in pairwise(ranges + ranges[:1] if cyclic else ranges):
        overlaps[prev_range.last].append((next_range.block, -1))
        overlaps[next_range.first].append((prev_range.block, 1))
    overlaps_bc = sc.broadcast(dict(overlaps))

    def assign_blocks(values: pa.Array) -> Columns:
        return [
            [
                [
                    (bisect_left(boundaries_bc.value, value), 0),
                    *overlaps_bc.value.get(value, ()),
                ]
                for value in values.to_pylist()
            ]
        ]

    assigned_df = with_computed_columns(
        df, [key], "seats array<struct<block: int, place: int>>", lambda: assign_blocks
    )
    return assigned_df.select(*df.columns, F.inline("seats"))


class ConnectedComponents:
    """Connected components of a graph whose edges are given as integer ``source`` and ``target`` ids."""

    def __init__(self, edges_df: DataFrame):
        # Contract each partition locally first, so the distributed passes see fewer edges and shorter paths.
        rebalanced_df = edges_df.select("source", "target").hint("rebalance", "source")
        self._stars, self._small = component_stars(
            map_partitions(
                rebalanced_df, "source bigint, target bigint", _contract_edges
            )
        )

    def label(self, df: DataFrame, id_column: str) -> DataFrame:
        """Add a ``component`` column with the smallest id reachable from ``id_column``, including the id itself."""
        stars_df = self._stars.withColumnRenamed("node", id_column)
        labelled_df = lookup_join(df, stars_df, [id_column], "left", self._small)
        return labelled_df.withColumn("component", F.coalesce("component", id_column))


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the smallest node in its component. ``edges`` has shape (2, num_edges)."""
    root = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root


def _join_with_computed_keys(
    df: DataFrame, keys: Mapping[str, Column], join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    keyed_df = df.select(
        F.struct("*").alias("_row"), *(expr.alias(name) for name, expr in keys.items())
    )
    joined_df = join_fn(keyed_df)
    added_columns = [name for name in joined_df.columns if name not in keyed_df.columns]
    passthrough_columns = df.drop(*added_columns).columns
    return joined_df.select(
        *(F.col("_row")[name].alias(name) for name in passthrough_columns),
        *map(named, added_columns),
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Replace edges with star graphs that preserve connectivity."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        endpoints = np.concatenate(
            columns_to_numpy(pa.concat_batches(chunk), "source", "target")
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        yield nodes[label_components(endpoints.reshape(2, -1), len(nodes))], nodes


def _with_slice_counts(members_df: DataFrame, rows_per_slice: int) -> DataFrame:
    """Add each group's slice counts as ``actives`` and ``passives``. Small groups get a single active slice."""
    large_groups_df = (
        members_df.groupBy("group")
        .agg(
            F.count_if(~F.col("passive")).alias("actives"),
            F.count_if("passive").alias("passives"),
        )
        .filter(F.col("actives") + F.col("passives") > rows_per_slice)
        .select(
            "group",
            *(
                F.ceil(F.col(name) / rows_per_slice).alias(name)
                for name in ("actives", "passives")
            ),
        )
    )
    return (
        lookup_join(members_df, large_groups_df, ["group"])
        .fillna({"actives": 1, "passives": 0})
        .filter("actives > 0")
    )
