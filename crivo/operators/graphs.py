"""Graph algorithms on edge DataFrames. Each runs to convergence, with no limit on path length."""

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crivo.runtime.frames import union_all, union_in_batches
from crivo.runtime.scratch import IterationCheckpointer, materialize
from crivo.runtime.skew import (
    lookup_join,
    measure_total_bytes,
    estimate_row_bytes,
    salted_join,
    shuffle_join,
)
from crivo.runtime.tuning import BROADCAST_BYTES, TARGETS_PER_SEARCH

_WORD_BITS = 64
_STEPS_PER_PASS = 4


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each connected ``node`` with its ``component`` (identified by its smallest node) and ``component_size``.

    ``edges`` is treated as undirected. It has ``source`` and ``target`` columns, plus the ``within`` columns that
    partition it into independent graphs.
    """
    star_edges, can_broadcast = component_stars(edges, within)
    sizes = star_edges.groupBy(*within, "component").agg(
        (F.count("*") + 1).alias("component_size")
    )
    members = lookup_join(
        star_edges, sizes, [*within, "component"], "inner", can_broadcast
    )
    return members.unionByName(sizes.withColumn("node", F.col("component")))


def component_stars(
    edges: DataFrame, within: Sequence[str] = ()
) -> tuple[DataFrame, bool]:
    """Return every ``node`` except the smallest in each ``component``, and whether the result can be broadcast.

    Implements the alternating large-star, small-star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which never increases the edge count and halves path lengths in each iteration.
    """
    endpoints = F.greatest("source", "target").alias("node"), F.least(
        "source", "target"
    ).alias("component")
    checkpointer = IterationCheckpointer()
    with checkpointer.step():
        star_edges = materialize(
            edges.filter("source != target").select(*within, *endpoints).distinct()
        )
    while True:
        needs_iteration, small = _check_convergence(star_edges, within)
        if not needs_iteration:
            return star_edges, small
        with checkpointer.step():
            star_edges = materialize(
                _small_star(
                    _large_star(star_edges, within, small), within, small
                ).distinct()
            )


def _check_convergence(edges: DataFrame, within: Sequence[str]) -> tuple[bool, bool]:
    """Return whether any node is not yet a star leaf or center, and whether one row per node can be broadcast."""
    endpoints = edges.unpivot(list(within), ["node", "component"], "end", "member")
    nodes = endpoints.groupBy(*within, "member").agg(
        F.expr("bool_or(end = 'node') AND count(*) > 1").alias("unsettled")
    )
    needs_iteration, size_bytes = nodes.agg(
        F.bool_or("unsettled"), F.count("*") * F.max(estimate_row_bytes(nodes)) * 2
    ).first()
    return bool(needs_iteration), (size_bytes or 0) <= BROADCAST_BYTES.of(
        edges.sparkSession
    )


def _smallest_neighbors(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    return edges.groupBy(*within, "node").agg(F.min("component").alias("smallest"))


def _large_star(edges: DataFrame, within: Sequence[str], small: bool) -> DataFrame:
    """Connect each node's larger neighbors to its smallest neighbor."""
    parents = _smallest_neighbors(edges, within).withColumnRenamed("node", "component")
    joined = lookup_join(edges, parents, [*within, "component"], "left", small)
    return joined.select(
        *within, "node", F.coalesce("smallest", "component").alias("component")
    )


def _small_star(edges: DataFrame, within: Sequence[str], small: bool) -> DataFrame:
    """Connect each node and its other smaller neighbors to its smallest neighbor."""
    joined = lookup_join(
        edges, _smallest_neighbors(edges, within), [*within, "node"], "inner", small
    )
    member = F.when(F.col("component") == F.col("smallest"), F.col("node")).otherwise(
        F.col("component")
    )
    return joined.select(
        *within, member.alias("node"), F.col("smallest").alias("component")
    )


def reachability(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count how many other nodes each connected ``node`` of a directed graph ``reaches`` and is ``reached_by``.

    ``depth`` is the distance to the farthest reachable node, and ``in_cycle`` is whether the node lies on a cycle.

    Node pairs are never enumerated. Each target is one bit of a 64-bit word, and a multi-source BFS propagates many
    words along reversed edges at once (Then et al., "The More the Merrier", 2014). Converged words leave the search.
    Words are processed in batches, each aggregated to counts before the next, which bounds the state per node.
    """
    unique_edges = materialize(edges.select(*within, "source", "target").distinct())
    nodes = unique_edges.select(
        *within, F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    # Self-loops carry each node's state forward, so each BFS level needs only one join.
    traversal_edges = materialize(
        unique_edges.select(
            *within,
            F.col("target").alias("node"),
            "source",
            F.lit(False).alias("stays"),
        ).unionByName(
            nodes.withColumns({"source": F.col("node"), "stays": F.lit(True)})
        )
    )
    joiner = _EdgeJoiner(traversal_edges, within)

    # Sorting packs the nodes of each graph into the same few words.
    sorted_targets = (
        unique_edges.select(*within, F.col("target").alias("node"))
        .distinct()
        .orderBy(*within, "node")
    )
    indexed = materialize(
        sorted_targets.withColumn("number", F.monotonically_increasing_id())
    )
    targets = indexed.selectExpr(
        *within,
        "node",
        f"number div {_WORD_BITS} word",
        f"int(number % {_WORD_BITS}) bit",
    )

    (max_targets,) = targets.groupBy(*within).count().agg(F.max("count")).first()
    num_batches = (max_targets or 0) // max(
        TARGETS_PER_SEARCH.of(edges.sparkSession), _WORD_BITS
    ) + 1
    batch_counts = union_in_batches(
        _breadth_first_search(
            targets.filter(F.col("word") % num_batches == batch), joiner, within
        )
        for batch in range(num_batches)
    )
    return batch_counts.groupBy(*within, "node").agg(
        *(F.sum(name).alias(name) for name in ("reaches", "reached_by")),
        *(F.max(name).alias(name) for name in ("depth", "in_cycle")),
    )


class _EdgeJoiner:
    """Joins the BFS state to each node's outgoing traversal edges.

    Every pass that broadcasts the edges sends them through the driver again, so all passes share one broadcast budget.
    """

    def __init__(self, edges: DataFrame, within: Sequence[str]):
        self._steps = edges
        self._within = within
        self._keys = [*within, "node"]
        self._size = measure_total_bytes(edges)
        self._allowance = BROADCAST_BYTES.of(edges.sparkSession)

    @cached_property
    def _degrees(self) -> DataFrame:
        return materialize(self._steps.groupBy(*self._keys).count())

    def for_pass(self, start: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return the join function for each level of a pass. Graphs with no state in ``start`` are not shuffled."""
        edges = self._steps
        if self._size <= self._allowance:
            self._allowance -= self._size
            return lambda state: state.join(F.broadcast(edges), self._keys)
        if self._within:
            edges = materialize(
                salted_join(
                    edges,
                    start.select(*self._within).distinct(),
                    self._within,
                    "left_semi",
                )
            )
        return lambda state: salted_join(
            edges, state, self._keys, "inner", self._degrees
        )


def _breadth_first_search(
    targets: DataFrame, joiner: _EdgeJoiner, within: Sequence[str]
) -> DataFrame:
    """Compute each node's reachability counts for the given targets only."""
    own_bit = "shiftleft(1L, bit)"
    state = targets.selectExpr(
        *within,
        "node",
        "word",
        f"{own_bit} own",
        f"{own_bit} frontier",
        "0L heard",
        "0 depth",
    )
    converged_states = []
    for first_level in count(1, _STEPS_PER_PASS):
        join_edges = joiner.for_pass(state)
        for level in range(first_level, first_level + _STEPS_PER_PASS):
            state = _expand_frontier(join_edges(state), within, level)
        state = materialize(state)
        active_words = state.filter("frontier != 0").select("word").distinct()
        active_bytes = active_words.count() * _WORD_BITS
        if not active_bytes:
            return _count_reach(union_all([*converged_states, state]), targets, within)
        can_broadcast = active_bytes <= BROADCAST_BYTES.of(targets.sparkSession)
        converged_states.append(
            lookup_join(state, active_words, ["word"], "left_anti", can_broadcast)
        )
        state = lookup_join(state, active_words, ["word"], "left_semi", can_broadcast)


def _expand_frontier(
    joined_state: DataFrame, within: Sequence[str], level: int
) -> DataFrame:
    """Run one BFS level: propagate to each node the targets its successors first reached at the previous level."""
    keys = [*within, "node"]
    merged = (
        joined_state.filter("stays OR frontier != 0")
        .groupBy(*within, F.col("source").alias("node"), "word")
        .agg(
            F.expr("bit_or(if(stays, own, 0)) own"),
            F.expr("bit_or(if(stays, heard, 0)) earlier"),
            F.expr("bit_or(if(stays, 0, frontier)) news"),
            F.expr("max(if(stays, depth, 0)) depth"),
        )
    )
    new_bits = "news & ~(earlier | own)"
    return merged.selectExpr(
        *keys,
        "word",
        "own",
        f"{new_bits} frontier",
        "earlier | news heard",
        f"if({new_bits} != 0, {level}, depth) depth",
    )


def _count_reach(
    state: DataFrame, targets: DataFrame, within: Sequence[str]
) -> DataFrame:
    reached_bits: Column = F.expr("heard & ~own")
    outgoing = state.groupBy(*within, "node").agg(
        F.sum(F.bit_count(reached_bits)).alias("reaches"),
        F.max("depth").alias("depth"),
        F.expr("bool_or(heard & own != 0) in_cycle"),
    )
    bit_sums = F.expr(
        "array("
        + ", ".join(f"sum(getbit(others, {bit}))" for bit in range(_WORD_BITS))
        + ")"
    )
    counts_by_bit = (
        state.select("word", reached_bits.alias("others"))
        .groupBy("word")
        .agg(bit_sums.alias("per_bit"))
        .select("word", F.posexplode_outer("per_bit").alias("bit", "reached_by"))
    )
    incoming = shuffle_join(counts_by_bit, targets, ["word", "bit"], "inner").drop(
        "word", "bit"
    )
    return shuffle_join(outgoing, incoming, [*within, "node"]).fillna(0, ["reached_by"])
