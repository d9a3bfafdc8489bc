"""Near-duplicate embedding detection using NN-descent (Dong et al., "Efficient K-Nearest Neighbor Graph Construction
for Generic Similarity Measures", 2011).

Each point keeps a list of its nearest known neighbours. Each iteration runs a local join that compares a point's
neighbours and reverse neighbours with each other, since a neighbour's neighbour is likely to be close too. Unchanged
neighbourhoods are skipped, so iterations get cheaper as the graph converges. The graph is seeded from the leaves of
random projection trees. After convergence, recall is audited against brute force. Only a failed audit triggers
reseeding with new leaves, to connect isolated parts of the graph.

A neighbour list that is full of links grows to hold more. A point whose list reaches the maximum length is *dense*
(``crowded``). Its links are counted exactly, tile by tile against its component, but never materialized as pairs.
Groups of any size are compared exhaustively, except for dense points already known to be connected.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import acos, ceil, log, log1p, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.llm.arrays import (
    as_lists,
    find_run_offsets,
    flatten_lists,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_sums,
)
from crivo.llm.batches import Columns, map_groups, map_partitions, columns_to_numpy
from crivo.llm.grouping import (
    BOTH,
    LEFT,
    RIGHT,
    ConnectedComponents,
    salt_large_groups,
    in_tiles,
    label_components,
)
from crivo.runtime.scratch import IterationCheckpointer, materialize, scratch_scope
from crivo.runtime.skew import lookup_join, salted_join

_GRAPH_SCHEMA = "id bigint, neighbours array<bigint>, cosines array<double>, n_links int, contacts array<bigint>"
_VALID_VECTOR_SQL = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
_ROWS_PER_PRODUCT = 1024

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DescentSettings:
    """Tuning parameters for NN-descent.

    A neighbour list holds ``neighbours`` points and grows up to ``longest_list`` to fit links. In each iteration a
    point is compared with the neighbourhoods of ``hubs`` sampled hubs. Seeding builds enough trees, with leaves of
    about ``leaf_rows`` points, for a typical pair at the threshold to share a leaf with probability ``leaf_recall``.
    Large groups are compared in tiles of ``tile_rows`` rows per side.

    The audit compares ``audit_rows`` non-dense points, and as many dense ones, with all other points, and reports the
    lower of the two recalls. The search stops when at most a ``settled_share`` fraction of the linked, non-dense points
    gain links in an iteration and recall reaches ``min_recall``. After ``patience`` iterations it accepts
    ``required_recall``, and it raises an error if that is still not reached after twice as many.
    """

    neighbours: int = 10
    longest_list: int = 128
    hubs: int = 3
    leaf_rows: int = 256
    leaf_recall: float = 0.98
    audit_rows: int = 1024
    min_recall: float = 0.99
    settled_share: float = 0.01
    required_recall: float = 0.9
    patience: int = 20
    tile_rows: int = 512


def group_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: DescentSettings = DescentSettings(),
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each integer ``vec_id``.

    Two vectors are linked if the search finds them with a cosine similarity of at least ``threshold``, in double
    precision. ``n_links`` counts a vector's direct links. ``component_id`` is the smallest id in the connected
    component, and that vector is marked ``kept``. Identical vectors are searched as one point, so exact duplicates
    generate no pairs.

    An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, is never linked, and
    neither are vectors of different dimensions. For duplicate ids, the smallest valid vector is used. Rows with a null
    id collapse into one row, which is kept and has no links or component. Ties between neighbours never drop a link.
    Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("The cosine threshold must lie between 0 and 1")
    raw_vectors = embeddings.selectExpr("bigint(vec_id) id", "embedding vector")
    vectors = materialize(
        raw_vectors.groupBy("id").agg(
            F.expr(
                f"min(if(id IS NOT NULL AND {_VALID_VECTOR_SQL}, vector, NULL)) vector"
            )
        )
    )
    points = materialize(
        vectors.dropna()
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    graph, recall = build_neighbour_graph(
        points.select("id", "vector"), threshold, settings
    )

    components = _find_components(graph)
    degrees = _degrees(graph, points, components, threshold, settings)
    duplicated_points = points.filter("copies > 1").withColumnRenamed("id", "point")
    id_to_point = lookup_join(vectors, duplicated_points, ["vector"]).selectExpr(
        "id", "coalesce(point, id) point", "coalesce(copies, 1) copies"
    )
    return components.label(
        lookup_join(id_to_point, degrees, ["point"]), "point"
    ).select(
        F.col("id").alias("vec_id"),
        F.expr("coalesce(degree, 0) + copies - 1 n_links"),
        F.col("component").alias("component_id"),
        F.expr("id <=> component kept"),
        F.lit(recall).alias("audited_recall"),
    )


def build_neighbour_graph(
    points: DataFrame, threshold: float, settings: DescentSettings
) -> tuple[DataFrame, float]:
    """Build the nearest-neighbour graph and return it with its audited recall.

    ``points`` must be materialized, with a unique ``id`` and a valid ``vector``. Each graph row holds a point's
    ``neighbours`` and their ``cosines``, nearest first; the first ``n_links`` meet the threshold. ``contacts`` holds a
    few smaller ids from the same component, which together preserve the connectivity of all links found.
    """
    forest = _plan_forest(points, threshold, settings)
    checkpointer = IterationCheckpointer()
    should_reseed = False
    with checkpointer.step():
        graph = refine(None, _leaves(points, forest, 0), points, threshold, settings)
    for step in range(1, 2 * settings.patience + 1):
        members = build_neighbourhoods(graph, step, settings)
        if should_reseed:
            members = members.unionByName(_leaves(points, forest, step))
        with checkpointer.step():
            graph = refine(graph, members, points, threshold, settings)

        is_linked_non_dense = F.col("n_links").between(1, settings.longest_list - 1)
        n_linked, n_improved = graph.agg(
            F.count_if(is_linked_non_dense), F.count_if("improved")
        ).first()
        _log.info("Step %d has found new links for %d points", step, n_improved)
        should_reseed = (
            n_improved <= settings.settled_share * n_linked or step >= settings.patience
        )
        if should_reseed:
            with scratch_scope():
                recall = _audit(graph, points, threshold, settings)
            if recall >= max(
                settings.required_recall,
                settings.min_recall if step < settings.patience else 0,
            ):
                return graph, recall
    raise RuntimeError(
        f"The audited recall has stayed below {settings.required_recall}; raise the leaf_recall"
    )


def build_neighbourhoods(
    graph: DataFrame, step: int, settings: DescentSettings
) -> DataFrame:
    """Build the local join groups, each made of a hub, its neighbours and the reverse neighbours that sampled it.

    Each point samples hubs from itself and its neighbours, using a hash salted with ``step``. Members of a clique of
    near duplicates pick the same hubs, so the clique is not joined once per member. A sampled hub is skipped unless
    its neighbour list or the point's has ``changed``.
    """
    hub_ranks_sql = f"transform(array_append(neighbours, id), x -> struct(xxhash64(x, {step}), x hub))"
    sampled = graph.selectExpr(
        f"explode(slice(sort_array({hub_ranks_sql}), 1, {settings.hubs}).hub) hub",
        "id",
        "changed",
    )
    changed_hubs = graph.filter("changed").selectExpr("id hub")
    with_changed_hub = salted_join(
        sampled.filter("NOT changed"), changed_hubs, ["hub"], "left_semi"
    )
    assignments = (
        sampled.filter("changed").unionByName(with_changed_hub).drop("changed")
    )
    hubs = graph.join(assignments.selectExpr("hub id").distinct(), "id", "left_semi")
    hub_neighbours = hubs.selectExpr(
        "id hub", "explode(array_append(neighbours, id)) id"
    )
    return (
        assignments.unionByName(hub_neighbours)
        .distinct()
        .selectExpr(f"xxhash64(hub, {step}) group", "id")
    )


def refine(
    graph: DataFrame | None,
    members: DataFrame,
    points: DataFrame,
    threshold: float,
    settings: DescentSettings,
) -> DataFrame:
    """Compare the members of each group and return the updated graph.

    ``changed`` marks points that gained a neighbour, and ``improved`` marks those that gained a link.
    """
    members = materialize(members.withColumn("passive", F.lit(False)))
    large_groups = materialize(
        members.groupBy("group")
        .count()
        .filter(F.col("count") > settings.tile_rows)
        .select("group")
    )
    if not large_groups.isEmpty():
        large_group_members = lookup_join(members, large_groups, ["group"], "left_semi")
        if graph is None:
            # Salted subgroups reveal dense clusters at linear cost, so the full comparison can skip pairs within them.
            subgroups = salt_large_groups(
                large_group_members, settings.tile_rows
            ).withColumn("side", F.lit(BOTH))
            graph = _run_local_join(None, subgroups, points, threshold, settings)
        members = _mark_dense_points_passive(
            members, large_group_members, graph, settings
        )
    return _run_local_join(
        graph,
        in_tiles(members, settings.tile_rows).drop("passive"),
        points,
        threshold,
        settings,
    )


def _find_components(graph: DataFrame) -> ConnectedComponents:
    return ConnectedComponents(
        graph.selectExpr("explode(contacts) source", "id target")
    )


def _mark_dense_points_passive(
    members: DataFrame,
    large_group_members: DataFrame,
    graph: DataFrame,
    settings: DescentSettings,
) -> DataFrame:
    """In each large group, find the component with the most dense points and mark those points ``passive``.

    A link between two of them adds no connectivity, and ``_degrees`` counts it anyway.
    """
    dense_ids = graph.filter(F.col("n_links") >= settings.longest_list).select("id")
    if dense_ids.isEmpty():
        return members
    dense_members = materialize(
        large_group_members.join(
            _find_components(graph).label(dense_ids, "id"), "id"
        ).drop("passive")
    )
    sizes = dense_members.groupBy("group", "component").count()
    largest = sizes.groupBy("group").agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    passive = lookup_join(dense_members, largest, ["group", "component"], "left_semi")
    flagged = members.drop("passive").join(
        passive.selectExpr("group", "id", "true passive"), ["group", "id"], "left"
    )
    return materialize(flagged.fillna({"passive": False}))


def _run_local_join(
    graph: DataFrame | None,
    tiles: DataFrame,
    points: DataFrame,
    threshold: float,
    settings: DescentSettings,
) -> DataFrame:
    """Compare the sides of each tile and merge the resulting candidate neighbours into the graph."""
    if graph is None:
        points = points.withColumn("floor", F.lit(-2.0))
    else:
        # The minimum cosine needed to enter each neighbour list, used to prune candidates before they are emitted.
        min_cosine = (
            F.when(F.col("n_links") >= settings.longest_list, F.array_min("cosines"))
            .when(
                F.size("cosines") >= settings.neighbours,
                F.least(F.array_min("cosines"), F.lit(threshold)),
            )
            .otherwise(-2.0)
        )
        points = points.join(
            graph.select("id", min_cosine.alias("floor")), "id", "left"
        ).fillna({"floor": -2.0})
    candidates = map_groups(
        tiles.join(points, "id"),
        ["tile", "id"],
        _GRAPH_SCHEMA,
        partial(_join_tiles, threshold, settings),
    )
    digest = F.xxhash64(F.sort_array("neighbours"))
    candidates = candidates.withColumn("digest_before", F.lit(0).cast("bigint"))
    if graph is not None:
        candidates = candidates.unionByName(
            graph.drop("improved", "changed").withColumn("digest_before", digest)
        )
    schema = f"{_GRAPH_SCHEMA}, improved boolean, digest_before bigint"
    merged = map_groups(
        candidates, ["id"], schema, partial(_merge_neighbour_lists, threshold, settings)
    )
    return materialize(
        merged.withColumn("changed", digest != F.col("digest_before")).drop(
            "digest_before"
        )
    )


def _degrees(
    graph: DataFrame,
    points: DataFrame,
    components: ConnectedComponents,
    threshold: float,
    settings: DescentSettings,
) -> DataFrame:
    """Compute the ``degree`` of each linked ``point`` as the sum of ``copies`` over the points it links to."""
    flagged = graph.filter("n_links > 0").withColumn(
        "crowded", F.col("n_links") >= settings.longest_list
    )
    # Each point adds its copy count to its linked neighbours. Links between non-dense points are stored at both ends.
    non_dense = flagged.filter("NOT crowded").join(points.select("id", "copies"), "id")
    neighbour_copies = non_dense.selectExpr(
        "explode(slice(neighbours, 1, n_links)) id", "copies"
    )
    contributions = neighbour_copies.join(
        flagged.filter("NOT crowded"), "id", "left_semi"
    )
    if not flagged.filter("crowded").isEmpty():
        labelled = components.label(flagged.select("id", "crowded"), "id")
        dense_components = labelled.filter("crowded").select("component").distinct()
        members = lookup_join(labelled, dense_components, ["component"], "left_semi")
        members = materialize(
            members.selectExpr("component group", "id", "NOT crowded passive")
        )
        tiles = in_tiles(members, settings.tile_rows).join(points, "id")
        tile_counts = map_groups(
            tiles,
            ["tile", "id"],
            "id bigint, copies bigint",
            partial(_count_tile_links, threshold),
        )
        contributions = contributions.unionByName(tile_counts)
    return contributions.groupBy(F.col("id").alias("point")).agg(
        F.sum("copies").alias("degree")
    )


def _normalize_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct vector dimension."""
    values, offsets = flatten_lists(vectors)
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = values[offsets[rows, None] + np.arange(dim)].astype(np.float64)
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(probes: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    if not len(probes):
        return {}
    return {
        vectors.shape[1]: (rows, vectors)
        for rows, vectors in _normalize_vectors(probes["vector"].combine_chunks())
    }


def _sample_probes(points: DataFrame, settings: DescentSettings) -> pa.Table:
    return points.orderBy(F.xxhash64("id")).limit(settings.audit_rows).toArrow()


def _audit(
    graph: DataFrame, points: DataFrame, threshold: float, settings: DescentSettings
) -> float:
    """Estimate mean recall separately for dense and non-dense probes, and return the lower value.

    A true link counts as found if it is in a non-dense point's neighbour list, or within a dense point's component.
    """
    is_dense = F.col("n_links") >= settings.longest_list
    labelled = points.join(
        materialize(_find_components(graph).label(graph.select("id", "n_links"), "id")),
        "id",
    )
    probes = pa.concat_tables(
        _sample_probes(labelled.filter(stratum), settings)
        for stratum in (is_dense, ~is_dense)
    )
    true_links, component_links = _count_true_links(labelled, probes, threshold)
    stored_links = probes["n_links"].to_numpy()
    recalls = np.where(
        stored_links >= settings.longest_list, component_links, stored_links
    ) / np.maximum(true_links, 1)
    dense_mask = true_links >= settings.longest_list
    strata = dense_mask, ~dense_mask & (true_links > 0)
    return min(
        (
            float(np.minimum(recalls[stratum], 1).mean())
            for stratum in strata
            if stratum.any()
        ),
        default=1.0,
    )


def _count_true_links(
    points: DataFrame, probes: pa.Table, threshold: float
) -> np.ndarray:
    """Count each probe's links by brute force. Return two rows: all links, and links within its ``component``."""
    broadcast_probes = points.sparkSession.sparkContext.broadcast(
        _group_by_dimension(probes)
    )
    probe_ids, probe_components = (
        probes[name].to_numpy() for name in ("id", "component")
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunk_size = _ROWS_PER_PRODUCT
        totals = np.zeros((2, len(probe_ids)), np.int64)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            ids, components = columns_to_numpy(chunk, "id", "component")
            for rows, vectors in _normalize_vectors(chunk["vector"]):
                if vectors.shape[1] in broadcast_probes.value:
                    probe_rows, probe_vectors = broadcast_probes.value[vectors.shape[1]]
                    linked = (probe_vectors @ vectors.T >= threshold) & (
                        probe_ids[probe_rows, None] != ids[rows]
                    )
                    connected = linked & (
                        probe_components[probe_rows, None] == components[rows]
                    )
                    totals[:, probe_rows] += linked.sum(axis=1), connected.sum(axis=1)
        yield np.arange(len(probe_ids)), *totals

    partial_counts = map_partitions(
        points, "probe int, links bigint, connected bigint", count_links
    ).filter("links > 0")
    link_counts = np.zeros((2, len(probes)), np.int64)
    for probe, *counts in (
        partial_counts.groupBy("probe").sum("links", "connected").collect()
    ):
        link_counts[:, probe] = counts
    return link_counts


@dataclass(frozen=True)
class _ForestSpec:
    """Forest for one vector dimension: ``count`` trees of ``depth`` hyperplanes, each containing ``axis`` if set."""

    count: int
    depth: int
    axis: np.ndarray | None = None


def _plan_forest(
    points: DataFrame, threshold: float, settings: DescentSettings
) -> dict[int | None, _ForestSpec]:
    """Return a forest spec per vector dimension, with a default under ``None`` for dimensions that were not sampled.

    Hyperplanes are constrained to contain the mean direction, so splits stay balanced even if all vectors point the
    same way. They then act only on the residual orthogonal to the mean, where a linked pair has a wider angle. Dense
    points are excluded from the mean, since hyperplanes through a dense cluster would fragment it and separate it from
    nearby points. The few points closest to the mean do not determine the number of trees: if their links are missed,
    the audit triggers reseeding.
    """
    depth = max(0, ceil(log2(max(points.count(), 1) / settings.leaf_rows)))

    def build_spec(cosine: float, axis: np.ndarray | None) -> _ForestSpec:
        collision_prob = (1 - acos(cosine) / pi) ** depth
        return _ForestSpec(
            (
                ceil(log(1 - settings.leaf_recall) / log1p(-collision_prob))
                if depth
                else 1
            ),
            depth,
            axis,
        )

    singletons = points.withColumn("component", F.col("id"))
    probes = _sample_probes(singletons, settings)
    non_dense_mask = (
        _count_true_links(singletons, probes, threshold)[0] < settings.longest_list
    )
    forest = {None: build_spec(threshold, None)}
    for dim, (rows, vectors) in _group_by_dimension(probes).items():
        non_dense = vectors[non_dense_mask[rows]]
        if norm := np.linalg.norm(total := non_dense.sum(axis=0)):
            # Median squared residual norm, with a lower bound: points far below that bound would form a dense cluster.
            residual_sq = max(
                np.median(1 - (non_dense @ total / norm) ** 2),
                min(2 * (1 - threshold), 1),
            )
            forest[dim] = build_spec(1 - (1 - threshold) / residual_sq, total / norm)
    return forest


def _leaves(
    points: DataFrame, forest: dict[int | None, _ForestSpec], step: int
) -> DataFrame:
    """Group points by leaf (same side of every hyperplane) in several independent random projection trees."""

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, vectors in _normalize_vectors(batch["vector"]):
                dim = vectors.shape[1]
                spec = forest.get(dim, forest[None])
                for tree in range(spec.count):
                    normals = np.random.default_rng([step, tree, dim]).standard_normal(
                        (dim, spec.depth)
                    )
                    if spec.axis is not None:
                        normals -= np.outer(spec.axis, spec.axis @ normals)
                    leaves = (vectors @ normals > 0) @ (1 << np.arange(spec.depth))
                    yield np.full(len(rows), dim), np.full(
                        len(rows), tree
                    ), leaves, batch["id"].take(rows)

    assignments = map_partitions(
        points, "length int, tree int, leaf bigint, id bigint", assign_leaves
    )
    return assignments.selectExpr(f"xxhash64(length, tree, leaf, {step}) group", "id")


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each tile and vector dimension."""
    tiles = batch["tile"].to_numpy()
    for rows, vectors in _normalize_vectors(batch["vector"]):
        for start, stop in pairwise(find_run_offsets(tiles[rows]).tolist()):
            yield rows[start:stop], vectors[start:stop]


def _join_tiles(
    threshold: float, settings: DescentSettings, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Emit one row per tile member with its nearest candidates, up to the capacity of its neighbour list."""
    (all_ids, sides, min_cosines), candidates = (
        columns_to_numpy(batch, "id", "side", "floor"),
        [],
    )
    for rows, vectors in _iter_tiles(batch):
        ids, cosines = all_ids[rows], vectors @ vectors.T
        np.fill_diagonal(cosines, -np.inf)
        if sides[rows[0]] != BOTH:
            cosines[sides[rows, None] == sides[rows]] = -np.inf
        linked = cosines >= threshold
        capacity = np.clip(
            linked.sum(axis=1), settings.neighbours, settings.longest_list
        )
        sizes = np.minimum(capacity, (cosines >= min_cosines[rows, None]).sum(axis=1))
        nearest = np.argsort(-cosines, axis=1)[np.arange(len(ids)) < sizes[:, None]]
        root_ids = ids[label_components(np.array(np.nonzero(linked)), len(ids))]
        candidates.append(
            (
                ids,
                sizes,
                ids[nearest],
                cosines[offsets_to_run_ids(sizes_to_offsets(sizes)), nearest],
                root_ids,
            )
        )
    ids, sizes, candidate_ids, cosines, root_ids = map(np.concatenate, zip(*candidates))
    offsets = sizes_to_offsets(sizes)
    is_non_root = root_ids != ids
    root_lists = as_lists(root_ids[is_non_root], sizes_to_offsets(is_non_root))
    yield ids, as_lists(candidate_ids, offsets), as_lists(cosines, offsets), np.zeros(
        len(ids), np.int32
    ), root_lists


def _merge_neighbour_lists(
    threshold: float, settings: DescentSettings, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Merge candidates into each neighbour list, keeping the top ``neighbours``, or up to ``longest_list`` links."""
    ids, prev_n_links, prev_digests = columns_to_numpy(
        batch, "id", "n_links", "digest_before"
    )
    point_offsets = find_run_offsets(ids)
    (neighbour_ids, offsets), (cosines, _) = flatten_lists(
        batch["neighbours"]
    ), flatten_lists(batch["cosines"])
    distinct, list_offsets = _distinct_per_run(
        neighbour_ids, offsets[point_offsets], -cosines
    )
    ranked = distinct[
        np.lexsort((-cosines[distinct], offsets_to_run_ids(list_offsets)))
    ]
    n_links = np.minimum(
        run_sums(cosines[ranked] >= threshold, list_offsets), settings.longest_list
    )
    sizes = np.maximum(np.minimum(np.diff(list_offsets), settings.neighbours), n_links)
    top_k = ranked[concat_ranges(list_offsets[:-1], sizes)]
    top_k_offsets = sizes_to_offsets(sizes)

    root_ids, offsets = flatten_lists(batch["contacts"])
    distinct_roots, root_offsets = _distinct_per_run(root_ids, offsets[point_offsets])
    yield (
        ids[point_offsets[:-1]],
        as_lists(neighbour_ids[top_k], top_k_offsets),
        as_lists(cosines[top_k], top_k_offsets),
        n_links,
        as_lists(root_ids[distinct_roots], root_offsets),
        n_links > run_sums(prev_n_links, point_offsets),
        np.bitwise_or.reduceat(prev_digests, point_offsets[:-1]),
    )


def _distinct_per_run(
    values: np.ndarray, offsets: np.ndarray, *ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each run, breaking ties by lowest ``ranks``. Return indices sorted by value, and new run offsets."""
    run_ids = offsets_to_run_ids(offsets)
    order = np.lexsort((*ranks, values, run_ids))
    first_indices = find_run_offsets(run_ids, values[order])[:-1]
    return order[first_indices], np.searchsorted(first_indices, offsets)


def _count_tile_links(threshold: float, batch: pa.RecordBatch) -> Iterator[Columns]:
    """For each tile member, sum ``copies`` over its links in the tile that have at least one dense endpoint."""
    ids, sides, passive, copies = columns_to_numpy(
        batch, "id", "side", "passive", "copies"
    )
    totals = np.zeros(len(batch), np.int64)
    for rows, vectors in _iter_tiles(batch):
        on_left = sides[rows] != RIGHT
        on_right = sides[rows] != LEFT
        left, right = rows[on_left], rows[on_right]
        linked = (vectors[on_left] @ vectors[on_right].T >= threshold) & ~(
            passive[left, None] & passive[right]
        )
        linked &= (sides[left, None] != sides[right]) | (left[:, None] < right)
        totals[left] += linked @ copies[right]
        totals[right] += copies[left] @ linked
    yield ids, totals
