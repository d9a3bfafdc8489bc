"""Near-duplicate document detection using a multi-index Hamming join on MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Index each signature by its keys. All keys with the same first (smallest) document id form that document's
   candidate *group*, so two signatures within the radius always share a group.
3. Verify each document against the earlier one whose group it shares the most keys with. This connects a cluster of
   near duplicates of any size with one comparison per member.
4. Within each group, compare members of different components tile by tile, and verify the pairs within the radius.
   A pair is skipped only if other links already connect it or it is provably below the threshold.
   Boilerplate produces huge groups of unrelated documents. These are first pruned, in linear time, of members with too
   many unique shingles to reach the threshold with any other. Members with over half that many are *outliers*
   (``is_aloof``): two outliers cannot reach the threshold, so they need not be compared with each other.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crivo.llm.arrays import byte_strings, find_run_offsets, flatten_bytes
from crivo.llm.batches import (
    Columns,
    iter_blocks,
    map_groups,
    map_partitions,
    columns_to_numpy,
    repartition_if_small,
    with_computed_columns,
)
from crivo.llm.grouping import (
    BOTH,
    ConnectedComponents,
    join_on_keys,
    in_tiles,
    filter_by_ids,
)
from crivo.llm.minhash import (
    SKETCH_SCHEMA,
    SYMBOL_DTYPE,
    MinHashScheme,
    symmetric_difference_lower_bound,
)
from crivo.runtime.scratch import IterationCheckpointer, materialize
from crivo.runtime.skew import lookup_join, salted_join

# Pairs with fewer shared keys are unlikely to match, so they are deferred to the cheaper per-tile filters.
_STRONG_MATCH_KEYS = 16
# A pair almost certainly matches if its parity bitmaps show at most this fraction of the allowed difference.
_HIGH_CONFIDENCE_RATIO = 0.7
# Until a tile has emitted this many candidate pairs per row, only high-confidence pairs are assumed to be linked.
_FREE_PAIRS_PER_ROW = 4


def group_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme(), tile_rows: int = 1024
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its distinct shingles, or a
    single shingle of all its words if it is too short. Sets with the same 128-bit digest are treated as equal; every
    other link is verified on the full sets. ``component_id`` is the smallest integer ``doc_id`` in the connected
    component, and that document is marked ``kept``.

    A null or blank text has an empty set and is never linked. A row with a null id is never linked either; it is kept
    and has no component. Duplicate rows each get a result. Different texts with the same id share their links, except
    links to texts with an identical set. Other columns are ignored, and empty input gives an empty result.
    ``tile_rows`` affects only task size.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    sketches = materialize(
        with_computed_columns(
            repartition_if_small(texts), ["text"], SKETCH_SCHEMA, lambda: scheme.sketch
        ).drop("text")
    )
    is_linkable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    id_ranges = (
        sketches.filter(is_linkable)
        .groupBy("set_digest")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
    )
    with_first_id = lookup_join(
        sketches, id_ranges.filter("first < last").drop("last"), ["set_digest"]
    ).withColumn("first", F.when(F.col("id").isNotNull(), F.coalesce("first", "id")))

    members = _build_candidate_groups(
        with_first_id.filter(is_linkable & (F.col("id") == F.col("first"))), scheme
    )
    links = (
        _verify_pairs(_select_best_candidates(members), texts, scheme)
        .filter("linked")
        .select("source", "target")
    )
    components = ConnectedComponents(links)
    for sparing in (True, False):
        unresolved = _find_unresolved_members(
            members, components, texts, scheme, tile_rows
        )
        pairs = _verify_pairs(
            _find_candidate_pairs(
                unresolved, components, sketches, scheme, tile_rows, sparing
            ),
            texts,
            scheme,
        )
        is_false_link = F.col("relied_on") & ~F.col("linked")
        n_links, n_false_links = pairs.agg(
            F.count_if("linked"), F.count_if(is_false_link)
        ).first()
        if n_links:
            links = links.unionByName(pairs.filter("linked").select("source", "target"))
            components = ConnectedComponents(links)
        if not n_false_links:
            break
        # These false positives were used to skip other pairs, so compare the affected groups again in full.
        affected = lookup_join(
            members,
            pairs.filter(is_false_link).selectExpr("target id").distinct(),
            ["id"],
            "left_semi",
        )
        members = materialize(
            lookup_join(
                members, affected.select("group").distinct(), ["group"], "left_semi"
            )
        )

    return components.label(
        with_first_id.select("id", "n_shingles", "first"), "first"
    ).selectExpr(
        "id doc_id", "n_shingles", "component component_id", "id <=> component kept"
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return the rows of ``docs`` that ``group_near_duplicates`` marks as kept, unchanged."""
    duplicate_ids = (
        group_near_duplicates(docs, scheme)
        .filter("NOT kept")
        .selectExpr("doc_id id")
        .distinct()
    )
    return join_on_keys(
        docs, {"id": F.col("doc_id").cast("bigint")}, duplicate_ids, "left_anti"
    )


def _read_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return (
        flatten_bytes(batch["signature"])[0].view(SYMBOL_DTYPE).reshape(len(batch), -1)
    )


def _build_candidate_groups(sketches: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return a row for each ``id`` in an earlier document's ``group``, with the number of shared index ``keys``.

    Range partitioning by key and id spreads a hot key over as many tasks as needed. Only a partition's first and last
    keys can span partitions, so the lookup table that resolves their first ids has two rows per partition.
    """

    def explode_index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            keys = scheme.index_keys(_read_signatures(block))
            yield keys.ravel(), np.repeat(block["id"].to_numpy(), keys.shape[1])

    entries = map_partitions(
        sketches.select("id", "signature"), "key bigint, id bigint", explode_index_keys
    )
    sorted_entries = entries.repartitionByRange("key", "id").sortWithinPartitions(
        "key", "id"
    )
    shared = materialize(
        map_partitions(
            sorted_entries,
            "open_key bigint, group bigint, id bigint",
            _find_shared_keys,
        )
    )
    first_ids = shared.dropna().groupBy("open_key").agg(F.min("id").alias("first"))
    resolved = shared.join(F.broadcast(first_ids), "open_key", "left").selectExpr(
        "coalesce(first, group) group", "id"
    )
    return materialize(
        resolved.filter("group < id")
        .groupBy("group", "id")
        .agg(F.count("*").alias("keys"))
    )


def _find_shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each key's entries after the first, with that key's first id, plus entries for partition boundary keys."""
    first_key = last_key = last_key_first_id = None
    for batch in filter(len, batches):
        keys, ids = columns_to_numpy(batch, "key", "id")
        run_offsets = find_run_offsets(keys)
        first_ids = np.repeat(ids[run_offsets[:-1]], np.diff(run_offsets))
        if first_key is None:
            first_key = keys[0]
        elif keys[0] == last_key:
            first_ids[: run_offsets[1]] = last_key_first_id
        last_key = keys[-1]
        last_key_first_id = first_ids[-1]
        emit_mask = (keys == first_key) | (ids != first_ids)
        yield pa.array(keys[emit_mask], mask=keys[emit_mask] != first_key), first_ids[
            emit_mask
        ], ids[emit_mask]
    if last_key is not None:
        yield [last_key], [last_key_first_id], [last_key_first_id]


def _select_best_candidates(members: DataFrame) -> DataFrame:
    # The bitwise complement breaks ties in favour of the smaller id.
    best_complement = F.max(
        F.struct("keys", F.bitwise_not("group").alias("complement"))
    )["complement"]
    strong_matches = members.filter(F.col("keys") >= _STRONG_MATCH_KEYS)
    return strong_matches.groupBy(F.col("id").alias("target")).agg(
        F.bitwise_not(best_complement).alias("source")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Add a ``linked`` column to ``pairs`` by comparing their texts. Only texts that occur in a pair are shuffled."""
    pairs = materialize(pairs)
    if pairs.isEmpty():
        return pairs.withColumn("linked", F.lit(False))
    checkpointer = IterationCheckpointer()
    with checkpointer.step():
        pair_texts = materialize(
            filter_by_ids(
                texts, pairs.select(F.explode(F.array("source", "target")).alias("id"))
            )
        )
    with_source = salted_join(
        pairs,
        pair_texts.selectExpr("id source", "text source_text"),
        ["source"],
        "inner",
    )
    with_texts = with_source.join(
        pair_texts.selectExpr("id target", "text target_text"), "target"
    )
    verified = with_computed_columns(
        with_texts,
        ["source_text", "target_text"],
        "linked boolean",
        lambda: scheme.confirm,
    )
    with checkpointer.step():
        return materialize(verified.drop("source_text", "target_text"))


def _find_unresolved_members(
    members: DataFrame,
    components: ConnectedComponents,
    texts: DataFrame,
    scheme: MinHashScheme,
    tile_rows: int,
) -> DataFrame:
    """Return the members that may still have an undiscovered link within their group.

    Each group's largest component is marked ``passive``, or its outliers instead if there are more of them.
    """
    all_members = members.select("group", "id").unionByName(
        members.selectExpr("group", "group id").distinct()
    )
    labelled = materialize(components.label(all_members, "id"))
    mixed_groups = (
        labelled.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    # For groups that fit in one tile, comparing all members is cheaper than exploding their shingles.
    flags = "component = largest passive", f"components > {tile_rows} crowded"
    candidates = materialize(
        lookup_join(labelled, mixed_groups, ["group"], "inner").selectExpr(
            "group", "id", *flags
        )
    )
    if candidates.filter("crowded").isEmpty():
        return candidates.drop("crowded")
    # The same boilerplate also produces many smaller groups, each keyed by a member of an oversized group.
    boilerplate_groups = (
        candidates.filter("crowded")
        .selectExpr("id AS group", "true AS suspect")
        .distinct()
    )
    flagged = materialize(
        lookup_join(candidates.drop("crowded"), boilerplate_groups, ["group"])
    )
    checkpointer = IterationCheckpointer()
    with checkpointer.step():
        outliers = _find_outliers(
            components.label(filter_by_ids(texts, flagged.filter("suspect")), "id"),
            scheme,
        )
        classified = lookup_join(
            flagged, outliers.withColumn("suspect", F.lit(True)), ["id", "suspect"]
        )
        remaining = materialize(
            classified.fillna({"is_loner": False, "is_aloof": False}).filter(
                "NOT is_loner"
            )
        )
    with checkpointer.step():
        group_stats = remaining.groupBy("group").agg(
            F.every("is_aloof").alias("all_aloof"),
            F.expr("count_if(is_aloof) > count_if(passive) AS mostly_aloof"),
        )
        unresolved = lookup_join(
            remaining, group_stats.filter("NOT all_aloof"), ["group"], "inner"
        )
        return materialize(
            unresolved.selectExpr(
                "group", "id", "if(mostly_aloof, is_aloof, passive) AS passive"
            )
        )


def _find_outliers(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return the outlier ids (``is_aloof``), flagging those that cannot link to any other component (``is_loner``).

    A text's *unique* shingles are those found in no other component. At threshold t, a link requires t / (1 - t) shared
    shingles per unique shingle in either text. An ``is_loner`` text falls short on its own unique shingles alone. An
    outlier has less than twice the required number, so of two outliers, the one with fewer unique shingles rules out
    a link between them.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            shingle_sets = scheme.hashed_sets(block["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            doc_columns = (
                *columns_to_numpy(block, "id", "component", "version"),
                sizes,
            )
            yield *(values.repeat(sizes) for values in doc_columns), np.concatenate(
                shingle_sets
            ).view(np.int64)

    schema = "id bigint, component bigint, version bigint, size bigint, shingle bigint"
    shingles = materialize(
        map_partitions(
            texts.withColumn("version", F.xxhash64("text")), schema, explode_shingles
        )
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.expr("min(component) < max(component) AS shared"))
        .filter("shared")
    )
    available = (100 - scheme.percent) * F.count("shared")
    required = scheme.percent * (F.col("size") - F.count("shared"))
    flags = {"is_loner": available < required, "is_aloof": available < 2 * required}
    by_version = lookup_join(shingles, shared_shingles, ["shingle"]).groupBy(
        "id", "version", "size"
    )
    version_flags = by_version.agg(*(flag.alias(name) for name, flag in flags.items()))
    return (
        version_flags.groupBy("id")
        .agg(*(F.every(name).alias(name) for name in flags))
        .filter("is_aloof")
    )


def _find_candidate_pairs(
    unresolved: DataFrame,
    components: ConnectedComponents,
    sketches: DataFrame,
    scheme: MinHashScheme,
    tile_rows: int,
    sparing: bool,
) -> DataFrame:
    """Return pairs in the same group that are within the Hamming radius and not yet known to be connected.

    If ``sparing`` is set, each tile assumes most of its candidate pairs are links and skips the pairs they would
    connect transitively, so it emits only a few per row. Assumed links are marked ``relied_on``.
    """
    labelled_sketches = components.label(
        filter_by_ids(sketches.drop("set_digest"), unresolved), "id"
    )
    candidates = map_groups(
        in_tiles(unresolved, tile_rows).join(labelled_sketches, "id"),
        ["tile", "n_shingles", "id"],
        "source bigint, target bigint, relied_on boolean",
        partial(_compare_tiles, scheme, sparing),
    )
    return candidates.groupBy("source", "target").agg(
        F.max("relied_on").alias("relied_on")
    )


def _compare_tiles(
    scheme: MinHashScheme, sparing: bool, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Compare each row with the later rows in its tile. Rows are sorted by set size, which bounds the scan."""
    tiles, sides, ids, sizes, known_components = columns_to_numpy(
        batch, "tile", "side", "id", "n_shingles", "component"
    )
    signatures = _read_signatures(batch)
    parities = byte_strings(batch["parity"])
    components = known_components.copy()
    radius = scheme.radius

    def find_rows_within_radius(row: int, end: int) -> list[int]:
        should_compare = components[row + 1 : end] != components[row]
        if sides[row] != BOTH:
            should_compare &= sides[row + 1 : end] != sides[row]
        candidates = row + 1 + np.flatnonzero(should_compare)
        distances = (signatures[candidates] != signatures[row]).sum(
            axis=1, dtype=np.uint16
        )
        in_radius = np.flatnonzero(distances <= radius)
        return candidates[
            in_radius[np.argsort(distances[in_radius], kind="stable")]
        ].tolist()

    size_list, pairs = sizes.tolist(), []
    for start, stop in pairwise(find_run_offsets(tiles).tolist()):
        tile_components = components[start:stop]
        pair_budget = len(pairs) + _FREE_PAIRS_PER_ROW * (stop - start)
        scan_ends = start + np.searchsorted(
            sizes[start:stop], sizes[start:stop] * 100 // scheme.percent, "right"
        )
        for row, end in enumerate(scan_ends.tolist(), start):
            for other in find_rows_within_radius(row, end):
                if components[other] == components[row]:
                    continue
                min_diff = symmetric_difference_lower_bound(
                    parities[row], parities[other]
                )
                allowed_diff = scheme.most_unshared(size_list[row], size_list[other])
                if min_diff <= allowed_diff:
                    assume_linked = sparing and (
                        min_diff <= _HIGH_CONFIDENCE_RATIO * allowed_diff
                        or len(pairs) >= pair_budget
                    )
                    pairs.append((*sorted((ids[row], ids[other])), assume_linked))
                    if assume_linked:
                        tile_components[tile_components == components[other]] = (
                            components[row]
                        )
        if len(pairs) > len(batch) or (pairs and stop == len(batch)):
            yield list(zip(*pairs))
            pairs = []
