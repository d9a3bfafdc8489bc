"""Test NN-descent against a brute-force cosine similarity matrix."""

import numpy as np
import pytest

from crivo.llm import neighbour_descent
from crivo.llm.neighbour_descent import (
    DescentSettings,
    group_duplicate_embeddings,
    build_neighbour_graph,
    build_neighbourhoods,
    refine,
)
from crivo.runtime.frames import local_frame
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import reference_components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"
POINTS_SCHEMA = "id bigint, vector array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")
SINGLE_STEP_OPTIONS = {"patience": 1, "required_recall": 0.0}


def pairwise_cosines(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


def make_unit_circle_points(degrees: np.ndarray) -> list[tuple[int, list[float]]]:
    return list(
        enumerate(
            np.column_stack(
                [np.cos(np.radians(degrees)), np.sin(np.radians(degrees))]
            ).tolist()
        )
    )


def make_borderline_pairs(num_pairs: int, shared_fraction: float) -> np.ndarray:
    """Build pairs with cosine similarity 0.951 and ``shared_fraction`` of each squared norm on the first axis."""
    bases = np.linalg.qr(np.random.default_rng(3).normal(size=(num_pairs, 63, 2)))[0]
    cosine = (0.951 - shared_fraction) / (1 - shared_fraction)
    residuals = np.vstack([bases[:, :, 0], bases @ [cosine, np.sqrt(1 - cosine**2)]])
    return np.column_stack(
        [
            np.full(2 * num_pairs, np.sqrt(shared_fraction)),
            np.sqrt(1 - shared_fraction) * residuals,
        ]
    )


def test_links_and_components_match_brute_force(spark, tiny_batches):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(400, 32))
    borderline = base_vectors[:100] + rng.normal(size=(100, 32)) * 0.33
    cluster = base_vectors[100] + rng.normal(size=(150, 32)) * 0.2
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                borderline,
                cluster,
                np.tile(cluster[0], (300, 1)),
                2 * base_vectors[101:105],
            ]
        )
    )
    adjacency = pairwise_cosines(vectors) >= 0.95
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings_df = with_conflicting_columns(
        local_frame(spark, list(enumerate(vectors.tolist())), SCHEMA),
        "vector",
        "n_links",
    )
    settings = DescentSettings(
        neighbours=5, longest_list=20, leaf_rows=32, tile_rows=48
    )
    result_df = group_duplicate_embeddings(embeddings_df, settings=settings)
    expected = [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]
    assert collect_tuples(result_df, *RESULT_COLUMNS) == sorted(expected, key=repr)
    assert settings.min_recall <= result_df.first().audited_recall <= 1


def test_refinement_improves_recall_of_random_graph(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 5))
    settings = DescentSettings()
    points_df = local_frame(
        spark, list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    nearest_ids = pairwise_cosines(vectors).argmax(axis=1)

    def compute_recall(graph_df) -> float:
        return np.mean(
            [
                row["neighbours"][0] == nearest_ids[row["id"]]
                for row in collect_dicts(graph_df)
            ]
        )

    random_groups_df = points_df.selectExpr(
        "explode(array(pmod(hash(id), 50), 50 + pmod(hash(-id), 50))) group", "id"
    )
    graph_df = refine(None, random_groups_df, points_df, 0.999, settings)
    assert compute_recall(graph_df) < 0.1
    for step in range(6):
        graph_df = refine(
            graph_df,
            build_neighbourhoods(graph_df, step, settings),
            points_df,
            0.999,
            settings,
        )
    assert compute_recall(graph_df) > 0.9


def test_only_changed_neighbourhoods_are_rejoined(spark):
    points_df = local_frame(
        spark,
        make_unit_circle_points(
            np.append(np.arange(0, 360, 3) + np.arange(120) / 500, 1)
        ),
        POINTS_SCHEMA,
    )
    single_group_df = points_df.selectExpr("0 group", "id")
    settings = DescentSettings(neighbours=4)
    initial_graph_df = refine(
        None, single_group_df.filter("id < 120"), points_df, 0.9999, settings
    )
    assert (
        build_neighbourhoods(initial_graph_df, 1, settings)
        .select("id")
        .distinct()
        .count()
        == 120
    )

    updated_graph_df = refine(
        initial_graph_df, single_group_df, points_df, 0.9999, settings
    )
    initial_neighbours = {
        row["id"]: set(row["neighbours"]) for row in collect_dicts(initial_graph_df)
    }
    assert all(
        row["changed"] == (set(row["neighbours"]) != initial_neighbours.get(row["id"]))
        for row in collect_dicts(updated_graph_df)
    )
    rejoined_ids = {
        point_id
        for (point_id,) in collect_tuples(
            build_neighbourhoods(updated_graph_df, 2, settings), "id"
        )
    }
    assert {0, 1, 120} <= rejoined_ids and len(rejoined_ids) < 20

    assert build_neighbourhoods(
        refine(updated_graph_df, single_group_df, points_df, 0.9999, settings),
        3,
        settings,
    ).isEmpty()


def test_single_link_merges_clusters_when_neighbour_lists_are_full(spark):
    degrees = np.concatenate([np.linspace(0, 3, 30), np.linspace(21.15, 24.15, 30)])
    vectors = np.column_stack(
        [np.cos(np.radians(degrees)), np.sin(np.radians(degrees))]
    )
    embeddings_df = local_frame(spark, list(enumerate(vectors.tolist())), SCHEMA)
    result_df = group_duplicate_embeddings(
        embeddings_df, settings=DescentSettings(neighbours=3, longest_list=6)
    )
    expected = [(i, 29 + (i in (29, 30)), 0, i == 0) for i in range(60)]
    assert collect_tuples(result_df, *RESULT_COLUMNS) == sorted(expected, key=repr)


def test_single_link_merges_clusters_spanning_many_tiles(spark):
    degrees = np.concatenate(
        [np.linspace(0, 2, 119), [3, 21.15], np.linspace(22.15, 24.15, 119)]
    )
    settings = DescentSettings(neighbours=3, longest_list=4, tile_rows=12)
    result_df = group_duplicate_embeddings(
        local_frame(spark, make_unit_circle_points(degrees), SCHEMA), settings=settings
    )
    expected = [(i, 119 + (i in (119, 120)), 0, i == 0) for i in range(240)]
    assert collect_tuples(result_df, *RESULT_COLUMNS) == sorted(expected, key=repr)


def test_full_neighbour_list_accepts_closer_neighbours(spark):
    points_df = local_frame(
        spark, make_unit_circle_points(np.array([0, 10, 11, 1])), POINTS_SCHEMA
    )
    single_group_df = points_df.selectExpr("0 group", "id")
    settings = DescentSettings(neighbours=2, longest_list=2)
    graph_df = refine(
        None, points_df.selectExpr("id div 3 group", "id"), points_df, 0.95, settings
    )
    assert graph_df.filter("id = 0").first().neighbours == [1, 2]
    assert refine(graph_df, single_group_df, points_df, 0.95, settings).filter(
        "id = 0"
    ).first().neighbours == [3, 1]


def test_dense_cluster_does_not_inflate_audited_recall(spark):
    cluster = 1 + np.random.default_rng(4).normal(size=(400, 64)) * 0.01
    points_df = local_frame(
        spark,
        list(enumerate(np.vstack([make_borderline_pairs(50, 0), cluster]).tolist())),
        POINTS_SCHEMA,
    )
    low_recall_settings = DescentSettings(
        longest_list=10,
        leaf_rows=16,
        leaf_recall=0.3,
        audit_rows=100,
        **SINGLE_STEP_OPTIONS,
    )
    graph_df, audited_recall = build_neighbour_graph(
        points_df, 0.95, low_recall_settings
    )
    actual_recall = graph_df.filter("id < 100 AND n_links = 1").count() / 100
    assert actual_recall < 0.9 and audited_recall == pytest.approx(
        actual_recall, abs=0.02
    )


def test_leaf_recall_holds_when_vectors_share_a_direction(spark):
    points_df = local_frame(
        spark, list(enumerate(make_borderline_pairs(500, 0.85).tolist())), POINTS_SCHEMA
    )
    settings = DescentSettings(leaf_rows=16, **SINGLE_STEP_OPTIONS)
    graph_df, _ = build_neighbour_graph(points_df, 0.95, settings)
    assert graph_df.filter("n_links > 0").count() / 1000 > settings.leaf_recall - 0.05


def test_descent_finds_links_missed_by_seeding(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = (
        rng.normal(size=(60, 64)).repeat(10, axis=0) + rng.normal(size=(600, 64)) * 0.17
    )
    points_df = local_frame(spark, list(enumerate(vectors.tolist())), POINTS_SCHEMA)
    recall_history = []

    def refine_and_record_recall(*args):
        graph_df = refine(*args)
        recall_history.append(
            graph_df.groupBy().sum("n_links").first()[0]
            / (pairwise_cosines(vectors) >= 0.95).sum()
        )
        monkeypatch.setattr(neighbour_descent, "_leaves", None)
        return graph_df

    monkeypatch.setattr(neighbour_descent, "refine", refine_and_record_recall)
    build_neighbour_graph(
        points_df, 0.95, DescentSettings(leaf_rows=16, leaf_recall=0.7, min_recall=0.95)
    )
    assert recall_history[0] < 0.92 and recall_history[-1] > 0.97


def test_raises_when_required_recall_is_unreachable(spark, monkeypatch):
    monkeypatch.setattr(
        neighbour_descent,
        "_leaves",
        lambda df, *_: df.selectExpr("id div 2 group", "id"),
    )
    points_df = local_frame(
        spark, list(enumerate(make_borderline_pairs(10, 0).tolist())), POINTS_SCHEMA
    )
    with pytest.raises(RuntimeError, match="recall"):
        build_neighbour_graph(points_df, 0.95, DescentSettings(patience=1))


def test_points_near_mean_direction_do_not_skew_leaf_sizes(spark):
    noise = np.random.default_rng(6).normal(size=(20_000, 32))
    vectors = 1 + noise * np.where(np.arange(len(noise)) % 50, 1, 0.05)[:, None]
    points_df = local_frame(spark, list(enumerate(vectors.tolist())), POINTS_SCHEMA)
    leaves_df = neighbour_descent._leaves(
        points_df, neighbour_descent._plan_forest(points_df, 0.95, DescentSettings()), 0
    )
    assert (
        leaves_df.groupBy("group").count().groupBy().max("count").first()[0]
        < len(vectors) / 10
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2, start=10))
    rows += [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (2, None),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
    ]
    rows += [(4, [1.0, 1.0, 0.0]), (5, [-1.0, -1.0]), (None, [1.0, 1.0])]
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (None, 0, None, True),
    ]
    expected += [
        (isolated_id, 0, isolated_id, True) for isolated_id in (4, 5, *range(10, 22))
    ]
    result_df = group_duplicate_embeddings(local_frame(spark, rows, SCHEMA))
    assert collect_tuples(result_df, *RESULT_COLUMNS) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert group_duplicate_embeddings(local_frame(spark, [], SCHEMA)).count() == 0
