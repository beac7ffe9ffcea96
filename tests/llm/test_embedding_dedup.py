from collections import Counter

import numpy as np
import pytest

from stillroom.llm import proximity_graph
from stillroom.llm.embedding_dedup import GraphSearch, group_similar_vectors
from tests.llm.corpora import collect_row_counts, find_connected_components

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_vectors_df(spark, rows: list[tuple]):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    return vectors_df.selectExpr(
        "*", "1 AS node", "2 AS cell", "3 AS kept", "4 AS vector"
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_test_vectors(width: int) -> np.ndarray:
    """Generate random vectors, neighbours on both sides of the threshold, a dense cluster, scaled and exact copies, and a chain."""
    rng = np.random.default_rng(width)
    base = l2_normalize(rng.normal(size=(700, width)))
    neighbours = base[:300] + rng.uniform(0.1, 0.26, (300, 1)) * l2_normalize(
        rng.normal(size=(300, width))
    )
    dense_cluster = base[300] + 0.14 * l2_normalize(rng.normal(size=(250, width)))
    scaled_copies = base[301] * np.arange(1, 151)[:, None]
    chain = np.linspace(base[302], base[303], 15)
    return rng.permutation(
        np.vstack(
            [base, neighbours, dense_cluster, scaled_copies, base[[304] * 40], chain]
        )
    ).astype(np.float32)


def brute_force_groups(vectors: np.ndarray, labels: np.ndarray) -> Counter:
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels == labels[:, None])
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return Counter(
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    )


def compute_actual_and_expected_groups(
    spark, vectors: np.ndarray, settings: GraphSearch
):
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return group_similar_vectors(
        make_vectors_df(spark, rows), settings
    ), brute_force_groups(vectors, labels)


def test_small_cells_with_full_overlap_match_brute_force(spark):
    actual_df, expected = compute_actual_and_expected_groups(
        spark, make_test_vectors(16), GraphSearch(cell_size=100, guests=30, overlap=4)
    )
    assert collect_row_counts(
        actual_df, *RESULT_COLUMNS
    ) == expected and collect_row_counts(actual_df, "audited_recall").keys() == {(1.0,)}


def test_default_overlap_has_high_recall_and_no_false_positives(spark):
    actual_df, expected = compute_actual_and_expected_groups(
        spark, make_test_vectors(64), GraphSearch(cell_size=400)
    )
    actual_degrees = dict(collect_row_counts(actual_df, "vec_id", "n_links").keys())
    expected_degrees = {row[0]: row[1] for row in expected}
    assert all(
        actual_degrees[vec_id] <= degree for vec_id, degree in expected_degrees.items()
    )
    assert (
        np.mean(
            [
                actual_degrees[vec_id] / degree
                for vec_id, degree in expected_degrees.items()
                if degree
            ]
        )
        >= 0.98
    )


def test_persistently_low_recall_raises(spark):
    angles = np.linspace(0, 0.6, 60)
    with pytest.raises(RuntimeError, match="audited links"):
        compute_actual_and_expected_groups(
            spark,
            np.column_stack([np.cos(angles), np.sin(angles)]),
            GraphSearch(cell_size=40, overlap=0),
        )


def test_invalid_and_unmatched_vectors_remain_isolated(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(2 * invalid_vectors)]
    isolated_rows = [
        *rows,
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 2),
        (8, [1.0, 0.0, 0.0], 1),
    ]
    isolated_rows += [(None, [1.0, 0.0], 1), (9, [-1.0, 0.0], 1)]
    linked_rows = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, 1.0], 1),
        (3, [1e-40, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in isolated_rows] + [
        (vec_id, 3, 1, vec_id == 1) for vec_id, *_ in linked_rows
    ]
    assert collect_row_counts(
        group_similar_vectors(make_vectors_df(spark, isolated_rows + linked_rows)),
        *RESULT_COLUMNS
    ) == Counter(expected)


def test_greedy_search_from_medoid_finds_nearest_neighbour():
    points, queries = np.split(
        l2_normalize(np.random.default_rng(0).normal(size=(900, 24))).astype(
            np.float32
        ),
        [800],
    )
    graph = proximity_graph.build_graph(points, degree=24, beam=32, alpha=1.2)
    candidates = proximity_graph.greedy_search(
        points, graph, proximity_graph.find_medoid(points), queries, beam=32
    )
    assert (candidates == (queries @ points.T).argmax(1)[:, None]).any(1).mean() >= 0.97


def test_robust_prune_drops_candidate_occluded_by_closer_neighbour():
    angles = np.array([0, 0.1, 0.2, -0.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert proximity_graph.robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 4]]), 3, 1.2
    ).tolist() == [[1, 3, 4]]
