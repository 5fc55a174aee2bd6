import math

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm import corpus
from tickvol.frames import create_local_df
from tickvol.llm import neighbours, queries
from tickvol.llm.multi_index import Quantiser
from tickvol.llm.neighbours import (
    SearchSettings,
    exact_neighbours,
    compute_recall,
    nearest_neighbours,
)


def make_vectors_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def brute_force_neighbours(
    matrix: np.ndarray, query_ids: range, k: int = 5
) -> list[tuple]:
    norms, rows = np.linalg.norm(matrix, axis=1), []
    for query_id in query_ids:
        cosines = (matrix * matrix[query_id]).sum(axis=1) / norms / norms[query_id]
        ranked_ids = [
            n for n in np.argsort(-cosines, kind="stable").tolist() if n != query_id
        ]
        rows += [
            (query_id, rank, n, float(cosines[n]))
            for rank, n in enumerate(ranked_ids[:k], 1)
        ]
    return rows


def test_traverse_yields_all_cells_in_distance_order():
    sample = np.random.default_rng(1).normal(size=(200, 7))
    quantiser = Quantiser.fit(sample, 6)
    centroids = np.array(
        [[*front, *back] for front in quantiser.front for back in quantiser.back]
    )
    for vector, cell in zip(sample[:20], quantiser.cells(sample)):
        expected_order = np.argsort(((centroids - vector) ** 2).sum(axis=1)).tolist()
        assert (
            list(quantiser.traverse(vector)) == expected_order
            and cell == expected_order[0]
        )


def test_clustered_vectors_reach_target_recall_with_few_probes(spark, monkeypatch):
    original_walk_length = neighbours._walk_length
    probe_fractions = []

    def spy_walk_length(layout, *args):
        probe_fractions.append(
            (n_probes := original_walk_length(layout, *args))
            / np.count_nonzero(layout.sizes)
        )
        return n_probes

    monkeypatch.setattr(neighbours, "_walk_length", spy_walk_length)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + rng.normal(
        0, 0.4, (4000, 16)
    )
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    result = nearest_neighbours(
        vectors.where("vec_id % 20 = 0"), vectors, SearchSettings(trial_queries=50)
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(matrix, range(0, 4000, 20))
    }
    assert len(
        expected & {(row.query_id, row.vec_id) for row in result.collect()}
    ) >= 0.9 * len(expected)
    assert probe_fractions[0] < 0.2


def test_splits_skewed_cell_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 30)
    matrix = np.random.default_rng(3).normal(size=(1800, 9))
    matrix[::3] = matrix[0]
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    query_df = vectors.where("vec_id % 20 = 0")
    expected = brute_force_neighbours(matrix, range(0, 1800, 20))
    assert_same_rows(
        nearest_neighbours(query_df, vectors, SearchSettings(recall=1)), expected
    )
    assert_same_rows(exact_neighbours(query_df, vectors), expected)


def test_ignores_invalid_and_duplicate_rows(spark):
    rows = [
        (0, [1e200, 0.0]),
        (1, [3e-200, 4e-200]),
        (1, [5.0, 0.0]),
        *[(2, [0.0, -1.0])] * 2,
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [1.0],
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 3)]
    vectors = corpus.with_conflicting_columns(
        make_vectors_df(spark, rows), "cell", "shard", "rank"
    )
    expected = [(0, 1, 1, 0.6), (0, 2, 2, 0.0), (2, 1, 0, 0.0), (2, 2, 1, -0.8)]
    assert_same_rows(
        nearest_neighbours(vectors.where("vec_id != 1"), vectors), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    assert nearest_neighbours(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows)
    ).isEmpty()


def test_report_reaches_90_percent_recall_on_sample(spark, sample_dir):
    vectors = queries.load(spark, sample_dir, "embeddings")
    exact_df = exact_neighbours(vectors.where("vec_id % 50 = 0"), vectors)
    assert (
        compute_recall(queries.nearest_embeddings(spark, sample_dir), exact_df) >= 0.9
    )
