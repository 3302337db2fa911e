import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewmart.llm.neighbours import (
    adaptive_scan,
    build_index,
    search,
    filter_valid_vectors,
)
from tests.llm.brute_force import find_nearest_neighbours
from tests.llm.corpora import with_conflicting_columns


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return filter_valid_vectors(
        with_conflicting_columns(df).withColumn("id", F.lit("mine"))
    )


def collect_ranked_neighbours(result_df) -> dict[int, list]:
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def test_adaptive_scan_prunes_distant_candidates_early_and_keeps_nearest():
    points = np.random.default_rng(0).normal(size=(2050, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    queries, candidates = points[:50], points[50:]
    exact_distances = 2 - 2 * queries @ candidates.T
    bounds = np.sort(exact_distances, axis=1)[:, 9]
    query_idx, candidate_idx, distances = adaptive_scan(
        queries, bounds, np.hsplit(candidates, 4), 3.5
    )
    assert distances == pytest.approx(
        exact_distances[query_idx, candidate_idx], abs=1e-5
    )
    assert 495 <= len(query_idx) <= 505
    half_scan_matches, *_ = adaptive_scan(
        queries, bounds / 2, np.hsplit(candidates, 4)[:2], 3.5
    )
    assert len(half_scan_matches) < 0.05 * exact_distances.size


@pytest.mark.parametrize("spread", [0.3, 100])
def test_recall_against_brute_force_with_and_without_clusters(spark, spread):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 40))[rng.integers(30, size=3000)]
    points += spread * rng.normal(size=points.shape)
    vectors_df = create_vectors_df(spark, list(enumerate(points.tolist())))
    actual = collect_ranked_neighbours(
        search(build_index(vectors_df), vectors_df.filter("id % 5 = 0"), k=5)
    )

    expected = find_nearest_neighbours(dict(enumerate(points)), range(0, 3000, 5), 5)
    assert {len(neighbours) for neighbours in actual.values()} == {
        5
    } and actual.keys() == expected.keys()
    hits = sum(
        len(dict(actual[query_id]).keys() & dict(expected[query_id]).keys())
        for query_id in expected
    )
    assert hits >= 0.93 * 5 * len(expected)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    for query_id, neighbours in actual.items():
        exact_scores = sorted(
            (unit_vectors[query_id] @ unit_vectors[vec_id] for vec_id, _ in neighbours),
            reverse=True,
        )
        assert [score for _, score in neighbours] == pytest.approx(
            exact_scores, abs=1e-14
        )


def test_splits_duplicate_vectors_into_blocks_and_breaks_ties_by_lowest_id(spark):
    points = np.random.default_rng(2).normal(size=(600, 20))
    points[::2] = points[0]
    vectors_df = create_vectors_df(spark, list(enumerate(points.tolist())))
    index = build_index(vectors_df, block_rows=32)
    block_sizes = [size for (size,) in index.blocks.select(F.size("ids")).collect()]
    assert sum(block_sizes) == 600 and max(block_sizes) < 64
    actual = collect_ranked_neighbours(
        search(index, vectors_df.filter("id % 2 = 0"), k=3)
    )
    assert len(actual) == 300
    for query_id, neighbours in actual.items():
        assert (
            list(dict(neighbours))
            == [vec_id for vec_id in (0, 2, 4, 6) if vec_id != query_id][:3]
        )


def test_excludes_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e200, 1e200]),
        (3, [-1e-200, 0.0]),
        (3, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    actual = collect_ranked_neighbours(
        search(build_index(vectors_df), vectors_df, k=5, probes=1)
    )
    neighbour_ids = {
        query_id: list(dict(neighbours)) for query_id, neighbours in actual.items()
    }
    assert neighbour_ids == {1: [2, 3], 2: [1, 3], 3: [2, 1]}
    assert dict(actual[1]) == pytest.approx({2: math.sqrt(0.5), 3: -1})


def test_empty_input_returns_no_rows(spark):
    vectors_df = create_vectors_df(spark, [])
    assert search(build_index(vectors_df), vectors_df).collect() == []
