from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from rxreach.llm import neighbours, queries
from rxreach.llm.hilbert import hilbert_keys
from rxreach.llm.neighbours import SearchSettings, nearest_neighbours
from rxreach.operators.joins import create_local_table
from tests.support import assert_same_rows


def create_vector_df(spark, rows):
    df = create_local_table(spark, rows, "vec_id long, embedding array<double>")
    conflicting_columns = [
        f"1 AS {name}" for name in ("id", "vector", "score", "rank", "point")
    ]
    return df.selectExpr("*", *conflicting_columns).repartition(3)


def brute_force(rows, query_ids, k=10):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    results = []
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[ids == query_id][0]) ** 2).sum(axis=1))
        nearest = [idx for idx in np.lexsort((ids, distances)) if ids[idx] != query_id][
            :k
        ]
        results += [
            (query_id, rank, int(ids[idx]), float(distances[idx]))
            for rank, idx in enumerate(nearest, 1)
        ]
    return results


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_narrow_windows_achieve_high_recall_on_clustered_data(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", 100)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 4)
    rng = np.random.default_rng(9)
    points = rng.normal(size=(100, 32))[
        rng.integers(100, size=4000)
    ] + 0.15 * rng.normal(size=(4000, 32))
    rows = list(enumerate(points.tolist()))
    vectors = create_vector_df(spark, rows)
    with caplog.at_level("INFO", neighbours.log.name):
        actual = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect()
    assert recall(actual, brute_force(rows, range(0, 4000, 20))) >= 0.93
    assert caplog.records[-1].args[0] < 40


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    rng = np.random.default_rng(10)
    rows = [
        (vec_id, [1e8, 1.0] if vec_id % 3 == 0 else [1e8, 1 + rng.normal()])
        for vec_id in range(300)
    ]
    vectors = create_vector_df(spark, rows + rows[:30])
    actual = nearest_neighbours(
        vectors, vectors.where("vec_id % 10 = 0"), SearchSettings(curves=2), reach=300
    )
    assert_same_rows(actual, brute_force(rows, range(0, 300, 10)))


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [4.0, 4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
        [1.0, 2.0, 3.0],
    ]
    vectors = create_vector_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    assert_same_rows(
        nearest_neighbours(vectors, vectors), brute_force(valid_rows, [1, 2, 3])
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_neighbours_with_fewer_than_two_rows(spark, rows):
    vectors = create_vector_df(spark, rows)
    assert nearest_neighbours(vectors, vectors).collect() == []


def test_recall_on_delivered_embeddings(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet")
    rows = list(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
    )
    actual = queries.embedding_neighbours(spark, f"{data_root}/sf0.1").collect()
    expected = brute_force(rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0])
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
