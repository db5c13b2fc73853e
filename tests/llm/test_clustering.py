"""Centroid clustering against plain k-means on small made-up vectors."""

import hashlib

import numpy as np
import pytest

from railyard.llm import clustering


def plain_kmeans(ids, vectors, k, rounds, seed):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), vectors[i].tolist()))
    centroids = vectors[order[:k]].copy()
    nearest = lambda: ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(rounds):
        cluster = nearest().argmin(axis=1)
        for c in set(cluster.tolist()):
            mine = vectors[cluster == c]
            centroids[c] = [int(total) // len(mine) for total in mine.sum(axis=0)]
    distances = nearest()
    cluster = distances.argmin(axis=1)
    distance = distances.min(axis=1)
    return [(i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), centroids[c].tolist())
            for i, c, d in zip(ids, cluster, distance)]


@pytest.fixture(scope="module")
def vectors():
    """Seven separate groups, one vector that is a third of all rows, and scattered ones."""
    rng = np.random.default_rng(11)
    centres = rng.integers(-900, 900, (7, 6))
    groups = [c + rng.integers(-40, 40, (80, 6)) for c in centres]
    return np.concatenate([*groups, np.tile(centres[0], (400, 1)), rng.integers(-900, 900, (150, 6))])


@pytest.mark.parametrize("k,rounds", [(8, 10), (3, 2), (1, 0)])
def test_clusters_equal_plain_kmeans(spark, vectors, monkeypatch, k, rounds):
    monkeypatch.setattr(clustering, "BLOCK", 32)
    rows = [(i, v.tolist(), 0, "mine") for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (9999, None, 0, "")], "vec_id long, vector array<long>, cluster int, place string")
    got = clustering.cluster_vectors(table.repartition(6), k, rounds).collect()
    assert sorted(map(tuple, got)) == plain_kmeans(range(len(vectors)), vectors, k, rounds, 3)


def test_boxes_rule_out_only_far_centroids(vectors):
    rng = np.random.default_rng(2)
    for _ in range(200):
        block = vectors[rng.integers(0, len(vectors)) :][:20]
        centroids = vectors[rng.integers(0, len(vectors), 8)]
        possible = clustering.possible_centroids(block.min(axis=0), block.max(axis=0), centroids)
        distances = ((block[:, None] - centroids) ** 2).sum(axis=2)
        assert set(np.nonzero(distances == distances.min(axis=1)[:, None])[1]) <= set(possible)
    block = vectors[:80]
    assert len(clustering.possible_centroids(block.min(axis=0), block.max(axis=0), vectors[[0, 100, 200, 300]])) == 1


def test_neighbours_on_the_curve_are_neighbours_in_space():
    # All cells of a 4 x 4 x 4 grid, in the curve's order, differ from the next by one step in one direction.
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), axis=-1).reshape(-1, 3)
    places = clustering.curve_places(cells, np.full(3, 2), np.ones(3))
    assert len(set(places)) == 64
    path = cells[np.argsort(np.array([int.from_bytes(p, "big") for p in places]))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, vector array<long>"
    assert clustering.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [5, 5]), (1, [5, 5]), (None, [7, 9])]
    got = clustering.cluster_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]
