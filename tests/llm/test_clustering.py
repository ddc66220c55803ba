import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from offerlake.llm.clustering import KMeansClustering
from offerlake.llm.nearest_centroid import CentroidSearch
from tests.llm.corpora import with_conflicting_columns
from tests.support import sort_rows, rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0],
    [1.0] * 4,
    *([0.0, x, 0.0] for x in (None, math.nan, -math.inf, 1e30)),
]


def nearest(vector, centroids):
    """Return the squared distance and index of the nearest centroid, found by brute force."""
    distances = (
        sum((x - c) ** 2 for x, c in zip(vector, centroid)) for centroid in centroids
    )
    return min(zip(distances, range(len(centroids))))


def brute_force_clusters(embeddings, settings):
    vectors = [
        (vec_id, [math.floor(settings.scale * x) for x in embedding])
        for vec_id, embedding in embeddings
    ]

    def get_sampling_key(vec_id, vector):
        return (
            vec_id is None,
            sha256(f"{settings.seed}:{vec_id}".encode()).hexdigest(),
            vector,
        )

    candidates = sorted(get_sampling_key(*row) for row in vectors)
    centroids = [vector for *_, vector in candidates[: settings.clusters]]
    for _ in range(settings.rounds):
        clusters = [[] for _ in centroids]
        for _, vector in vectors:
            clusters[nearest(vector, centroids)[1]].append(vector)
        means = (
            [sum(column) // len(members) for column in zip(*members)]
            for members in clusters
        )
        centroids = [mean or previous for mean, previous in zip(means, centroids)]
    assignments = [(vec_id, *nearest(vector, centroids)) for vec_id, vector in vectors]
    inertia = Counter()
    for _, distance, cluster in assignments:
        inertia[cluster] += distance
    total_inertia = inertia.total()
    return centroids, sort_rows(
        (
            vec_id,
            cluster,
            *(
                x if x < 2**63 else None
                for x in (distance, inertia[cluster], total_inertia)
            ),
        )
        for vec_id, distance, cluster in assignments
    )


@pytest.mark.parametrize(
    ("spread", "shift"), [(2, 0), (1_000, 0), (3, 2**55), (2**62, 0)]
)
@pytest.mark.parametrize("width", [1, 4, 64])
def test_centroid_search_matches_brute_force(spread, shift, width):
    rng = np.random.default_rng(width)
    vectors, centroids = (
        rng.integers(-spread, spread, (n, width)) + shift for n in (300, 12)
    )
    centroids = [*centroids.tolist(), *centroids[:3].tolist(), vectors[0].tolist()]
    result = CentroidSearch(centroids).nearest(vectors)
    expected = [nearest(vector, centroids) for vector in vectors.tolist()]
    assert list(zip(result.distance.tolist(), result.cluster.tolist())) == expected


@pytest.mark.parametrize("shape", [[1, 1, 1, 1], [1, -1, 1, -1]])
def test_centroid_search_prunes_by_mean_and_deviation(shape):
    centroids = np.outer(np.arange(100) * 1_000, shape)
    vectors = centroids + np.random.default_rng(1).integers(-9, 9, centroids.shape)
    shuffled = np.random.default_rng(2).permutation(centroids).tolist()
    assert CentroidSearch(shuffled).nearest(vectors).measured < 0.1 * len(
        vectors
    ) * len(centroids)


@pytest.mark.parametrize(
    ("settings", "sizes"),
    [
        (KMeansClustering(5, 3, rounds=10, seed=3), [1.0] * 400),
        (KMeansClustering(9, 3, rounds=2, scale=1), [0.7] * 60),
        (KMeansClustering(3, 3, rounds=3), [1.0] * 30 + [1e5] * 5 + [1e15] * 4),
        (KMeansClustering(8, 3), [1.0] * 2),
    ],
)
def test_clusters_match_reference_integer_kmeans(build, settings, sizes):
    rng = random.Random(len(sizes))
    valid_rows = [
        (n, [rng.gauss(0, stddev) for _ in range(3)]) for n, stddev in enumerate(sizes)
    ]
    valid_rows += [valid_rows[0], (0, [0.5, 0.5, 0.5]), (None, [-0.0001, 0.0, 2.0])]
    df = build.frame(
        EMBEDDINGS_SCHEMA, [*valid_rows, *enumerate(INVALID_EMBEDDINGS)]
    ).repartition(5)
    result = settings.fit(with_conflicting_columns(df))
    assert (result.centroids, rows(result.assignments)) == brute_force_clusters(
        valid_rows, settings
    )


def test_empty_or_invalid_input_returns_no_clusters(build):
    for embeddings in ([], enumerate(INVALID_EMBEDDINGS)):
        result = KMeansClustering(dimensions=3).fit(
            build.frame(EMBEDDINGS_SCHEMA, embeddings)
        )
        assert result.centroids == [] and result.assignments.isEmpty()
