"""K-means with integer arithmetic, so results do not depend on how the rows are partitioned.

Vectors are never shuffled. In each iteration, a task assigns its vectors to their nearest centroids
and emits one partial sum per centroid, so skewed cluster sizes add no cost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    every,
    floor,
    forall,
    isnotnull,
    lit,
    sha2,
    transform,
    when,
)

from offerlake.functions.lists import with_pushdown_barrier, literal_list
from offerlake.llm.nearest_centroid import (
    CentroidSearch,
    select_safe_dtype,
    max_abs_value,
)
from offerlake.sources.scratch import materialize

Centroids = list[list[int]]

_WIDE_SQL = "decimal(38,0)"
_WIDE_ARROW = pa.decimal128(38, 0)


@dataclass(frozen=True)
class ClusteringResult:
    """The final `centroids`, ordered by cluster id, and the cluster `assignments`.

    `assignments` has one row per vector: `vec_id`, `cluster`, the squared `distance` to its
    centroid, and the sum of those distances per cluster (`cluster_inertia`) and overall (`inertia`).
    """

    centroids: Centroids
    assignments: DataFrame


@dataclass(frozen=True)
class KMeansClustering:
    """Lloyd's algorithm on embeddings whose components are quantized to floor(`scale` * x)."""

    clusters: int = 8
    dimensions: int = 64
    rounds: int = 10
    scale: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.clusters, self.dimensions, self.scale) < 1 or self.rounds < 0:
            raise ValueError(
                "clusters, dimensions and scale must be positive, rounds not negative"
            )

    def fit(self, embeddings: DataFrame) -> ClusteringResult:
        """Cluster all valid rows (`vec_id`, `embedding`).

        The initial centroids are the vectors with the lowest SHA-256 of `<seed>:<vec_id>`. Each
        iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id,
        and updates the centroid of each non-empty cluster to the floor of its mean.

        An embedding is dropped if it is null, has the wrong length, or has a component that is null,
        non-finite or overflows 64 bits after scaling. Distances and sums that overflow 64 bits are
        null, but assignments remain exact. Duplicate rows all count; during initialization, equal
        ids are ordered by vector and null ids sort last. With fewer vectors than `clusters`, each
        becomes a centroid. Other columns are ignored, and empty input gives no centroids or rows.
        """
        vectors = materialize(self.integer_vectors(embeddings))
        centroids = self._first_centroids(vectors)
        for _ in range(self.rounds if centroids else 0):
            prev_centroids = centroids
            centroids = _update_centroids(vectors, centroids)
            if centroids == prev_centroids:
                break
        return ClusteringResult(
            centroids, _with_inertia(materialize(assign(vectors, centroids)))
        )

    def integer_vectors(self, embeddings: DataFrame) -> DataFrame:
        """Quantize valid embeddings into the (`vec_id`, `vector`) rows that `assign` expects."""

        def quantize(component: Column) -> Column:
            value = component.cast("double") * self.scale
            return when(F.abs(value) < 2.0**63, floor(value))

        vector = with_pushdown_barrier(transform("embedding", quantize)).alias("vector")
        is_valid = (F.size("vector") == self.dimensions) & forall("vector", isnotnull)
        return embeddings.select("vec_id", vector).where(is_valid)

    def _first_centroids(self, vectors: DataFrame) -> Centroids:
        id_hash = sha2(concat(lit(f"{self.seed}:"), col("vec_id").cast("string")), 256)
        sorted_vectors = vectors.withColumn("draw", id_hash).orderBy(
            asc_nulls_last("draw"), "vector"
        )
        return [row.vector for row in sorted_vectors.limit(self.clusters).collect()]


def assign(vectors: DataFrame, centroids: Sequence[Sequence[int]]) -> DataFrame:
    """Return the nearest `cluster` and squared `distance` (null on int64 overflow) per `vec_id`."""

    @arrow_udf("struct<cluster:int, distance:long>")
    def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            nearest = CentroidSearch(centroids).nearest(_to_matrix(batch, centroids))
            overflow_mask = nearest.distance >= 2**63
            distance = np.where(overflow_mask, 0, nearest.distance).astype(np.int64)
            columns = [
                pa.array(nearest.cluster),
                pa.array(distance, mask=overflow_mask),
            ]
            yield pa.StructArray.from_arrays(columns, ["cluster", "distance"])

    return vectors.select("vec_id", find_nearest("vector").alias("found")).select(
        "vec_id", "found.*"
    )


def _update_centroids(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Run one k-means iteration and return the updated centroids."""
    search = CentroidSearch(centroids)
    # Each vector is padded with a trailing 1, so the last component sums to the cluster size.
    shape = len(centroids), len(centroids[0]) + 1

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in batches:
            matrix = _to_matrix(batch["vector"], centroids)
            padded = np.pad(matrix, [(0, 0), (0, 1)], constant_values=1)
            sums = np.zeros(
                shape, select_safe_dtype(max_abs_value(padded) * len(padded))
            )
            np.add.at(sums, search.nearest(matrix).cluster, padded.astype(sums.dtype))
            totals += sums.astype(object)
        cluster, dim = np.nonzero(totals)
        decimal_totals = pa.array(map(Decimal, totals[cluster, dim]), _WIDE_ARROW)
        yield pa.record_batch(
            [cluster, dim, decimal_totals], ["cluster", "place", "total"]
        )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_by_cluster, f"cluster long, place long, total {_WIDE_SQL}"
    )
    totals = np.zeros(shape, object)
    for cluster, dim, total in (
        partial_sums.groupBy("cluster", "place").sum("total").collect()
    ):
        totals[cluster, dim] = int(total)
    return [
        [total // size for total in sums] if size else centroid
        for (*sums, size), centroid in zip(totals.tolist(), centroids)
    ]


def _with_inertia(assignments: DataFrame) -> DataFrame:
    total = when(every(isnotnull("distance")), F.sum(col("distance").cast(_WIDE_SQL)))
    # Safe to collect: there is only one row per cluster.
    by_cluster = dict(assignments.groupBy("cluster").agg(total).collect())
    sums = [
        by_cluster.get(cluster_id, 0)
        for cluster_id in range(max(by_cluster, default=0) + 1)
    ]
    sums.append(None if None in sums else sum(map(int, sums)))
    *cluster_inertias, total_inertia = (
        None if value is None or value >= 2**63 else int(value) for value in sums
    )
    return assignments.withColumns(
        {
            "cluster_inertia": literal_list(cluster_inertias, "long")[col("cluster")],
            "inertia": lit(total_inertia).cast("long"),
        }
    )


def _to_matrix(vectors: pa.Array, centroids: Sequence[Sequence[int]]) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, len(centroids[0]))
