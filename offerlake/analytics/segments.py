"""Market segmentation by clustering offers with similar technology stacks."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
)

from offerlake import schemas
from offerlake.analytics.stacks import (
    count_offers_by_stack,
    get_technology_ids,
    with_stacks,
    with_vectors,
)
from offerlake.operators.dimensions import Dimensions, explode_members
from offerlake.operators.silver import Silver
from offerlake.operators.skew import look_up
from offerlake.sources.scratch import materialize
from offerlake.sources.stored_table import StoredTable

SEGMENTS = 12
SEED = 1


def stack_segments(
    silver: Silver,
    dimensions: Dimensions,
    profile_path: str,
    num_segments: int = SEGMENTS,
) -> DataFrame:
    """Assign each offer to a segment and compute its distance from the segment's centroid.

    Writes each segment's size and its share of offers per technology to `profile_path`.
    K-means runs on the distinct stacks, weighted by offer count.
    """
    offers = materialize(
        with_stacks(silver, dimensions).select("offer_id", "technology_ids")
    )
    assignments = materialize(
        _assign_segments(
            materialize(count_offers_by_stack(offers)), dimensions, num_segments
        )
    )
    profiles = StoredTable(offers.sparkSession, profile_path, schemas.SEGMENT_PROFILES)
    profiles.overwrite(_build_segment_profiles(assignments))
    distances = _compute_centroid_distances(assignments, profiles.read())
    return look_up(
        offers, distances, ["technology_ids"], "offers", col("offer_id")
    ).select(
        "offer_id", size("technology_ids").alias("technologies"), "segment", "distance"
    )


def _assign_segments(
    stacks: DataFrame, dimensions: Dimensions, num_segments: int
) -> DataFrame:
    if stacks.isEmpty():
        return stacks.withColumn("segment", lit(0))
    vectors = with_vectors(stacks, get_technology_ids(dimensions))
    kmeans = KMeans(
        k=num_segments,
        seed=SEED,
        featuresCol="vector",
        weightCol="offers",
        predictionCol="segment",
    )
    return kmeans.fit(vectors).transform(vectors).drop("vector")


def _build_segment_profiles(assignments: DataFrame) -> DataFrame:
    sizes = assignments.groupBy("segment").agg(F.sum("offers").alias("segment_offers"))
    return (
        explode_members(assignments, "technology")
        .groupBy("segment", "d_technology_id")
        .agg(F.sum("offers").alias("offers"))
        .join(sizes, "segment")
        .withColumn("share", expr("offers / segment_offers"))
    )


def _compute_centroid_distances(
    assignments: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute each stack's Euclidean distance from its segment's centroid.

    The profile shares form the centroid and cover every technology in the segment's stacks.
    """
    centroids = profiles.groupBy("segment").agg(
        sort_array(collect_list(struct("d_technology_id", "share"))).alias("mean")
    )

    def add_squared_diff(acc: Column, entry: Column) -> Column:
        coordinate = array_contains("technology_ids", entry["d_technology_id"]).cast(
            "int"
        )
        return acc + (coordinate - entry["share"]) ** 2

    squared_distance = aggregate("mean", lit(0.0), add_squared_diff)
    return assignments.join(centroids, "segment").select(
        "technology_ids", "offers", "segment", sqrt(squared_distance).alias("distance")
    )
