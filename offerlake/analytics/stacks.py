"""Technology stack helpers. A *stack* is the set of canonical technologies an offer mentions."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, sort_array

from offerlake.operators.dimensions import Dimensions
from offerlake.operators.silver import Silver


def with_stacks(
    silver: Silver, dimensions: Dimensions, how: str = "inner"
) -> DataFrame:
    """Add sorted `technology_ids` to the offers; a "left" join keeps offers that have none.

    Stack size is bounded by the technology dimension, regardless of the number of mentions.
    """
    mentions = silver.child_table("technologies")
    technology_lookup = dimensions.spellings(mentions, "technology_name", "technology")
    stacks = (
        mentions.join(technology_lookup, "technology_name")
        .groupBy("offer_id")
        .agg(sort_array(collect_set("d_technology_id")).alias("technology_ids"))
    )
    return silver.offers.join(stacks, "offer_id", how)


def count_offers_by_stack(offers: DataFrame) -> DataFrame:
    """Return each distinct stack with its offer count in `offers`."""
    return offers.groupBy("technology_ids").agg(count("*").alias("offers"))


def get_technology_ids(dimensions: Dimensions) -> list[int]:
    """Return the sorted technology dimension ids, which define the vector index order."""
    ids = dimensions.ids("technology", "name").select("d_technology_id")
    return sorted(row[0] for row in ids.collect())


def with_vectors(stacks: DataFrame, technology_ids: list[int]) -> DataFrame:
    """Add `vector`, a sparse multi-hot encoding of each stack over the given technology ids."""
    vocabulary = [str(member_id) for member_id in technology_ids] or [""]
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "id_texts", "vector")
    with_string_ids = stacks.withColumn(
        "id_texts", col("technology_ids").cast("array<string>")
    )
    return encoder.transform(with_string_ids).drop("id_texts")
