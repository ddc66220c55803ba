"""Shared feature engineering for the ML models: time-based split and bag-of-tokens features."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    concat,
    concat_ws,
    datediff,
    isnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    when,
)

from offerlake.functions.text import folded
from offerlake.operators.silver import Silver

TRAIN = "TRAIN"
TEST = "TEST"
UNLABELLED = "UNLABELLED"
# Hold out the most recent days, because a model always scores offers newer than its training data.
TEST_WINDOW_DAYS = 21

NUM_FEATURES = 2**15


def with_split(offers: DataFrame, label_col: str) -> DataFrame:
    """Add `split`: UNLABELLED if the label is null, TEST in the test window, otherwise TRAIN."""
    age = datediff(offers.agg(F.max("offer_date")).scalar(), "offer_date")
    split = (
        when(isnull(label_col), UNLABELLED)
        .when(age < TEST_WINDOW_DAYS, TEST)
        .otherwise(TRAIN)
    )
    return offers.withColumn("split", split)


def with_technology_codes(silver: Silver) -> DataFrame:
    """Add `technology_codes` to the offers. Names are hashed first to bound each set's size."""
    code = pmod(F.hash(folded("technology_name")), lit(NUM_FEATURES))
    code_set = collect_set(code).cast("array<string>").alias("technology_codes")
    mentions = silver.child_table("technologies").where("technology_name IS NOT NULL")
    codes = mentions.groupBy("offer_id").agg(code_set)
    return silver.offers.join(codes, "offer_id", "left")


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving the symbols in names such as C++ and C#."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\d+#]+"), 0)


def tokens(**groups: Column | str) -> Column:
    """Combine array or string columns into one token array, prefixing tokens with their group."""
    prefixed = (
        concat_ws(f"\n{name}=", lit(""), items) for name, items in groups.items()
    )
    return F.split(concat(*prefixed), "\n").alias("tokens")


def build_token_encoder() -> HashingTF:
    """Build an encoder that hashes `tokens` into `features`, avoiding an unbounded vocabulary."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
