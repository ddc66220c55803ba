import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from offerlake.operators.skew import join_salted, look_up
from tests.support import rows


@pytest.fixture(scope="module")
def facts(spark):
    """Return 4,000 rows, half sharing one hot key, with AQE and auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id != 1 THEN id % 200 END AS key"
    return session.range(4000, numPartitions=8).selectExpr("id", key_expr)


def get_max_partition_rows(df):
    partition_counts = df.groupBy(spark_partition_id()).agg(F.count("*").alias("n"))
    return max(n for (n,) in rows(partition_counts, "n"))


@pytest.mark.parametrize("hot_keys", [2, 1000])
def test_lookup_matches_left_join_and_reduces_skew(facts, hot_keys):
    lookup_df = facts.where("key < 150").groupBy("key").count()

    joined_df = look_up(facts, lookup_df, ["key"], "count", col("id"), hot_keys)
    assert rows(joined_df) == rows(
        facts.join(lookup_df, "key", "left"), *joined_df.columns
    )
    assert get_max_partition_rows(joined_df.where("count > 0")) < 800


def test_lookup_handles_uniform_keys_without_top_k_sort(facts):
    uniform_df = facts.where("key != 7")
    lookup_df = uniform_df.groupBy("key").count()

    joined_df = look_up(uniform_df, lookup_df, ["key"], "count", col("id"), hot_keys=5)
    assert rows(joined_df) == rows(
        uniform_df.join(lookup_df, "key"), *joined_df.columns
    )
    assert (
        "TakeOrdered" not in joined_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "sizing", [{"rows_per_salt": 25}, {"rows_per_salt": 1, "hot_keys": 150}]
)
def test_salted_join_matches_unsalted_join_and_reduces_skew(facts, how, sizing):
    lookup_df = facts.sparkSession.range(300).selectExpr(
        "id % 150 AS key", "id AS entry"
    )

    joined_df = join_salted(
        facts, lookup_df, facts.groupBy("key").count(), col("id"), how, **sizing
    )
    assert rows(joined_df) == rows(
        facts.join(lookup_df, "key", how), *joined_df.columns
    )
    assert get_max_partition_rows(joined_df) < 1600


@pytest.mark.parametrize("count", ["0", "NULL", "key * 10"])
def test_salted_join_preserves_rows_with_inaccurate_key_counts(facts, count):
    lookup_df = facts.select("key").distinct()
    key_counts = lookup_df.selectExpr("key", f"bigint({count}) AS count").where(
        "key > 5"
    )

    joined_df = join_salted(facts, lookup_df, key_counts, col("id"), rows_per_salt=25)
    assert rows(joined_df, "id") == rows(facts.dropna(), "id")
