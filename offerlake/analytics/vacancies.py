"""Entity resolution of offers into vacancies: a job may be reposted or listed on several portals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lag,
)

from offerlake.functions.text import normalize_name
from offerlake.operators.components import connected_components
from offerlake.operators.skew import join_salted, look_up
from offerlake.sources.scratch import materialize

# Offers with the same company and title are the same vacancy if at most this many days apart.
MAX_GAP_DAYS = 7


def vacancy_clusters(offers: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Map each offer to a vacancy, keyed by its lowest offer id, with offer and portal counts.

    A vacancy is a connected component of offers linked by portal and source offer id, or by company,
    title and nearby dates. To avoid pairwise edges, offers are sessionized by company and title,
    and sessions that share a source offer id are then linked to a single hub session.
    """
    sessionized = materialize(_sessionize_offers(offers, max_gap_days))
    source_keys = ["portal", "source_offer_id"]
    with_source_id = sessionized.where("source_offer_id != ''")
    hubs = (
        with_source_id.groupBy(source_keys)
        .agg(
            F.min("run").alias("a"),
            F.max("run").alias("last_run"),
            count("*").alias("offers"),
        )
        .where("a != last_run")
    )
    with_hubs = look_up(with_source_id, hubs, source_keys, "offers", col("offer_id"))
    edges = with_hubs.selectExpr("a", "run AS b")
    components = materialize(connected_components(edges)).withColumnRenamed(
        "node", "run"
    )

    session_sizes = sessionized.groupBy("run").count()
    members = join_salted(
        sessionized, components, session_sizes, col("offer_id"), "left"
    ).selectExpr("offer_id", "portal", "coalesce(component, run) AS component")
    vacancies = members.groupBy("component").agg(
        F.min("offer_id").alias("vacancy_id"),
        count("*").alias("vacancy_offers"),
        count_distinct("portal").cast("int").alias("vacancy_portals"),
    )
    enriched = look_up(
        members, vacancies, ["component"], "vacancy_offers", col("offer_id")
    )
    return enriched.drop("component", "portal")


def _sessionize_offers(offers: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize offers by company, title and date gap; `run` is the session's lowest offer id."""
    match_keys = ["company_key", "title_key"]
    keyed = offers.withColumns(
        {
            "company_key": normalize_name("company_name"),
            "title_key": normalize_name("title"),
        }
    )
    # Pre-aggregate to one row per day to keep window partitions small for frequently posted titles.
    daily_aggs = F.min("offer_id").alias("first_id"), count("*").alias("count")
    daily = materialize(
        keyed.groupBy(*match_keys, "offer_date").agg(*daily_aggs).dropna()
    )
    date_window = Window.partitionBy(match_keys).orderBy("offer_date")
    is_new_session = (
        datediff("offer_date", lag("offer_date").over(date_window)) > max_gap_days
    )
    sessions = (
        daily.withColumn("after_gap", is_new_session)
        .withColumn("gaps", count_if("after_gap").over(date_window))
        .withColumn(
            "run", F.min("first_id").over(Window.partitionBy(*match_keys, "gaps"))
        )
    )
    # Offers with a null company, title or date become singleton sessions and skip the shuffle.
    is_complete = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in [*match_keys, "offer_date"])
    )
    daily_counts = daily.drop("first_id")
    sessionized = join_salted(
        keyed.where(is_complete), sessions, daily_counts, col("offer_id")
    )
    singletons = keyed.where(~is_complete).withColumn("run", col("offer_id"))
    columns = "offer_id", "portal", "source_offer_id", "run"
    return sessionized.select(*columns).union(singletons.select(*columns))
