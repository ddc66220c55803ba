from collections import Counter

from pyspark.sql.functions import spark_partition_id

from offerlake.analytics.pay import salary_outliers
from offerlake.operators import facts
from tests.builders import ID, mention, offer, salary
from tests.support import rows

SALARY_COLUMNS = "salary_min_median", "salary_max_median", "offer_count"


def test_offer_is_counted_once_per_dimension_combination(build, dimensions):
    multivalued_offer = offer(
        1,
        levels=["Mid", "Senior", "Mid", "guru"],
        modes=["Remote", "Hybrid", "Biuro"],
        contracts=["B2B", "UoP"],
        locations=[{"city": " ŁÓDŹ"}, {"city": "Lodz"}, None],
    )
    silver = build.silver(
        [
            multivalued_offer,
            offer(2, None),
            offer(3, contracts=None),
            offer(4, specs=["Art"]),
        ]
    )
    assert rows(facts.day_offers(silver, dimensions), "total_offers") == [(1,)] * 8
    offers_by_city = facts.day_offers_loc(silver, dimensions)
    assert rows(offers_by_city, "d_location_id", "d_mode_id", "total_offers") == 4 * [
        (ID["Łódź"], ID["Hybrydowo"], 1)
    ]


def test_technology_facts_count_mentions_not_offers(build, dimensions):
    mentions = [
        mention(1, name) for name in ("Python", "Python 3", "PostgreSQL", "Zig", None)
    ]
    silver = build.silver(
        [offer(1)], [*mentions, mention(1, "Java", 0), mention(2, "Java")]
    )
    assert rows(
        facts.day_technologies(silver, dimensions), "d_technology_id", "total_offers"
    ) == [
        (ID["Python"], 2),
        (ID["SQL"], 1),
        (ID["PostgreSQL"], 1),
    ]


def test_salaries_are_normalised_to_monthly_amounts(build, dimensions):
    amounts = {
        "HOURLY": 100,
        "DAILY": 800,
        "MONTHLY": 16_000,
        "ANNUALLY": 192_000,
        "WEEKLY": 1,
    }
    salaries = [salary(1, amount, period=period) for period, amount in amounts.items()]
    salaries += [
        salary(1, 1, currency="EUR"),
        salary(1, 1, contract_type="Any"),
        salary(1, None, 1),
    ]
    salaries_df = build.silver([], salaries=salaries).child_table("salaries")
    assert (
        rows(facts.monthly_salaries(salaries_df, dimensions), "salary_min_monthly")
        == [(16_000,)] * 4
    )


def test_medians_round_half_to_even(build, dimensions):
    salaries = [salary(1, 10_000, 10_001), salary(1, 10_001, 10_002)]
    # Neither monthly amount is exactly representable as a double, but their mean is exactly 8334.5.
    salaries += [salary(2, amount, period="ANNUALLY") for amount in (100_001, 100_027)]
    silver = build.silver([offer(1), offer(2, 1)], salaries=salaries)
    assert rows(facts.day_salaries(silver, dimensions), *SALARY_COLUMNS) == [
        (8334, 8334, 2),
        (10_000, 10_002, 2),
    ]


def test_rollups_use_unweighted_median_of_medians(build, dimensions):
    salaries = [salary(1, 10_000)] * 3 + [salary(2, 20_000), salary(3, 40_001)]
    silver = build.silver([offer(1), offer(2, 1), offer(3, 31)], salaries=salaries)
    monthly_df = facts.roll_up(facts.day_salaries(silver, dimensions), "month")
    assert rows(monthly_df, "month", *SALARY_COLUMNS) == [
        (1, 15_000, 15_000, 4),
        (2, 40_001, 40_001, 1),
    ]
    assert rows(facts.roll_up(monthly_df, "year"), "year", *SALARY_COLUMNS) == [
        (2026, 27_500, 27_500, 5)
    ]


def test_salary_at_outlier_threshold_is_not_flagged(build):
    amounts = [19_999, 20_000, 100_000, 100_000, 100_000, 500_000, 500_001]
    salaries = [
        salary(1, amount, period="ANNUALLY", contract_type=None) for amount in amounts
    ]
    outliers = salary_outliers(build.silver([offer(1)], salaries=salaries))
    assert rows(outliers, "salary_id", "reason") == [(1, "LOW"), (7, "HIGH")]


def test_bridge_mention_partitions_respect_rows_per_task(build, dimensions):
    ids = range(1_500)
    names = ("SQL", "sql", "PostgreSQL")
    silver = build.silver(
        [offer(offer_id, benefits=["Multisport", "multisport"]) for offer_id in ids],
        [mention(offer_id, name) for offer_id in (*ids, -1, None) for name in names],
    )
    bridge_df = facts.build_offer_member_bridge(silver, dimensions, rows_per_task=300)
    bridge_rows = rows(
        bridge_df.select("offer_id", "member_name", "dim_name", spark_partition_id())
    )
    mention_rows = [row for row in bridge_rows if row[2] in ("technology", "benefit")]
    members = "PostgreSQL", "SQL", "Sport"
    assert [row[:2] for row in mention_rows] == [
        (key, name) for key in ids for name in members
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in mention_rows).values()) <= 300
    )
