"""Small test cases with hand-computed expected results, independent of the queries' SQL."""

from offerlake.analytics import market, pay, technologies
from offerlake.analytics.requirements import named_technologies
from offerlake.operators import checks, facts, findings
from offerlake.operators.dimensions import Dimensions
from offerlake.plans.dashboard import publish_dashboard
from offerlake.plans.dictionaries import extend_calendar
from offerlake.plans.gold import publish_facts, run_quality_gate
from tests.builders import (
    ID,
    day,
    make_evening_timestamp,
    mention,
    add_sequential_ids,
    offer,
    salary,
)
from tests.support import rows


def test_pay_gap_is_median_of_per_offer_ratios(build):
    def make_uop_salary(offer_id, amount):
        return salary(offer_id, amount, contract_type="UoP")

    salaries = [
        *(
            salary(1, 50, 150, period="HOURLY"),
            salary(1, 20_000),
            make_uop_salary(1, 12_000),
        ),
        *(salary(2, 10_000), make_uop_salary(2, 10_000), make_uop_salary(2, 0)),
        *(salary(3, 9_000, currency="EUR"), make_uop_salary(3, 9_000)),
    ]
    silver = build.silver([offer(1), offer(2), offer(3)], salaries=salaries)
    assert rows(pay.contract_pay_gap(silver)) == [
        (2026, 1, "pracuj", 2, 14_000, 11_000, 1.25)
    ]


def test_technologies_are_ranked_by_offer_count_with_previous_month_share(
    build, dimensions
):
    offers = [offer(1, -1), offer(2, -1), *(offer(n) for n in (3, 4, 5, 6))]
    mentions = [
        mention(1, "SQL"),
        mention(3, "MySQL"),
        mention(3, "sql"),
        mention(4, "Python"),
    ]
    assert rows(
        technologies.technology_ranking(build.silver(offers, mentions), dimensions)
    ) == [
        (2025, 12, ID["Backend"], ID["SQL"], 1, 1, 0.5, None),
        (2026, 1, ID["Backend"], ID["Python"], 1, 1, 0.25, 0.0),
        (2026, 1, ID["Backend"], ID["SQL"], 2, 1, 0.25, 0.5),
    ]


def test_subtotals_count_offer_with_multiple_levels_once(build):
    null_fields = {"modes": None, "contracts": [None]}
    offers = [
        offer(1, levels=["Mid", "Mid", "Guru"], **null_fields),
        offer(2, **null_fields),
        offer(3, None),
    ]
    assert rows(market.offer_subtotals(build.table("silver_offers", offers))) == [
        (month, level, "ALL", "ALL", count)
        for month in ("2026-01", "ALL")
        for level, count in (("ALL", 2), ("Guru", 1), ("Mid", 2))
    ]


def test_top_employers_ignores_case_and_breaks_ties_by_name(build):
    names = ["Zeta", " ZETA ", "Beta", "Alfa", "N/A", None]
    offers = [offer(offer_id, company_name=name) for offer_id, name in enumerate(names)]
    silver = build.silver(
        offers, salaries=[salary(0, 1), salary(0, 2), salary(2, None)]
    )
    assert rows(market.top_employers(silver).drop("year", "month", "portal")) == [
        ("alfa", 2, 1, 0.25, 0.0),
        ("beta", 3, 1, 0.25, 0.0),
        ("zeta", 1, 2, 0.5, 0.5),
    ]


def test_rolling_mode_share_uses_seven_day_window(build):
    offers = [offer(1, 0, modes=["Remote", "Remote"]), offer(2, 1), offer(3, 9)]
    shares_df = market.rolling_mode_share(build.table("silver_offers", offers))
    remote_rows = rows(shares_df.where("mode_name = 'Remote'"))
    expected = [(1, 1, 1.0), *[(0, 1, 0.5)] * 6, (0, 0, 0.0), (0, 0, None), (0, 0, 0.0)]
    assert [row[3:] for row in remote_rows] == expected


def test_pattern_coverage_counts_mentions_spellings_and_overlaps(build, dimensions):
    names = ["SQL", "SQL", "sql", "PostgreSQL", "Python 3", None]
    offers = [offer(1, locations=[{"city": " Łódź "}])]
    silver = build.silver(offers, [mention(9, name) for name in names])
    coverage_df = findings.get_pattern_coverage(silver, dimensions).drop(
        "member_id", "dim_name"
    )
    assert rows(coverage_df.where("mentions > 0 OR pattern = 'java'")) == [
        ("%postgres%", 1, 1, 1),
        ("%python%", 1, 1, 0),
        ("%sql%", 4, 3, 1),
        ("java", 0, 0, 0),
        ("lodz%", 1, 1, 0),
        ("python 3%", 1, 1, 0),
    ]


def test_missing_fields_applies_portal_specific_rules(build):
    padded_record = {"title": " N/A", "employer": "x"}
    raw_tables = {
        **build.raw("pracuj", {"title": "n/a", "employer": " "}, padded_record),
        **build.raw("joinit", {"title": "n/a", "employer": "x"}),
        **build.raw(
            "nofluff", {"job_title": "x", "employer": "x", "specialization": ["n/A"]}
        ),
    }
    assert rows(
        findings.missing_fields(raw_tables), "portal", "raw_id", "missing_columns"
    ) == [
        ("joinit", 1, "specialization"),
        ("nofluff", 1, "specialization, job_level"),
        ("pracuj", 1, "title, employer"),
    ]


def test_duplicates_require_same_portal_date_and_id(build):
    empty_id_record = {"offer_id": ""}
    raw_tables = build.raw(
        "pracuj",
        empty_id_record,
        empty_id_record,
        {},
        {"loaded_at": make_evening_timestamp(1)},
    ) | build.raw("joinit", {})
    assert rows(findings.duplicate_offers(raw_tables)) == [("pracuj", day(0), "", 2)]

    offer_keys = [
        (0, ""),
        (0, ""),
        (1, ""),
        (0, None),
        (0, None),
        (None, "a"),
        (None, "a"),
    ]
    offers = [
        offer(offer_id, day_offset, source_offer_id=source_id)
        for offer_id, (day_offset, source_id) in enumerate(offer_keys)
    ]
    duplicates_df = checks.find_duplicate_offers(build.table("silver_offers", offers))
    assert rows(duplicates_df, "offer_id", "copies") == [(0, 2), (1, 2)]


def test_unmatched_names_are_counted_without_normalization_and_ranked(
    build, dimensions
):
    benefit_names = ["Sport", "kawa", "kawa", "Kawa", "Auto", None]
    offers = [
        offer(1, benefits=benefit_names, specs=["QA", "qa", "AI"]),
        offer(2, None, benefits=["Auto"], specs=[None]),
    ]
    silver = build.silver(
        offers, [mention(1, "Java"), mention(1, "Java "), mention(9, "Zig")]
    )
    unmatched_df = findings.unmatched_benefits(silver, dimensions)
    assert rows(
        findings.with_day_rank(unmatched_df, "benefit_name").drop("offer_date")
    ) == [
        ("Auto", 1, 2),
        ("Kawa", 1, 3),
        ("kawa", 2, 1),
    ]
    assert rows(findings.unmatched_technologies(silver, dimensions)) == [
        (day(0), "Java ", 1)
    ]
    assert rows(findings.unmatched_specs(silver.offers, dimensions)) == [
        (1, day(0), "AI, qa")
    ]


def test_unknown_labels_reports_nulls_only_for_levels(build, dimensions):
    invalid_offer = offer(
        1,
        levels=[None],
        contracts=[None, "b2b", "b2b"],
        modes=[None, "Biuro", "remote"],
    )
    unknown_df = findings.unknown_labels(
        build.table("silver_offers", [invalid_offer, offer(2)]), dimensions
    )
    assert rows(unknown_df, "label_kind", "label") == [
        ("contract", "b2b"),
        ("contract", "b2b"),
        ("level", None),
        ("mode", "remote"),
    ]


def test_salary_is_incomplete_only_for_missing_field_or_unknown_contract(
    build, dimensions
):
    salaries = [
        salary(1, 0, currency="EUR"),
        salary(1, 1, period=None),
        salary(1, 1, contract_type="Any"),
        salary(9, None),
    ]
    incomplete_df = findings.incomplete_salaries(
        build.silver([offer(1, None)], [], salaries), dimensions
    )
    assert rows(incomplete_df, "salary_id") == [(2,), (3,)]


def test_each_foreign_key_violation_is_reported(build, dimensions):
    offers = [offer(1), offer(2, portal="Pracuj", bronze_file_id=7)]
    silver = build.silver(offers, [mention(1, "a"), mention(9, "a")], [salary(8, 1)])
    assert rows(checks.find_orphan_rows(silver, build.audit({}), dimensions)) == [
        ("offers", "relationships_bronze_file_id", 2),
        ("offers", "relationships_portal", 2),
        ("salaries", "relationships_offer_id", 1),
        ("technologies", "relationships_offer_id", 2),
    ]


def test_bridge_has_one_row_per_offer_and_member(build, dimensions):
    array_fields = {
        "specs": ["QA"],
        "benefits": ["Multisport"],
        "locations": [{"city": "WARSAW"}],
    }
    silver = build.silver(
        [offer(1, **array_fields)], [mention(1, "PostgreSQL"), mention(1, "SQL")]
    )
    member_names = [
        name
        for (name,) in rows(
            facts.build_offer_member_bridge(silver, dimensions), "member_name"
        )
    ]
    assert (
        member_names
        == "B2B Hybrydowo Mid Other PostgreSQL SQL Sport Testing Warszawa".split()
    )


def test_failure_rows_store_bad_values_until_date_passes_quality_gate(build, warehouse):
    invalid_offer = offer(5, modes=[" x", " x"], requirements=[None])
    run_quality_gate(
        warehouse,
        build.silver([invalid_offer], [], [salary(5, 1), salary(5, 1, currency="Eur")]),
    )
    assert rows(warehouse.failure_rows.read(), "test_name", "row_id", "bad_value") == [
        ("accepted_values_currency", "2", "Eur"),
        *[("accepted_values_mode_name", "5", " x")] * 2,
        ("not_null_requirement_text", "5", None),
        ("not_null_requirement_type_id", "5", None),
    ]
    run_quality_gate(warehouse, build.silver([offer(5)]))
    assert warehouse.failure_rows.read().isEmpty()


def test_technologies_in_requirements_match_whole_words_only(build):
    names = ["C", "C++", "SQL", ".NET", "React", "React Native", "Ż", ""]
    members = (
        {"dim_name": "technology", "member_name": name, "like_patterns": [name.lower()]}
        for name in names
    )
    dimensions = Dimensions(
        build.table("dim_members", add_sequential_ids("member_id", members, 0))
    )
    texts_and_types = [
        ("c++, C++ i MySQL", 2),
        ("REACT Native (.net)", 1),
        ("React, ASP.NET, już 𝐀c", None),
    ]
    requirements = [
        {"requirement_text": text, "requirement_type_id": type_id}
        for text, type_id in texts_and_types
    ]
    silver = build.silver(
        [offer(1, None, requirements=[*requirements, None])], [mention(1, "React", 2)]
    )
    assert [
        (names[row[2]], *row[3:])
        for row in rows(named_technologies(silver, dimensions))
    ] == [
        ("C++", 1, False, False),
        (".NET", 1, True, False),
        ("React", 2, True, True),
        ("React Native", 1, True, False),
    ]


def test_dashboard_compares_with_previous_calendar_month(build, dimensions, warehouse):
    offers = [offer(1, -1), offer(2), offer(3), offer(4, 59)]
    silver = build.silver(offers, salaries=[salary(1, 100, 300), salary(2, 200, 400)])
    warehouse.members.append(dimensions.members)
    extend_calendar(warehouse, silver.offers)
    publish_facts(
        warehouse, silver, dimensions, names=["month_offers", "month_salaries"]
    )
    publish_dashboard(warehouse)
    columns = (
        "year",
        "month",
        "mode_name",
        "total_offers",
        "salary_rows",
        "offers_ratio",
        "pay_ratio",
    )
    assert rows(warehouse.dashboard.read(), *columns) == [
        (2025, 12, "Hybrydowo", 1, 1, None, None),
        (2026, 1, "Hybrydowo", 2, 1, 2.0, 1.5),
        (2026, 3, "Hybrydowo", 1, 0, None, None),
    ]
