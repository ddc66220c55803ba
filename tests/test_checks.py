from offerlake import schemas
from offerlake.operators import checks
from offerlake.operators.findings import rejected_offers
from offerlake.operators.silver import Silver
from tests.builders import day, mention, offer, salary
from tests.support import rows

# One invalid input for each blocking data quality check.
CHECK_FAILURE_CASES = [
    ("offers", "not_null_offer_id", {"offer_id": None}),
    ("offers", "not_null_portal", {"portal": None}),
    ("offers", "not_null_bronze_file_id", {"bronze_file_id": None}),
    ("offers", "not_null_source_offer_id", {"source_offer_id": None}),
    ("benefits", "not_null_benefit_name", None),
    ("contracts", "not_null_contract_name", None),
    ("contracts", "accepted_values_contract_name", "Any"),
    ("modes", "not_null_mode_name", None),
    ("modes", "accepted_values_mode_name", "remote"),
    ("schedules", "not_null_schedule_name", None),
    ("schedules", "accepted_values_schedule_name", "Staż "),
    ("specs", "not_null_specialization_name", None),
    ("responsibilities", "not_null_responsibility_text", None),
    ("requirements", "not_null_requirement_text", (None, 1)),
    ("requirements", "not_null_requirement_type_id", ("SQL", None)),
    ("requirements", "accepted_values_requirement_type_id", ("SQL", 3)),
    ("technologies", "not_null_technology_name", mention(0, None)),
    ("technologies", "not_null_requirement_type_id", mention(0, "SQL", None)),
    ("technologies", "accepted_values_requirement_type_id", mention(0, "SQL", 0)),
    ("salaries", "accepted_values_contract_type", salary(0, 1, contract_type="N/A")),
    ("salaries", "accepted_values_currency", salary(0, 1, currency="EUR")),
    ("salaries", "accepted_values_period", salary(0, 1, period="WEEKLY")),
]


def test_each_invalid_input_fails_only_its_check_and_date(build):
    offers = [
        offer(str(offset), offset)
        | (invalid if table == "offers" else {table: [invalid]})
        for offset, (table, _, invalid) in enumerate(CHECK_FAILURE_CASES)
    ]
    failures = checks.gate_failures(Silver(build.frame(schemas.NESTED_OFFERS, offers)))
    assert rows(failures) == [
        (day(offset), *case[:2], 1) for offset, case in enumerate(CHECK_FAILURE_CASES)
    ]


def test_non_blocking_anomalies_pass_quality_gate(build):
    offers = [
        offer(
            1,
            contracts=["UMOWA O STAŻ", "n/a"],
            levels=[None],
            modes=None,
            source_offer_id="",
        ),
        offer(2, None, modes=["anything"]),
    ]
    salaries = [
        salary(1, None, currency="pln", period=None),
        salary(9, 1, currency="EUR"),
    ]
    assert checks.gate_failures(
        build.silver(offers, [mention(9, None)], salaries)
    ).isEmpty()


def test_duplicate_offer_id_fails_quality_gate(build):
    failures = checks.gate_failures(build.silver([offer(1), offer(1), offer(2)]))
    assert rows(failures) == [(day(0), "offers", "unique_offer_id", 2)]


def test_known_portal_data_gaps_do_not_reject_offers(build, dimensions):
    offers = [
        offer(1, portal="protocol", specs=["Art"]),
        offer(2, portal="pracuj", specs=None),
        offer(3, portal="pracuj", specs=["Art"]),
        offer(4, portal="joinit", contracts=[]),
        offer(5, portal="nofluff", contracts=[]),
        offer(6, portal="nofluff", contracts=[]),
    ]
    rejected_df = rejected_offers(
        build.silver(offers, salaries=[salary(6, 1)] * 2), dimensions
    )
    assert rows(rejected_df, "offer_id", "missing_spec", "missing_contract") == [
        (3, True, False),
        (6, False, True),
    ]
