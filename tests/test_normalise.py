import pytest

from offerlake.functions.text import piece
from offerlake.operators import normalise
from offerlake.operators.audit import get_accepted_loads
from tests.builders import make_evening_timestamp
from tests.support import sort_rows, rows

CASES = [
    (
        "levels",
        "pracuj",
        {"employment_type": "starszy specjalista, senior,"},
        ["Senior", "Senior"],
    ),
    ("levels", "nofluff", {"job_level": "Mid, Senior"}, ["Senior"]),
    (
        "levels",
        "protocol",
        {"offer_level": "team manager • assistant manager • Guru • N/A"},
        ["Lead", "Trainee", "guru"],
    ),
    (
        "modes",
        "pracuj",
        {"job_modes": "home office work, remote"},
        ["Remote", "Office"],
    ),
    ("modes", "pracuj", {"job_modes": "  "}, []),
    (
        "modes",
        "nofluff",
        {"job_modes": "Hybrydowo", "job_modes_2": "Praca zdalna"},
        ["Remote"],
    ),
    (
        "modes",
        "protocol",
        {"offer_modes": "home office • Elastyczna"},
        ["Office", "elastyczna"],
    ),
    (
        "contracts",
        "joinit",
        {"job_contract": "B2B, Permanent, Any, b2b"},
        ["B2B", "UoP"],
    ),
    ("contracts", "pracuj", {"job_contract": "N/A"}, ["n/a"]),
    ("contracts", "nofluff", {"salary_info": ["bezpłatny (UoP)"]}, []),
    (
        "contracts",
        "protocol",
        {"salary_info": [("brak", "umowa o pracę"), ("1", "n/a")]},
        ["UoP"],
    ),
    (
        "schedules",
        "pracuj",
        {"job_schedule": "PEŁNY etat, dodatkowa, weekendy"},
        ["Pełny etat", "Praca tymczasowa"],
    ),
    (
        "specs",
        "pracuj",
        {"specialization": "Data &amp; BI, R&D, N/A"},
        ["Data", "BI", "R&D"],
    ),
    (
        "specs",
        "nofluff",
        {"specialization": [" Data", "Data", " N/A", None]},
        [" Data", "Data"],
    ),
    (
        "benefits",
        "nofluff",
        {"benefits": [" Sport", "Sport", "Sport\t"]},
        ["Sport", "Sport\t"],
    ),
    (
        "locations",
        "pracuj",
        {
            "employer_address": "Company location: Prosta 1, Wola, Warszawa (gmina) (mazowieckie)"
        },
        [("Warszawa", "mazowieckie", "PL")],
    ),
    (
        "locations",
        "nofluff",
        {
            "employer_address": [
                "Kraków, Dębniki\nPolska",
                "Łódź, Piotrkowska 1",
                "Polska",
                None,
            ]
        },
        [("Kraków", None, "PL")],
    ),
    (
        "locations",
        "joinit",
        {"location_city": " Brno", "location_country": "cz"},
        [("Brno", None, "CZ")],
    ),
    (
        "technologies",
        "protocol",
        {"tech_required": ["SQL", "sql", "SQL "], "tech_optional": ["SQL"]},
        [("SQL", 1), ("sql", 1), ("SQL", 2)],
    ),
    (
        "requirements",
        "nofluff",
        {"requirements_expected": ["• SQL", "SQL", "•", "N/A"]},
        [("SQL", 1), ("SQL", 1), ("", 1)],
    ),
]


@pytest.mark.parametrize("kind, portal, record, expected", CASES)
def test_extracts_attributes(build, kind, portal, record, expected):
    actual_df = normalise.extract_attribute_rows(build.raw(portal, record), kind).drop(
        "portal", "raw_id"
    )
    assert rows(actual_df) == sort_rows(
        row if isinstance(row, tuple) else (row,) for row in expected
    )


def test_strips_portal_specific_formatting_from_titles(build, dimensions):
    raw = build.raw("joinit", {"title": "R&amp;D Inżynier 🚀"})
    raw |= build.raw(
        "nofluff", {"source_file_id": 2, "job_title": "Tester - (100% Remote)"}
    )
    loads_df = get_accepted_loads(
        build.audit({"portal": "joinit"}, {"portal": "nofluff"})
    )
    headers_df = normalise.build_offer_headers(
        normalise.get_accepted_rows(raw, loads_df), dimensions
    )
    assert rows(headers_df, "title") == [("R&D Inżynier ",), ("Tester",)]


def test_accepts_only_dated_successful_loads_from_same_portal(build):
    audit_df = build.audit(
        {},
        {"status": "PARTIAL"},
        {"status": "ERROR"},
        {"file_date": None},
        {"portal": "joinit"},
    )
    raw = build.raw("pracuj", *({"source_file_id": file_id} for file_id in range(1, 7)))
    staged_df = normalise.staged_offers(
        normalise.get_accepted_rows(raw, get_accepted_loads(audit_df))
    )
    assert rows(staged_df, "bronze_file_id") == [(1,), (2,)]


def test_rows_with_duplicate_id_keep_separate_attributes_and_keys(build):
    raw = build.raw(
        "pracuj", {"employment_type": "junior"}, {"employment_type": "senior"}
    )
    accepted = normalise.get_accepted_rows(raw, get_accepted_loads(build.audit({})))
    offers_df = normalise.build_nested_offers(accepted, make_evening_timestamp(0))
    assert rows(offers_df, "offer_id", "source_offer_id", "levels", "salaries") == [
        ("pracuj:1:1", "a", ["Junior"], []),
        ("pracuj:1:2", "a", ["Senior"], []),
    ]


def test_piece_matches_python_split(build):
    texts = ["", "a", "a - b", "a - - b - c", " - ", "a\n - b\n", "a -  - c - d"]
    actual_df = build.frame("t string", [(text,) for text in texts]).select(
        "t", *(piece("t", " - ", position) for position in (1, 2, 3))
    )
    assert rows(actual_df) == sorted(
        (text, *(text.split(" - ") + ["", ""])[:3]) for text in texts
    )
