"""Tests for parsing salary text, with expected values calculated by hand."""

from decimal import Decimal

import pytest

from offerlake.operators.findings import SALARY_FIELDS
from offerlake.operators.normalise import extract_attribute_rows
from tests.support import rows

CASES = {
    "pracuj": [
        (
            ["120,50 zł", "netto / godz. | kontrakt B2B"],
            "B2B|120.5|120.5|PLN|HOURLY|NETTO",
        ),
        (
            ["7 000 – 9 000 zł", "brutto / mies. | umowa o pracę"],
            "UoP|7000|9000|PLN|MONTHLY|BRUTTO",
        ),
        (
            ["1 000 zł", "netto / godz. | Inna umowa "],
            "Inna umowa|1000|1000|PLN||NETTO",
        ),
        (["do uzgodnienia", "gross / mth"], "|||PLN|MONTHLY|BRUTTO"),
        (["0 zł"], "|0|0|PLN||"),
        (["5 zł", "N/A"], None),
        ([" ", "netto"], None),
        ([], None),
        (None, None),
    ],
    "nofluff": [
        (
            ["18 000 – 24 000 PLN (+ VAT) (B2B) miesięcznie"],
            "B2B|18000|24000|PLN|MONTHLY|NETTO",
        ),
        (["900 PLN brutto (UZ) dziennie"], "Umowa zlecenie|900|900|PLN|DAILY|BRUTTO"),
        (["30 000 PLN brutto (UoP) rocznie"], "UoP|30000|30000|PLN|ANNUALLY|BRUTTO"),
        (["999 PLN brutto (UoP) miesięcznie"], "UoP|999|999|PLN||BRUTTO"),
        # Without the " PLN" delimiter, the 2 in B2B is parsed as part of the amount.
        (["5 000 EUR (B2B) miesięcznie"], "B2B|50002|50002|EUR|MONTHLY|NETTO"),
        (["900 – PLN", "n/a"], "|900|900|PLN||BRUTTO"),
        (["900 PLN brutto (UZ) dziennie", "N/A"], None),
        ([" 900 PLN", None, "0 PLN"], None),
    ],
    "joinit": [
        (
            ["9 100.25 - 9 900 PLNGross per month - Permanent"],
            "UoP|9100.25|9900|PLN|MONTHLY|BRUTTO",
        ),
        (["95 PLNNet per hour - B2B"], "B2B|95|95|PLN|HOURLY|NETTO"),
        (["800 PLNNet per day - Any"], "Any|800|800|PLN|DAILY|NETTO"),
        (["95 PLNNet per hour - B2B", "n/a"], None),
        (["0 PLNNet per hour - B2B"], None),
    ],
    "protocol": [
        (
            [("8000 - 11 000 zł / mies.", "kontrakt B2B")],
            "B2B|8000|11000|PLN|MONTHLY|NETTO",
        ),
        (
            [("8000 zł brutto / mies.", "kontrakt B2B")],
            "B2B|8000|8000|PLN|MONTHLY|BRUTTO",
        ),
        # This portal's decimal separator is a dot, so commas are stripped.
        ([("110,50 zł netto / godz.", None)], "|11050|11050|PLN||NETTO"),
        ([("8000 zł", "N/A")], None),
        ([("brak widełek", "umowa o pracę"), None], None),
    ],
}


@pytest.mark.parametrize("portal", CASES)
def test_parses_salary_text(build, portal):
    column = "salary" if portal == "joinit" else "salary_info"
    raw = build.raw(portal, *({column: texts} for texts, _ in CASES[portal]))
    expected = []
    for raw_id, (_, fields) in enumerate(CASES[portal], start=1):
        if fields:
            contract, low, high, *rest = (field or None for field in fields.split("|"))
            expected.append(
                (raw_id, contract, low and Decimal(low), high and Decimal(high), *rest)
            )
    assert (
        rows(extract_attribute_rows(raw, "salaries"), "raw_id", *SALARY_FIELDS)
        == expected
    )
