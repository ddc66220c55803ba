"""Parser for the pracuj portal: comma-separated lists, one address and a two-part salary range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    get,
    lit,
    lower,
    replace,
    split,
    transform,
    trim,
    when,
)

from offerlake.functions import labels
from offerlake.functions.pay_text import EN_DASH, PayFormat
from offerlake.functions.text import (
    MISSING_VALUE,
    before,
    trim_to_null,
    match_first_label,
    extract_last_parenthesized,
    piece,
    split_on,
)
from offerlake.portals.base import (
    STRING_ARRAY,
    TEXT,
    Portal,
    by_requirement_type,
    place,
)

# Portal-specific work mode patterns; unmatched values default to office.
MODE_RULES = {
    labels.REMOTE: ("zdalna", "home office"),
    labels.HYBRID: ("hybryd", "hybrid"),
    labels.MOBILE: ("mobiln", "mobile"),
}

# Portal-specific salary format, e.g. ["14 500 – 19 000 zł", "brutto / mies. | umowa o pracę"].
PAY_FORMAT = PayFormat(
    range_pattern=EN_DASH,
    dash=EN_DASH,
    currency_sign=None,
    decimal_mark=",",
    periods={labels.HOURLY: ("godz", "hr."), labels.MONTHLY: ("mth", "mies")},
    salary_types={labels.NET: ("net",), labels.GROSS: ("brutto", "gross")},
    default_salary_type=None,
    contracts={
        labels.B2B: ("b2b",),
        labels.EMPLOYMENT: ("contra%employm", "umow%pracę"),
        labels.MANDATE: ("zlecenie", "mandate"),
        labels.SUBSTITUTION: ("zastępstwo", "replacem", "substitution"),
        labels.INTERNSHIP: ("staż", "praktyki", "internsh"),
        labels.SPECIFIC_TASK: ("dzieło", "dzielo"),
    },
)

ADDRESS_PREFIX = "Company location: "


class Pracuj(Portal):
    name = "pracuj"
    id_key = "ID"
    fields = {
        "url": TEXT,
        "title": TEXT,
        "employer": TEXT,
        "employer_address": TEXT,
        "job_workplace": TEXT,
        "job_contract": TEXT,
        "job_schedule": TEXT,
        "employment_type": TEXT,
        "job_modes": TEXT,
        "specialization": TEXT,
        "salary_info": STRING_ARRAY,
        "technology_expected": STRING_ARRAY,
        "technology_optional": STRING_ARRAY,
        "responsibilities": STRING_ARRAY,
        "requirements_expected": STRING_ARRAY,
        "requirements_optional": STRING_ARRAY,
        "offered": STRING_ARRAY,
        "benefits": STRING_ARRAY,
    }
    staged = {
        "title": "title",
        "company_name": "employer",
        "employment_type": "employment_type",
        "job_modes": "job_modes",
        "job_contract": "job_contract",
        "job_schedule": "job_schedule",
        "specialization": "specialization",
        "employer_address": "employer_address",
    }
    mandatory = ("title", "employer")
    schedule_texts = "split(job_schedule, ',')"

    def levels(self) -> Column:
        return split_on("employment_type", ",")

    def modes(self) -> Column:
        raw_modes = split_on(lower(trim_to_null("job_modes")), ",")
        return transform(
            raw_modes, lambda mode: match_first_label(mode, MODE_RULES, labels.OFFICE)
        )

    def contracts(self) -> Column:
        return split_on("job_contract", ",")

    def specs(self) -> Column:
        return transform(
            split_on("specialization", ",", "&amp;"), lambda name: trim(name)
        )

    def locations(self) -> Column:
        address = replace("employer_address", lit(ADDRESS_PREFIX))
        street_and_city = split(before(address, "("), r",\s*")
        return array(
            place(element_at(street_and_city, -1), extract_last_parenthesized(address))
        )

    def technologies(self) -> Column:
        return by_requirement_type("technology_expected", "technology_optional")

    def benefits(self) -> Column:
        return col("benefits")

    def requirements(self) -> Column:
        return by_requirement_type("requirements_expected", "requirements_optional")

    def responsibilities(self) -> Column:
        return col("responsibilities")

    def salaries(self) -> Column:
        """Parse at most one salary range. An unparseable range is kept so it appears in warnings."""
        amounts = trim_to_null(get("salary_info", 0))
        terms = get("salary_info", 1)
        entry = PAY_FORMAT.entry(
            lit(0), amounts, terms, trim_to_null(piece(terms, "| ", 2))
        )
        has_salary = amounts.isNotNull() & (
            array_position("salary_info", MISSING_VALUE) == 0
        )
        entries = when(has_salary, array(entry))
        return transform(entries, lambda item: PAY_FORMAT.salary(item, item["high"]))
