"""Parser for the protocol portal: bullet-separated lists, salary structs and no specialisations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, get, transform, trim, when

from offerlake.functions import labels
from offerlake.functions.pay_text import HYPHEN, HYPHEN_BETWEEN_DIGITS, PayFormat
from offerlake.functions.text import (
    before,
    trim_to_null,
    match_first_label,
    folded,
    piece,
    split_on,
)
from offerlake.portals.base import (
    STRING_ARRAY,
    TEXT,
    Portal,
    contains_na,
    by_requirement_type,
    is_city_name,
    place,
)

# Portal-specific work mode patterns; unmatched values pass through in lowercase.
MODE_RULES = {
    labels.REMOTE: ("zdalna", "remote"),
    labels.HYBRID: ("hybrid", "hybryd"),
    labels.OFFICE: ("stacjona", "office"),
    labels.MOBILE: ("mobil",),
}

# Portal-specific salary format, e.g. "11 500 - 14 000 zł brutto / mies.".
PAY_FORMAT = PayFormat(
    range_pattern=HYPHEN_BETWEEN_DIGITS,
    dash=HYPHEN,
    currency_sign="zł",
    decimal_mark=".",
    periods={labels.HOURLY: ("godz", "hr."), labels.MONTHLY: ("mies", "mth")},
    salary_types={labels.NET: ("net", "vat"), labels.GROSS: ("brutto",)},
    salary_types_by_contract={labels.NET: ("b2b",)},
    contracts={
        labels.B2B: ("b2b",),
        labels.EMPLOYMENT: ("umow%pracę", "employm"),
        labels.MANDATE: ("zlecen", "mandate"),
        labels.SUBSTITUTION: ("zastępstwo", "replacem"),
        labels.SPECIFIC_TASK: ("dzieło", "dzielo"),
        labels.INTERNSHIP: ("staż", "praktyki", "internsh"),
    },
)

# Location values from this portal that are not city names.
NON_CITY_WORDS = ("abroad",)


class Protocol(Portal):
    name = "protocol"
    fields = {
        "url": TEXT,
        "offer_title": TEXT,
        "offer_company": TEXT,
        "offer_level": TEXT,
        "offer_modes": TEXT,
        "offer_location": TEXT,
        "salary_info": "array<struct<salary string, contract_type string>>",
        "tech_required": STRING_ARRAY,
        "tech_optional": STRING_ARRAY,
        "offer_responsibilities": STRING_ARRAY,
        "offer_requirements": STRING_ARRAY,
        "offer_nice_to_have": STRING_ARRAY,
        "offer_offered": STRING_ARRAY,
        "offer_benefits": STRING_ARRAY,
    }
    staged = {
        "title": "offer_title",
        "company_name": "offer_company",
        "employment_type": "offer_level",
        "job_modes": "offer_modes",
        "employer_address": "offer_location",
    }
    mandatory = (
        "offer_title",
        "offer_company",
        "offer_level",
        "offer_modes",
        "offer_location",
    )

    def levels(self) -> Column:
        return split_on("offer_level", "•")

    def modes(self) -> Column:
        mode_texts = transform(split_on(trim_to_null("offer_modes"), "•"), folded)
        return transform(
            mode_texts, lambda mode: match_first_label(mode, MODE_RULES, mode)
        )

    def contracts(self) -> Column:
        """Return the contract types of all salary entries, including those without an amount."""
        return F.filter(
            "salary_info.contract_type",
            lambda contract: ~contains_na(contract, ignore_case=True),
        )

    def locations(self) -> Column:
        address = col("offer_location")
        location = place(before(address, ","), piece(address, ",", 2))
        return when(is_city_name(address, NON_CITY_WORDS), array(location))

    def technologies(self) -> Column:
        return by_requirement_type("tech_required", "tech_optional")

    def benefits(self) -> Column:
        return col("offer_benefits")

    def requirements(self) -> Column:
        return by_requirement_type("offer_requirements", "offer_nice_to_have")

    def responsibilities(self) -> Column:
        return col("offer_responsibilities")

    def salaries(self) -> Column:
        salary_texts = col("salary_info.salary")
        contracts = col("salary_info.contract_type")
        is_undisclosed = contains_na(concat(salary_texts, contracts), ignore_case=True)
        return PAY_FORMAT.salaries(
            when(~is_undisclosed, salary_texts),
            lambda _, index: trim(get(contracts, index)),
        )
