"""The nofluff portal: address and specialisation arrays, and one salary string per contract."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    regexp_replace,
    transform,
    trim,
    when,
)

from offerlake.functions import labels
from offerlake.functions.lists import joined
from offerlake.functions.pay_text import EN_DASH, PayFormat
from offerlake.functions.text import (
    MISSING_VALUE,
    before,
    trim_to_null,
    match_first_label,
    folded,
    extract_last_parenthesized,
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

# The portal's work mode keywords; unmatched values default to office work.
MODE_RULES = {labels.REMOTE: ("zdalna",), labels.HYBRID: ("hybryd",)}

# The portal's salary format, e.g. "17 500 – 22 000 PLN + VAT (B2B) miesięcznie".
PAY_FORMAT = PayFormat(
    range_pattern=EN_DASH,
    dash=EN_DASH,
    currency_sign=" PLN",
    decimal_mark=",",
    foreign_currencies={"EUR": ("eur",), "USD": ("usd",)},
    periods={
        labels.HOURLY: ("godz", "hr."),
        labels.MONTHLY: ("mies", "mth"),
        labels.DAILY: ("dzien",),
        labels.ANNUALLY: ("rocz",),
    },
    period_floors={labels.MONTHLY: 1000, labels.ANNUALLY: 30000},
    salary_types={labels.NET: ("b2b", "vat", "netto")},
    contracts={
        labels.B2B: ("b2b",),
        labels.EMPLOYMENT: ("uop", "umow%pracę", "employm"),
        labels.MANDATE: ("uz", "zlecen"),
        labels.SUBSTITUTION: ("zastępstwo",),
        labels.INTERNSHIP: ("staż", "praktyki", "internsh"),
        labels.SPECIFIC_TASK: ("specific", "uod"),
    },
)

# Values that appear in the portal's address list but are not cities.
NON_CITY_WORDS = ("zdalna", "remote", "n/a")
COUNTRY_NAMES = ("poland", "polska")

# The remote badge that the portal adds to titles, and the separators left after removing it.
REMOTE_BADGE_PATTERN = r"(?i)[\s()]*100%\s*remote[\s()]*"
TRAILING_SEPARATORS = r"[\s\-|/\\]+\z"


class Nofluff(Portal):
    name = "nofluff"
    fields = {
        "url": TEXT,
        "job_title": TEXT,
        "job_level": TEXT,
        "job_modes": TEXT,
        "job_modes_2": TEXT,
        "employer": TEXT,
        "specialization": STRING_ARRAY,
        "employer_address": STRING_ARRAY,
        "salary_info": STRING_ARRAY,
        "technology_expected": STRING_ARRAY,
        "technology_optional": STRING_ARRAY,
        "requirements_expected": STRING_ARRAY,
        "requirements_optional": STRING_ARRAY,
        "responsibilities": STRING_ARRAY,
        "details_responsibilities": STRING_ARRAY,
        "office_benefits": STRING_ARRAY,
        "benefits": STRING_ARRAY,
    }
    staged = {
        "title": "job_title",
        "company_name": "employer",
        "employment_type": "job_level",
        "job_modes": "job_modes",
        "job_modes_2": "job_modes_2",
    }
    mandatory = ("job_title", "employer", "specialization", "job_level")

    def is_missing(self, field: str) -> str:
        if self.fields[field] == TEXT:
            return super().is_missing(field)
        is_placeholder = (
            f"size({field}) = 1 AND upper(get({field}, 0)) IN ('', '{MISSING_VALUE}')"
        )
        return f"size(nvl({field}, array())) = 0 OR {is_placeholder}"

    def title(self) -> Column:
        without_badge = regexp_replace(super().title(), REMOTE_BADGE_PATTERN, "")
        return trim(regexp_replace(without_badge, TRAILING_SEPARATORS, ""))

    def levels(self) -> Column:
        return array("job_level")

    def modes(self) -> Column:
        mode_text = folded(concat_ws(" ", "job_modes", "job_modes_2"))
        non_empty_texts = array_remove(array(mode_text), "")
        return transform(
            non_empty_texts,
            lambda text: match_first_label(text, MODE_RULES, labels.OFFICE),
        )

    def contracts(self) -> Column:
        """Extract contract types from salaries, their only source. No salary means no contracts."""
        return self.salaries()["contract_type"]

    def specs(self) -> Column:
        return col("specialization")

    def locations(self) -> Column:
        cities = F.filter(
            "employer_address",
            lambda address: is_city_name(address, NON_CITY_WORDS)
            & ~folded(address).isin(*COUNTRY_NAMES),
        )
        return transform(
            cities, lambda address: place(before(before(address, "\n"), ","), None)
        )

    def technologies(self) -> Column:
        return by_requirement_type("technology_expected", "technology_optional")

    def benefits(self) -> Column:
        return joined("office_benefits", "benefits")

    def requirements(self) -> Column:
        return by_requirement_type("requirements_expected", "requirements_optional")

    def responsibilities(self) -> Column:
        return col("responsibilities")

    def salaries(self) -> Column:
        salary_texts = when(
            ~contains_na("salary_info", ignore_case=False), col("salary_info")
        )
        return PAY_FORMAT.salaries(
            salary_texts,
            lambda text, _: trim_to_null(
                regexp_replace(extract_last_parenthesized(text), r"\s+", " ")
            ),
        )
