"""The joinit portal: English labels, a nested location, posting timestamps and a tech stack."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    regexp_replace,
    replace,
    trim,
    upper,
    when,
)

from offerlake.functions import labels
from offerlake.functions.pay_text import HYPHEN, HYPHEN_BETWEEN_DIGITS, PayFormat
from offerlake.functions.text import MISSING_VALUE, trim_to_null, piece, split_on
from offerlake.portals.base import (
    STRING_ARRAY,
    TEXT,
    Portal,
    contains_na,
    by_requirement_type,
    is_city_name,
    empty_string_array,
    place,
)

# The portal's salary format, e.g. "135 - 170 PLNNet per hour - B2B".
PAY_FORMAT = PayFormat(
    range_pattern=HYPHEN_BETWEEN_DIGITS,
    dash=HYPHEN,
    currency_sign="PLN",
    decimal_mark=".",
    periods={
        labels.HOURLY: ("per hour",),
        labels.MONTHLY: ("per month",),
        labels.DAILY: ("per day",),
        labels.ANNUALLY: ("per year",),
    },
    salary_types={labels.NET: ("plnnet", "b2b")},
    contracts={
        labels.B2B: ("b2b",),
        labels.EMPLOYMENT: ("permanent", "uop", "employm"),
        labels.MANDATE: ("mandate", "zlecen"),
        labels.INTERNSHIP: ("internship", "staż", "praktyki"),
        labels.SUBSTITUTION: ("zastępstwo",),
        labels.SPECIFIC_TASK: ("specific",),
    },
)

# Values that appear in the portal's city field but are not cities.
NON_CITY_WORDS = ("remote", "hybrid")
COUNTRY_NAME = "Poland"

# Characters that are neither ASCII nor accented Latin letters, such as emoji.
NON_LATIN_PATTERN = r"[^\x00-\x7F\xC0-\x{24F}]"

LOCATION_PARTS = ("city", "region", "street", "postal_code", "country")
TIMESTAMP_FIELDS = ("date_posted", "valid_through")


class Joinit(Portal):
    name = "joinit"
    pay_key = "salary_list"
    needs_posting_date = True
    fields = {
        "url": TEXT,
        "title": TEXT,
        "employer": TEXT,
        "employer_url": TEXT,
        "specialization": TEXT,
        **{f"location_{part}": TEXT for part in LOCATION_PARTS},
        "remote": TEXT,
        "job_schedule": TEXT,
        "job_contract": TEXT,
        "seniority": TEXT,
        "job_mode": TEXT,
        "employment_type": TEXT,
        "description": TEXT,
        **dict.fromkeys(TIMESTAMP_FIELDS, "timestamp_ntz"),
        "tech_stack": "array<struct<name string, level string>>",
        "salary": STRING_ARRAY,
    }
    staged = {
        "title": "title",
        "company_name": "employer",
        "employment_type": "seniority",
        "job_modes": "job_mode",
        "job_contract": "job_contract",
        "job_schedule": "job_schedule",
        "specialization": "specialization",
        "city": "location_city",
        "region": "location_region",
        "country": "location_country",
    }
    mandatory = ("title", "employer", "specialization")
    schedule_texts = "array(job_schedule)"

    @property
    def json_fields(self) -> Mapping[str, str]:
        location_ddl = ", ".join(f"{part} string" for part in LOCATION_PARTS)
        top_level_fields = {
            name: TEXT if name in TIMESTAMP_FIELDS else data_type
            for name, data_type in self.fields.items()
            if name != "salary" and not name.startswith("location_")
        }
        return {
            **top_level_fields,
            "location": f"struct<{location_ddl}>",
            self.pay_key: STRING_ARRAY,
        }

    def raw_columns(self) -> dict[str, Column]:
        return {
            **{f"location_{part}": col(f"location.{part}") for part in LOCATION_PARTS},
            **{name: _parse_iso_timestamp(col(name)) for name in TIMESTAMP_FIELDS},
            "salary": col(self.pay_key),
        }

    def is_missing(self, field: str) -> str:
        if field == "title":
            return f"nvl(trim(title), '') = '' OR title = '{MISSING_VALUE}'"
        return super().is_missing(field)

    def title(self) -> Column:
        unescaped = replace(super().title(), lit("&amp;"), lit("&"))
        return regexp_replace(unescaped, NON_LATIN_PATTERN, "")

    def levels(self) -> Column:
        return array("seniority")

    def modes(self) -> Column:
        """Return work modes without mapping, as the portal already uses the standard labels."""
        return array_compact(array(trim_to_null("job_mode")))

    def contracts(self) -> Column:
        return split_on("job_contract", ",")

    def specs(self) -> Column:
        return array(trim("specialization"))

    def locations(self) -> Column:
        city = trim("location_city")
        location = place(city, col("location_region"), upper("location_country"))
        is_city = is_city_name(city, NON_CITY_WORDS) & (city != COUNTRY_NAME)
        return when(is_city, array(location))

    def technologies(self) -> Column:
        return by_requirement_type("tech_stack.name", empty_string_array())

    def salaries(self) -> Column:
        salary_texts = when(~contains_na("salary", ignore_case=True), col("salary"))
        return PAY_FORMAT.salaries(
            salary_texts, lambda text, _: _extract_contract_type(text)
        )


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp, dropping the zone. A cast alone would accept a bare year."""
    return when(text.rlike(r"^\s*\d{4}-\d\d-\d\d"), text.try_cast("timestamp_ntz"))


def _extract_contract_type(text: Column) -> Column:
    after_range = when(
        text.rlike(PAY_FORMAT.range_pattern), piece(text, PAY_FORMAT.dash, 3)
    )
    return trim_to_null(after_range.otherwise(piece(text, PAY_FORMAT.dash, 2)))
