"""Builders for small test tables. All offers, companies and files are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlake.operators.landing import Landing
from offerlake.operators.silver import Silver
from offerlake.sources.dataset import TABLE_SCHEMAS

Record = Mapping[str, Any]

BASE_DATE = date(2026, 1, 1)

_SIMPLE_DIMENSIONS = {
    "portal": ["pracuj", "joinit", "nofluff", "protocol"],
    "requirement_type": ["wymagane", "opcjonalne"],
    "level": ["Junior", "Mid", "Senior"],
    "mode": ["Zdalnie", "Hybrydowo", "Biuro", "W terenie"],
    "contract": ["B2B", "UoP"],
}
_SPECIALIZATIONS = {
    "Data": (["Data", "Big Data"], 1),
    "Backend": (["Backend", "Java", "Python", "Java"], 2),
    "DevOps": (["DevOps"], 3),
    "Testing": (["Testing", "QA"], 3),
    "Other": (["Other", "QA"], None),
}
_LIKE_PATTERNS = {
    "technology": {
        "Python": ["%python%", "python 3%"],
        "SQL": ["%sql%"],
        "PostgreSQL": ["%postgres%"],
        "Java": ["java", "java __"],
    },
    "benefit": {"Health": ["%medyczn%", "%healthcare%"], "Sport": ["%sport%"]},
    "location": {"Warszawa": ["warszawa%", "warsaw%"], "Łódź": ["lodz%"]},
}

MEMBERS = [
    {"member_id": member_id, **member}
    for member_id, member in enumerate(
        [
            {"dim_name": dim, "member_name": name}
            for dim, names in _SIMPLE_DIMENSIONS.items()
            for name in names
        ]
        + [
            {
                "dim_name": "spec",
                "member_name": name,
                "spec_aliases": aliases,
                "priority": priority,
            }
            for name, (aliases, priority) in _SPECIALIZATIONS.items()
        ]
        + [
            {"dim_name": dim, "member_name": name, "like_patterns": patterns}
            for dim, members in _LIKE_PATTERNS.items()
            for name, patterns in members.items()
        ],
        start=1,
    )
]
ID = {member["member_name"]: member["member_id"] for member in MEMBERS}


def day(number: int) -> date:
    return BASE_DATE + timedelta(days=number)


def make_evening_timestamp(number: int) -> datetime:
    return datetime.combine(day(number), time(20))


def offer(offer_id: int, day_offset: int | None = 0, **overrides: Any) -> dict:
    """Build a Silver offer that passes the quality gate and maps to exactly one aggregate cell."""
    return {
        "offer_id": offer_id,
        "portal": "pracuj",
        "bronze_file_id": 1,
        "source_offer_id": f"id-{offer_id}",
        "offer_date": None if day_offset is None else day(day_offset),
        "created_at": make_evening_timestamp(day_offset or 0),
        "specs": ["Backend"],
        "levels": ["Mid"],
        "modes": ["Hybrid"],
        "contracts": ["B2B"],
        **overrides,
    }


def salary(
    offer_id: int, min_amount: Any, max_amount: Any = None, **overrides: Any
) -> dict:
    """Build a monthly B2B salary record in PLN."""
    return {
        "offer_id": offer_id,
        "contract_type": "B2B",
        "salary_min": min_amount,
        "salary_max": min_amount if max_amount is None else max_amount,
        "currency": "PLN",
        "period": "MONTHLY",
        "salary_type": "NETTO",
        **overrides,
    }


def mention(
    offer_id: int, name: str | None, requirement_type_id: int | None = 1
) -> dict:
    return {
        "offer_id": offer_id,
        "technology_name": name,
        "requirement_type_id": requirement_type_id,
    }


def make_nofluff_record(offer_id: str, **overrides: Any) -> dict:
    """Build a landing record that contributes to every daily fact table."""
    return {
        "id": offer_id,
        "job_title": "Developer",
        "employer": "Made-up Labs",
        "job_level": "Mid",
        "job_modes": "Hybrydowo",
        "specialization": ["Backend"],
        "employer_address": ["Warszawa"],
        "salary_info": ["10 000 – 14 000 PLN + VAT (B2B) miesięcznie"],
        "technology_expected": ["Python"],
        "benefits": ["karnet sportowy"],
        **overrides,
    }


@dataclass(frozen=True)
class Delivery:
    """A portal's daily landing file. Each body is a record or a raw string used verbatim."""

    portal: str
    on: int
    bodies: list[Record | str]
    arrives: int | None = None
    time: str = "180000"

    @property
    def name(self) -> str:
        return f"{self.portal}_{day(self.on):%Y%m%d}_{self.time}.json"

    @property
    def listing(self) -> dict:
        arrived_at = make_evening_timestamp(
            self.on if self.arrives is None else self.arrives
        )
        return {"file_name": self.name, "arrived_at": arrived_at}

    @property
    def records(self) -> list[dict]:
        payloads = (
            body if isinstance(body, str) else json.dumps(body) for body in self.bodies
        )
        return [{"file_name": self.name, "body": payload} for payload in payloads]

    def write_under(self, root: Path) -> Path:
        path = root / f"{day(self.on):%Y%m%d}" / self.name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"[{', '.join(record['body'] for record in self.records)}]")
        return path


def add_sequential_ids(
    id_column: str, records: Iterable[Record], start: int = 1
) -> list[dict]:
    return [
        {id_column: row_id, **record} for row_id, record in enumerate(records, start)
    ]


def make_arrow_table(ddl: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table from records and a DDL schema; missing columns are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(StructType.fromDDL(ddl)))


@dataclass(frozen=True)
class Build:
    """Builds test DataFrames from records."""

    spark: SparkSession

    def frame(self, ddl: str, records: Iterable[Record | tuple]) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        row_dicts = (
            dict(zip(schema.names, r)) if isinstance(r, tuple) else r for r in records
        )
        return self.spark.createDataFrame(make_arrow_table(ddl, row_dicts), schema)

    def table(self, name: str, records: Iterable[Record | tuple]) -> DataFrame:
        return self.frame(TABLE_SCHEMAS[name], records)

    def raw(self, portal: str, *records: Record) -> dict[str, DataFrame]:
        defaults = {
            "source_file_id": 1,
            "offer_id": "a",
            "loaded_at": make_evening_timestamp(0),
        }
        raw_records = add_sequential_ids(
            "raw_id", ({**defaults, **record} for record in records)
        )
        return {portal: self.table(f"raw_offers_{portal}", raw_records)}

    def audit(self, *records: Record) -> DataFrame:
        defaults = {
            "file_name": "file.json",
            "portal": "pracuj",
            "file_date": day(0),
            "records_total": 1,
            "status": "SUCCESS",
            "is_processed_to_silver": False,
        }
        return self.table(
            "audit_file_log",
            add_sequential_ids("file_id", ({**defaults, **r} for r in records)),
        )

    def silver(
        self,
        offers: Iterable[Record],
        mentions: Iterable[Record] = (),
        salaries: Iterable[Record] = (),
    ) -> Silver:
        child_tables = {
            "technologies": self.table(
                "silver_technologies", add_sequential_ids("mention_id", mentions)
            ),
            "salaries": self.table(
                "silver_salaries", add_sequential_ids("salary_id", salaries)
            ),
        }
        return Silver(self.table("silver_offers", offers), child_tables)

    def landing(self, *deliveries: Delivery) -> Landing:
        records = add_sequential_ids(
            "record_id", (r for delivery in deliveries for r in delivery.records)
        )
        return Landing(
            self.table("landing_files", [delivery.listing for delivery in deliveries]),
            self.table("landing_records", records),
        )
