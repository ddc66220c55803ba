"""Generate small input tables that cover edge cases.

All data is synthetic, and much of the text is deliberately malformed.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyarrow import parquet

from offerlake.portals import PORTALS
from offerlake.sources.dataset import TABLE_SCHEMAS
from tests.builders import (
    MEMBERS,
    Delivery,
    make_arrow_table,
    day,
    make_evening_timestamp,
    add_sequential_ids,
)

BLANKS = [None, "", "  ", "N/A", "n/a", " N/A ", "\t", "\xa0"]
TITLES = [
    "R&amp;D Inżynier🚀 ",
    "Dev - (100% Remote)",
    "100%remote",
    "QA |/\\\n",
    "Dev",
    " dev ",
]
COMPANIES = ["Acme", " ACME ", "Żuraw", "żuraw", "Zeta", "😀 Labs"]
LEVELS = [
    "Mid, Senior",
    "starszy specjalista,, JUNIOR",
    "team manager • guru •",
    "MŁODSZY",
    "mid",
]
MODES = [
    "Praca zdalna",
    "hybrid,",
    "home office • Elastyczna • ",
    "Remote",
    "Hybrid",
    "mobilna",
]
CONTRACT_TYPES = [
    "B2B, Permanent, Any",
    "UMOWA\nO PRACĘ",
    "any",
    "staż,zlecenie",
    "b2b",
    "B2B",
]
SCHEDULES = ["pełny etat, weekendy, Weekendy ", "Part-time", "freelance", "CZĘŚĆ"]
SPECIALIZATIONS = [
    "Data",
    "Java",
    "Python",
    "QA",
    "DevOps",
    "Other",
    " Java",
    "Data &amp; QA, R&D",
]
TECHNOLOGIES = [
    "Python",
    "python 3",
    " SQL ",
    "PostgreSQL",
    "Java",
    "JAVA 17",
    "c_b",
    "100%",
    "Zig",
]
BENEFITS = [
    "Opieka MEDYCZNA",
    "sport\nhealthcare",
    "transport",
    "Kawa",
    "kawa",
    "żel",
    "🎲",
]
SENTENCES = ["• SQL", "SQL", "•", " N/A • ", "x" * 3000]
CITIES = ["ŁÓDŹ", " Warszawa ", "Warsaw", "Poland", "Remote", "Kraków 1", "Radom"]
ADDRESSES = [
    "Company location: Prosta 1, Wola,\tWarszawa (gmina) (mazowieckie)",
    "Łódź, łódzkie, PL",
    "Łódź\nPolska, EU",
    " Polska",
    "(a (b) c) ()",
    "\tRadom",
    "Abroad",
    ", x",
]
PAY_TEXTS = {
    "pracuj": [
        "8 000 – 12\xa0000,50 zł",
        "110,00 zł",
        "0 zł",
        "1,2,3 – x",
        "do uzgodnienia",
        "9 – ",
    ],
    "terms": [
        "netto / godz. | kontrakt B2B",
        "gross / mth | Contract of employment | x",
        "hr.|a",
    ],
    "nofluff": [
        "18 000 – 24 000 PLN (+ VAT) (B2B) miesięcznie",
        "900 PLN brutto (UZ) dziennie",
        "999 – PLN (UoP) MIESIĘCZNIE",
        "29 999,5 PLN (Płatny \n staż) rocznie",
        "120 006 PLN (UoP) rocznie",
        " 100 PLN godz",
        "9" * 30,
    ],
    "joinit": [
        "15 089.23 - 17 665.44 PLNGross per month - Permanent",
        "90 PLNNet per hour - B2B",
        "1 000 PLNNet per hour - Any",
        "5\t-\t7 PLN per day",
        "0 PLNNet per hour - B2B",
        "1 - 2.3.4 PLN per year -  ",
    ],
    "protocol": [
        "9000 - 12 000 zł brutto / mies.",
        "110,50 zł / godz.",
        "55 zł net / hr.",
        "brak",
    ],
}
MALFORMED_BODIES = [
    "null",
    '"text"',
    '[{"id": "1"}]',
    '{"id": "1", "x": [',
    '{"id": "1"} x',
    "",
]
EDGE_CASE_MEMBERS = [
    (
        "technology",
        "Escaped",
        ["c\\_b", "100\\%", "\\z\\ig", "dangling\\", None, "c\\_b", "SQL"],
    ),
    ("technology", "Three letters", ["___"]),
    ("benefit", "None", None),
    ("benefit", "Blank", ["", "_"]),
    ("location", "Wide", ["%a%"]),
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all input tables to `output_dir` as Parquet and return its path."""
    generator = _RecordGenerator(seed)
    for name, records in generator.tables().items():
        parquet.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], records),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _RecordGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        deliveries = list(
            {delivery.name: delivery for delivery in self.deliveries()}.values()
        )
        edge_case_members = (
            {"dim_name": dim, "member_name": name, "like_patterns": patterns}
            for dim, name, patterns in EDGE_CASE_MEMBERS
        )
        events = add_sequential_ids("event_id", self.times(500, self.event))
        return {
            "landing_files": [delivery.listing for delivery in deliveries[1:]],
            "landing_records": add_sequential_ids(
                "record_id", (r for d in deliveries for r in d.records)
            ),
            "audit_file_log": [self.load(file_id) for file_id in range(80)],
            **{
                f"raw_offers_{portal}": add_sequential_ids(
                    "raw_id", (self.raw_row(portal) for _ in range(150))
                )
                for portal in PORTALS
            },
            "silver_offers": add_sequential_ids(
                "offer_id", self.times(600, self.offer)
            ),
            "silver_technologies": add_sequential_ids(
                "mention_id", self.times(2000, self.mention)
            ),
            "silver_salaries": add_sequential_ids(
                "salary_id", self.times(1200, self.salary)
            ),
            "dim_members": MEMBERS
            + add_sequential_ids("member_id", edge_case_members, start=100),
            "run_events": events + events[:40],
        }

    def times(self, count: int, factory: Callable[[], dict]) -> list[dict]:
        return [factory() for _ in range(count)]

    def one(
        self, values: Sequence, edge_cases: Sequence = (None,), odds: float = 0.15
    ) -> Any:
        return self.random.choice(edge_cases if self.random.random() < odds else values)

    def some(
        self, values: Sequence, edge_cases: Sequence = (None,), odds: float = 0.1
    ) -> list | None:
        items = [
            self.one(values, edge_cases, odds)
            for _ in range(self.random.choice([0, 1, 1, 2, 3]))
        ]
        return self.one([items], odds=0.05)

    def raw_row(self, portal: str) -> dict:
        portal_file_ids = range(list(PORTALS).index(portal), 80, len(PORTALS))
        return {
            "source_file_id": self.one(portal_file_ids, range(90), 0.05),
            "offer_id": self.one([str(number) for number in range(60)], [""]),
            "loaded_at": make_evening_timestamp(self.random.randrange(-40, -25)),
            **self.fields(portal),
        }

    def fields(self, portal: str) -> dict:
        field_types = PORTALS[portal].fields
        return {
            name: self.field(portal, name, kind) for name, kind in field_types.items()
        }

    def field(self, portal: str, name: str, kind: str) -> Any:
        if kind == "timestamp_ntz":
            return None
        if name == "tech_stack":
            return self.some(
                [{"name": name, "level": None} for name in TECHNOLOGIES + BLANKS[:4]]
            )
        if name.startswith("salary") and portal == "pracuj":
            salary_parts = [
                self.one(PAY_TEXTS[portal], BLANKS),
                self.one(PAY_TEXTS["terms"], BLANKS),
            ]
            return self.one([salary_parts], [None, [], salary_parts[:1]])
        if name.startswith("salary") and portal == "protocol":
            contracts = [" kontrakt B2B ", "umowa o pracę", "DZIEŁO"]
            salaries = [
                {"salary": text, "contract_type": self.one(contracts, BLANKS)}
                for text in PAY_TEXTS[portal]
            ]
            return self.some(salaries)
        samples_by_keywords = {
            "salary": PAY_TEXTS[portal],
            "title": TITLES,
            "address offer_location": ADDRESSES,
            "city": CITIES,
            "employer company region country": COMPANIES,
            "level seniority employment_type": LEVELS,
            "mode": MODES,
            "contract": CONTRACT_TYPES,
            "schedule": SCHEDULES,
            "specialization": SPECIALIZATIONS,
            "tech": TECHNOLOGIES,
            "benefits": BENEFITS,
        }
        matches = (
            samples
            for keywords, samples in samples_by_keywords.items()
            if any(k in name for k in keywords.split())
        )
        return (self.one if kind == "string" else self.some)(
            next(matches, SENTENCES), BLANKS
        )

    def body(self, portal: str) -> str:
        record = self.fields(portal)
        timestamps = [
            "2026-01-05",
            "2026-03-08T02:30:00",
            "2026-01-05T07:08:09.000Z",
            "N/A",
            "2026",
        ]
        record |= {
            self.one([PORTALS[portal].id_key], ["Id"], 0.05): self.one(
                [1, "1", 2, "70", "71", "ż"]
            ),
            "date_posted": self.one(timestamps),
            "valid_through": self.one([*timestamps, "2026-01-05T07:08:09+02:00"]),
            "location": self.one(
                [{"city": "Łódź", "postal_code": 90}], ["N/A", None, []]
            ),
            "salary_list": self.one(
                [record.get("salary")], ['["90 PLN per hour"]', {"a": 1}]
            ),
            self.one(["crawl", "benefits", "tech_optional"])
            or "a.b": self.one([True, 1.5, "N/A"]),
        }
        return self.one(
            [json.dumps(record, ensure_ascii=self.one([False], [True]))],
            MALFORMED_BODIES,
            0.04,
        )

    def deliveries(self) -> Iterator[Delivery]:
        for _ in range(150):
            portal, day_offset = self.random.choice(
                list(PORTALS)
            ), self.random.randrange(-20, 70)
            yield Delivery(
                self.one([portal], [portal.title(), f"old_{portal}"], 0.05),
                day_offset,
                [self.body(portal) for _ in range(self.random.randrange(4))],
                arrives=day_offset + self.one([0], range(-1, 45), 0.3),
                time=self.one(["180000", "999999"], ["1800"], 0.05),
            )

    def load(self, file_id: int) -> dict:
        return {
            "file_id": file_id,
            "file_name": f"file-{self.random.randrange(50)}",
            "portal": list(PORTALS)[file_id % len(PORTALS)],
            "file_date": self.one([day(file_id)], odds=0.05),
            "records_total": self.one([3], [0]),
            "records_inserted": self.one([1, 2]),
            "status": self.one(
                ["SUCCESS"], ["PARTIAL", "ERROR", "SUCCESS_EMPTY", "success"], 0.3
            ),
            "is_processed_to_silver": self.one([False, False, True]),
        }

    def offer(self) -> dict:
        day_offset = self.one(
            [-62, -2, -1, 0, 1, 8, 9, 31, 56, 59, 130], [None, 57, 58]
        )
        edge_case_rate = 0.2 if day_offset in (None, 57, 58, 130) else 0
        return {
            "portal": self.one(list(PORTALS), ["Pracuj"], 0.02),
            "bronze_file_id": self.one([abs(day_offset or 0)], range(90), 0.3),
            "source_offer_id": self.one(
                [str(number) for number in range(60)], [None, ""], edge_case_rate
            ),
            "title": self.one(TITLES, BLANKS),
            "company_name": self.one(COMPANIES, BLANKS),
            "offer_date": None if day_offset is None else day(day_offset),
            "created_at": make_evening_timestamp(
                (day_offset or 0) + (day_offset in (-1, 8)) * self.random.randrange(2)
            ),
            "levels": self.some(["Junior", "Mid", "Senior"], [None, "mid", "ALL"]),
            "modes": self.some(
                ["Remote", "Hybrid", "Office", "N/A"],
                [None, "Biuro", "remote"],
                edge_case_rate,
            ),
            "contracts": self.some(
                ["B2B", "UoP", "B2B", "UMOWA O DZIEŁO"], [None, "Any"], edge_case_rate
            ),
            "schedules": self.some(["Pełny etat"], [None, "staż"], edge_case_rate),
            "specs": self.some(SPECIALIZATIONS, odds=edge_case_rate),
            "benefits": self.some([*BENEFITS, ""], odds=edge_case_rate),
            "responsibilities": self.some(["x"], odds=edge_case_rate),
            "locations": self.some([{"city": city} for city in [*CITIES, None]]),
            "requirements": self.some(
                [
                    {
                        "requirement_text": "MySQL, (JAVA)" if day_offset else "",
                        "requirement_type_id": 2,
                    }
                ],
                [None, {"requirement_type_id": 3}],
                edge_case_rate,
            ),
        }

    def mention(self) -> dict:
        return {
            "offer_id": self.one(range(620), [7], 0.3),
            "technology_name": self.one(
                [*TECHNOLOGIES, "Żig 2", "rust", "Rust"], odds=0.001
            ),
            "requirement_type_id": self.one([1, 2], [None, 0], 0.001),
        }

    def salary(self) -> dict:
        amounts = [
            Decimal(text)
            for text in ("100", "500", "10000", "10001", "120006", "62.5031")
        ]
        return {
            "offer_id": self.one(range(620), [7], 0.3),
            "contract_type": self.one(["B2B", "UoP"], [None, "Any", "b2b"]),
            "salary_min": self.one(amounts, [None, 0, -5], 0.1),
            "salary_max": self.one(amounts, [None, 0], 0.1),
            "currency": self.one(["PLN"], [None, "pln"], 0.1),
            "period": self.one(
                ["MONTHLY", "MONTHLY", "ANNUALLY", "HOURLY", "DAILY"], [None, "daily"]
            ),
            "salary_type": self.one(["NETTO", "BRUTTO"]),
        }

    def event(self) -> dict:
        # Start just before the spring DST transitions in New York and Warsaw.
        start = self.random.choice(
            [datetime(2026, 3, 8, 1, 58), datetime(2026, 3, 29, 0, 58)]
        )
        event_type = self.one(
            ["START", "START", "SUCCESS", "SKIPPED"], ["ERROR", "ERROR", "NOTE"]
        )
        return {
            "run_id": self.one(range(30), [0], 0.3),
            "step_name": self.one(
                ["scrape_a", "scrape_"], ["scrapeX", "test_silver", "Scrape_a"], 0.3
            ),
            "event_type": event_type,
            "event_time": start + timedelta(seconds=self.random.randrange(16) * 29.5),
            "error_details": self.one(["ż😀" * 500, ""]),
        }
