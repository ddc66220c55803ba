"""PII tests. All addresses and numbers are synthetic or published test values."""

import random
import re

from offerlake.llm.personal_data import redact_personal_data, with_personal_data
from tests.llm.corpora import EDGE_CASE_ROWS, documents, get_executed_plan
from tests.support import sort_rows, rows


def luhn(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: 10 <= len(re.findall("[0-9]", v)) <= 15,
    ),
}


def collect_pii_matches(build, *texts):
    results = (
        with_personal_data(documents(build, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(s.kind, r.text[s.start : s.end], s.score) for s in r.personal_data]
        for r in results
    ]


def test_spans_match_reference_regexes(build):
    rng = random.Random(1)
    tokens = [
        *"@@..+-_ (😀\n",
        "a",
        "x.y",
        "1",
        "025",
        "256",
        "1.2.3",
        "+48 ",
        "4111 1111 1111 ",
    ]
    texts = [
        "".join(rng.choices([*tokens, "1111"], k=rng.randrange(40)))
        for _ in range(3000)
    ]
    texts = [*enumerate([*texts, "a@b.c_d@e.f"]), *EDGE_CASE_ROWS]
    scanned_df = with_personal_data(documents(build, texts))
    results, seen_kinds = scanned_df.collect(), set()
    for row in results:
        expected = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
            for match in re.finditer(pattern, row.text or "")
            if is_valid(match[0])
        )
        assert [span[:3] for span in row.personal_data] == [
            (k, a, b) for a, _, k, b in expected
        ]
        seen_kinds |= {span.kind for span in row.personal_data}
    assert len(results) == len(texts) and seen_kinds == set(REFERENCE_RULES)
    assert "Python" not in get_executed_plan(scanned_df)


def test_validates_checksums_and_adjusts_scores_by_context(build):
    assert collect_pii_matches(
        build,
        "GB82 WEST 1234 5698 7654 32 or DE89370400440532013000, not DE89370400440532013001",
        "PESEL 44051401359, PESEL 44051401358",
        "44051401359 and 123-45-6789",
        "SSN: 123-45-6789, SSN: 000-45-6789",
        "4111-1111-1111-1111 is a Visa",
        "upgrade to version 10.2.0.1",
    ) == [
        [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.9),
            ("iban", "DE89370400440532013000", 0.9),
        ],
        [("pesel", "44051401359", 0.7)],
        [],
        [("ssn", "123-45-6789", 0.7)],
        [("card", "4111-1111-1111-1111", 1.0)],
        [("ip", "10.2.0.1", 0.5)],
    ]


def test_detects_ibans_regardless_of_trailing_text(build):
    rng = random.Random(2)

    def generate_iban(country, length):
        digits = "".join(rng.choices("0123456789", k=length - 4))
        as_number = int(
            digits + "".join(str(int(letter, 36)) for letter in country) + "00"
        )
        iban = f"{country}{98 - as_number % 97:02d}{digits}"
        return rng.choice([iban, " ".join(re.findall(".{1,4}", iban))])

    iban_specs = [
        ("NO", 15),
        ("BE", 16),
        ("NL", 18),
        ("DE", 22),
        ("ES", 24),
        ("PL", 28),
    ]
    ibans = [generate_iban(*spec) for spec in iban_specs * 20]
    suffixes = ["", " 500 PLN", " BANK", " 2026 1 x", ".", " BE68 5390 0754 7034"]
    cases = [(iban, rng.choice(suffixes)) for iban in ibans]
    results = collect_pii_matches(
        build, *(f"pay {iban}{suffix}" for iban, suffix in cases)
    )
    for (iban, suffix), spans in zip(cases, results):
        score = 1.0 if "BANK" in suffix else 0.9
        expected = [(text.strip(), score) for text in (iban, suffix) if len(text) >= 15]
        assert [span[1:] for span in spans if span[0] == "iban"] == expected


def test_scans_long_runs_and_many_matches_without_truncation(build):
    runs = " x ".join(
        ["a" * 500_000, "1" * 500_000, "1-" * 200_000, "a@" + "b." * 100_000 + "c"]
    )
    run_spans, email_spans = collect_pii_matches(
        build, f"{runs} ż 10.0.0.1", "ż a@b.pl " * 30_000
    )
    assert [kind for kind, _, _ in run_spans] == ["email", "ip"] and run_spans[1][
        1
    ] == "10.0.0.1"
    assert email_spans == [("email", "a@b.pl", 0.9)] * 30_000


def test_redaction_replaces_only_pii_spans(build):
    docs = documents(build, [(1, "😀 jan@1.2.3.4, +48 600 700 800!"), *EDGE_CASE_ROWS])
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert rows(redacted_df, "doc_id", "text") == sort_rows(
        [(1, "😀 [EMAIL], [PHONE]!"), *EDGE_CASE_ROWS]
    )
    assert redact_personal_data(documents(build, [])).isEmpty()
