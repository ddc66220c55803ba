"""Detect personally identifiable information (PII) using only Spark expressions, with no shuffle.

A regex finds candidate spans, a validator checks them, and context words adjust the score. The
patterns are possessive and only match from the start of a character run, so long runs take linear
time and cannot overflow the stack.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    concat_ws,
    conv,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from offerlake.llm.documents import text_or_empty
from offerlake.llm.expressions import concat_sorted_spans, mask_spans, regex_matches

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Checksum weights for the digits of a Polish national ID number (PESEL).
_PESEL_WEIGHTS = [1, 3, 7, 9, 1, 3, 7, 9, 1, 3, 1]
# IBAN lengths by country (ISO 13616). Matches stop at this length to avoid consuming the next
# word. Unlisted countries fall back to a greedy match on the generic IBAN format.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_BY_COUNTRY = "|".join(
    rf"(?<=(?:{countries.replace(' ', '|')})..)(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)


@dataclass(frozen=True)
class PiiRecognizer:
    """Detection rule for one PII type, with context words that raise or lower a match's score."""

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    words_for: tuple[str, ...] = ()
    words_against: tuple[str, ...] = ()


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in `value` pass the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = digit * 2 - when(digit > 4, 9).otherwise(0)
        return when(index % 2 == 0, digit).otherwise(doubled)

    return _array_sum(transform(reverse(_extract_digits(value)), luhn_term)) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Check whether `value` has a valid IBAN length and ISO 7064 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    chars = regexp_extract_all(rotated, lit("[A-Z0-9]"), 0)
    return size(chars).between(15, 34) & (
        aggregate(chars, lit(0), update_remainder) == 1
    )


def passes_pesel(value: Column) -> Column:
    """Check whether an 11-digit value passes the PESEL (Polish national ID) checksum."""
    return (
        _array_sum(
            zip_with(_extract_digits(value), lit(_PESEL_WEIGHTS), lambda d, w: d * w)
        )
        % 10
        == 0
    )


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _count_digits(value: Column) -> Column:
    return F.length(regexp_replace(value, "[^0-9]", ""))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


# PII types identifiable by format alone. Negative context never lowers their score below 0.5.
STANDALONE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        words_for=("email", "e-mail", "mailto", "contact"),
    ),
    PiiRecognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        ("ip", "address", "host", "client", "login"),
        ("version", "release", "section"),
    ),
    PiiRecognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.7,
        lambda value: _count_digits(value).between(14, 19) & passes_luhn(value),
        ("card", "visa", "mastercard", "amex", "cvv", "expires", "karta", "karty"),
        ("order", "invoice", "tracking", "serial"),
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        lambda value: _count_digits(value).between(10, 15),
        ("phone", "tel", "telefon", "call", "mobile", "fax"),
    ),
    PiiRecognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}"
        rf"(?:{_IBAN_BY_COUNTRY}"
        r"|[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9][A-Z0-9]{0,2})?)(?![A-Za-z0-9])",
        0.9,
        passes_mod97,
        ("iban", "account", "bank", "transfer", "konto"),
    ),
)
# PII types that resemble ordinary numbers and need a context word to reach a score of 0.5.
CONTEXT_DEPENDENT_RECOGNIZERS = (
    PiiRecognizer(
        "pesel", r"[0-9](?<![0-9]{2})[0-9]{10}(?![0-9])", 0.4, passes_pesel, ("pesel",)
    ),
    PiiRecognizer(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
        ("ssn", "social security"),
    ),
)


def with_personal_data(
    docs: DataFrame,
    recognizers: Sequence[PiiRecognizer] = STANDALONE_RECOGNIZERS
    + CONTEXT_DEPENDENT_RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add or replace `personal_data`, the PII spans in `text` that score at least `min_score`.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, and a `score`. Spans
    are sorted by start, then by recognizer order; different kinds may overlap. Rows are scanned
    independently and in full, so duplicate rows and null IDs need no special handling. Null or
    empty texts have no spans, and empty input produces empty output.
    """
    spans = concat_sorted_spans(
        [_find_scored_spans(text_or_empty(), recognizer) for recognizer in recognizers]
    )
    return docs.withColumn(
        "personal_data", F.filter(spans, lambda s: s["score"] >= min_score)
    )


def redact_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Apply `with_personal_data` and mask each span in `text` with its kind, such as `[EMAIL]`."""
    scanned = with_personal_data(docs, min_score=min_score)
    return scanned.withColumn("text", mask_spans(col("text"), col("personal_data")))


def _find_scored_spans(text: Column, recognizer: PiiRecognizer) -> Column:
    def has_context_word(match: Column, words: tuple[str, ...]) -> Column:
        pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
        context = concat_ws(" ", match["before"], match["after"])
        return context.rlike(pattern).cast("int") if words else lit(0)

    def score_match(match: Column) -> Column:
        bonus = CONTEXT_BONUS * has_context_word(match, recognizer.words_for)
        penalty = CONTEXT_PENALTY * has_context_word(match, recognizer.words_against)
        return struct(
            lit(recognizer.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            least(F.round(recognizer.score + bonus - penalty, 4), lit(1.0)).alias(
                "score"
            ),
        )

    candidates = regex_matches(text, recognizer.pattern, CONTEXT_CHARS)
    return transform(
        F.filter(candidates, lambda m: recognizer.is_valid(m["value"])), score_match
    )
