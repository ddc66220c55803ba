"""Fuzzy matching of short license notices, in a single pass with no shuffle.

A notice that allows k edits is split into k + 1 seeds. At least one seed must be unedited, so an
exact search for the seeds finds every candidate position. The slower fuzzy matching of the
`regex` library runs only at those positions.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from offerlake.llm.documents import text_or_empty
from offerlake.llm.words import ALPHANUMERIC

_SCAN_SCHEMA = """struct<n_words:long, notices:array<struct<
    word:long, phrase:string, label:string, start:long, end:long, edits:long, score:double>>>"""
_SEPARATOR_TO_SPACE_TABLE = bytes(
    code if re.match(ALPHANUMERIC, chr(code)) else 32 for code in range(256)
)


@dataclass(frozen=True, order=True)
class LicenseNotice:
    """A lowercase, single-spaced phrase with its license label and maximum edit distance.

    A single edit can turn a short name into a common word, such as "bsd" into "bad". Set
    `exact_name` to require an exact match on the phrase's first word.
    """

    phrase: str
    label: str
    max_edits: int
    exact_name: bool = False

    def can_open(self, candidate: str) -> bool:
        """Return whether the candidate's first word satisfies the `exact_name` constraint."""
        return (
            not self.exact_name
            or candidate.partition(" ")[0] == self.phrase.partition(" ")[0]
        )

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Split the phrase into `max_edits + 1` seeds, each paired with its end offset."""
        bounds = [
            len(self.phrase) * i // (self.max_edits + 1)
            for i in range(self.max_edits + 2)
        ]
        return ((self.phrase[start:end], end) for start, end in zip(bounds, bounds[1:]))


# Standard names of the four most common licenses.
COMMON_NOTICES = (
    LicenseNotice("gnu general public license", "gpl", 3, exact_name=True),
    LicenseNotice("apache license", "apache", 1),
    LicenseNotice("cc by", "cc-by", 0),
    LicenseNotice("mit license", "mit", 1, exact_name=True),
)
# Other license names and the opening words of well-known notices.
OTHER_NOTICES = (
    LicenseNotice("gnu lesser general public license", "lgpl", 3, exact_name=True),
    LicenseNotice("gnu affero general public license", "agpl", 3, exact_name=True),
    LicenseNotice("mozilla public license", "mpl", 2),
    LicenseNotice("eclipse public license", "epl", 2),
    LicenseNotice("bsd license", "bsd", 1, exact_name=True),
    LicenseNotice("redistribution and use in source and binary forms", "bsd", 4),
    LicenseNotice("permission is hereby granted free of charge", "mit", 4),
    LicenseNotice("creative commons attribution", "cc-by", 3),
    LicenseNotice("cc by nc", "cc-by-nc", 0),
    LicenseNotice("cc by nd", "cc-by-nd", 0),
    LicenseNotice("cc by sa", "cc-by-sa", 0),
    LicenseNotice("released into the public domain", "public-domain", 3),
    LicenseNotice("all rights reserved", "all-rights-reserved", 2),
)


def with_license_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = COMMON_NOTICES + OTHER_NOTICES
) -> DataFrame:
    """Return `docs` with the `n_words` and `notices` columns added or replaced.

    Text is normalized to alphanumeric tokens joined by single spaces, with A-Z lowercased. A
    notice matches where consecutive words are within `max_edits` character insertions, deletions
    or substitutions of its phrase. All exact matches are reported; a fuzzy match is dropped if it
    overlaps a better match of the same notice.

    Each match has its first `word` index (zero-based), `phrase`, `label`, `start` and exclusive
    `end` in code points of the original text, `edits`, and `score` (1 - edits / phrase length).

    Each row is scanned in full and independently, so duplicate rows and null ids need no special
    handling. A null or empty text has no words, and empty input gives empty output.
    """
    scan_type = DataType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(scan_type)

    @arrow_udf(scan_type)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = _NoticeFinder(notices)
        for texts in batches:
            encoded = texts.cast(pa.large_binary())
            yield pa.array([finder.scan(text.as_py()) for text in encoded], arrow_type)

    scanned = docs.withColumn("notices", scan(text_or_empty()))
    return scanned.withColumns(
        {name: col("notices")[name] for name in ("n_words", "notices")}
    )


class _NoticeFinder:
    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        seed_index = defaultdict(list)
        for notice in notices:
            for seed, end in notice.seeds():
                seed_index[seed].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()
        self._patterns = {
            notice: [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        }

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        cleaned = text.lower().translate(_SEPARATOR_TO_SPACE_TABLE)
        words = cleaned.split()
        normalized = b" ".join(words).decode(errors="replace")
        hits = self._seeds.iter(normalized)
        candidates = {
            (notice, last + 1 - end)
            for last, entries in hits
            for notice, end in entries
        }
        if not candidates:
            return len(words), []

        starts = [0, *accumulate(len(word) + 1 for word in normalized.split(" "))]
        matches = {
            match
            for hit in candidates
            for match in self._verify(normalized, starts, *hit)
        }
        word_spans = (
            list(re.finditer("[^ ]+", cleaned.decode(errors="replace")))
            if matches
            else []
        )
        results, matched_words = [], set()
        for edits, first, stop, notice in sorted(matches):
            covered = {(notice, word) for word in range(first, stop)}
            if edits == 0 or matched_words.isdisjoint(covered):
                matched_words |= covered
                span = word_spans[first].start(), word_spans[stop - 1].end()
                score = 1 - edits / len(notice.phrase)
                results.append(
                    (first, notice.phrase, notice.label, *span, edits, score)
                )
        return len(words), sorted(results)

    def _verify(
        self, text: str, starts: list[int], notice: LicenseNotice, pos: int
    ) -> Iterator[tuple]:
        """Yield (edits, first word, exclusive end word, notice) for each match near `pos`."""

        def find_words_near(offset: int) -> range:
            min_offset = offset - notice.max_edits
            max_offset = offset + notice.max_edits
            return range(
                bisect_left(starts, min_offset), bisect_right(starts, max_offset)
            )

        for first in find_words_near(pos):
            for stop in find_words_near(pos + len(notice.phrase) + 1):
                candidate = (
                    text[starts[first] : starts[stop] - 1] if first < stop else ""
                )
                matches = (
                    pattern.fullmatch(candidate) for pattern in self._patterns[notice]
                )
                edits = next(
                    (edits for edits, match in enumerate(matches) if match), None
                )
                if edits is not None and notice.can_open(candidate):
                    yield edits, first, stop, notice
