"""Secret detection that separates copied examples from real credentials, using native Spark only.

An example key from documentation appears under many owners, while a leaked key appears under one
owner, in any number of repositories. Candidates are therefore counted across the whole corpus by
SHA-256 digest; the plaintext secrets are never shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from offerlake.functions.lists import let
from offerlake.llm.documents import text_or_empty
from offerlake.llm.expressions import concat_sorted_spans, regex_matches
from offerlake.operators.skew import look_up
from offerlake.sources.scratch import materialize

# Common placeholder values used instead of a real secret.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{6}"
)
MIN_DISTINCT_CHARS = 6


@dataclass(frozen=True)
class SecretDetector:
    """A regex for one kind of secret. The span is the full match; `group` captures the secret."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


GENERIC_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=12,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{14,}+"),
    SecretDetector("hex", r"[0-9a-f]{16,}+"),
)
# Tokens with a documented prefix or format.
FORMAT_DETECTORS = (
    SecretDetector("github", r"gh[pousr]_[A-Za-z0-9]{36,}+"),
    SecretDetector("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}+"),
    SecretDetector("stripe", r"sk_live_[A-Za-z0-9]{20,}+"),
    SecretDetector("jwt", r"eyJ(?<![\w-]{4})[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"),
    SecretDetector(
        "url_password", r"://[^\s:/@]++:([^\s:/@]++)@", group=1, min_chars=6
    ),
    SecretDetector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)",
        1,
        40,
    ),
)


def find_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    example_owners: int = 3,
    detectors: Sequence[SecretDetector] = GENERIC_DETECTORS + FORMAT_DETECTORS,
) -> DataFrame:
    """Scan the full `text` of each input row and return its `doc_id` and detected `secrets`.

    Each secret has a `kind`, a `start` and exclusive `end` in code points, the `n_repositories` and
    `n_owners` where the same secret appears, and a `verdict`:

    - `example` if it appears under at least `example_owners` owners;
    - `unlikely` if it looks like a placeholder, is all digits or has few distinct characters;
    - `shared` if it appears under more than one owner;
    - `live` otherwise.

    Spans are sorted by start offset, then detector order. `repository` and `owner` are column names;
    null counts as one distinct value in each. Duplicate rows get the same result and do not inflate
    the counts. Null or empty text has no secrets. Other columns are ignored, and empty input gives
    empty output.
    """
    candidates = concat_sorted_spans(
        [_find_candidates(text_or_empty(), detector) for detector in detectors]
    )
    scanned = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            col(repository).alias("repository"),
            col(owner).alias("owner"),
            candidates.alias("candidates"),
        )
    )
    occurrences = scanned.select(
        "row",
        "repository",
        "owner",
        posexplode("candidates").alias("number", "candidate"),
    ).select("*", "candidate.*")
    n_occurrences, n_repositories = (
        F.sum(name).alias(name) for name in ("n_places", "n_repositories")
    )
    # To avoid skew, pre-aggregate on finer keys down to one row per owner before grouping by digest.
    secret_counts = (
        occurrences.groupBy("digest", "owner", "repository")
        .agg(count("*").alias("n_places"))
        .groupBy("digest", "owner")
        .agg(n_occurrences, count("*").alias("n_repositories"))
        .groupBy("digest")
        .agg(n_occurrences, n_repositories, count("*").alias("n_owners"))
    )
    verdict = (
        when(col("n_owners") >= example_owners, "example")
        .when(~col("looks_live"), "unlikely")
        .when(col("n_owners") > 1, "shared")
        .otherwise("live")
        .alias("verdict")
    )
    secret = struct("kind", "start", "end", "n_repositories", "n_owners", verdict)
    indexed_secrets = collect_list(struct("number", secret.alias("secret")))
    classified = look_up(
        occurrences.drop("candidate"), secret_counts, ["digest"], "n_places", col("row")
    )
    classified = classified.groupBy("row").agg(
        sort_array(indexed_secrets)["secret"].alias("secrets")
    )
    return scanned.join(classified, "row", "left").select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )


def _find_candidates(text: Column, detector: SecretDetector) -> Column:
    def build_candidate(match: Column, secret: Column) -> Column:
        has_diverse_chars = (
            size(array_distinct(split(secret, ""))) >= MIN_DISTINCT_CHARS
        )
        candidate = struct(
            lit(detector.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            unhex(sha2(secret, 256)).alias("digest"),
            (
                has_diverse_chars
                & secret.rlike("[^0-9]")
                & ~secret.rlike(PLACEHOLDER_PATTERN)
            ).alias("looks_live"),
        )
        return when(length(secret) >= detector.min_chars, candidate)

    def parse_match(match: Column) -> Column:
        secret = regexp_extract(match["value"], detector.pattern, detector.group)
        return let(secret, lambda bound_secret: build_candidate(match, bound_secret))

    return array_compact(transform(regex_matches(text, detector.pattern), parse_match))
