"""All credentials here are made up for the tests."""

import random
import re

from offerlake.llm import credentials
from offerlake.llm.credentials import find_secrets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    force_salted_joins,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows

FILES_SCHEMA = "doc_id long, owner string, repository string, text string"
REFERENCE_RULES = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def test_spans_match_reference_regexes(build):
    rng = random.Random(1)
    fragments = [
        "ToKen=",
        "api_key",
        "secret",
        *" :='😀\n",
        "AKIA",
        "01234567",
        "abcdef",
        "XYZ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    texts = [
        *enumerate([*texts, "ż 0123456789abcdef " * 20_000, "f" * 500_000]),
        *EDGE_CASE_ROWS,
    ]

    def get_expected_spans(text):
        spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, (pattern, min_chars)) in enumerate(REFERENCE_RULES.items())
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_chars
        )
        return [(kind, start, end) for start, _, kind, end in spans]

    result = find_secrets(
        documents(build, texts), repository="doc_id", owner="doc_id"
    ).collect()
    actual = sort_rows(
        (row.doc_id, [secret[:3] for secret in row.secrets]) for row in result
    )
    assert actual == sort_rows(
        (doc_id, get_expected_spans(text)) for doc_id, text in texts
    )
    assert {secret.kind for row in result for secret in row.secrets} == set(
        REFERENCE_RULES
    )


def test_owner_count_distinguishes_examples_from_live_credentials(build):
    example_secret = "Zk3Lm9Qw7Rt2Vx"
    live_secret = "Hy6Tn4Wq8Js1Pz"
    shared_secret = "Mv5Kr2Gx9Ns7Lq"
    files = [
        *(
            (1, owner, "docs", f"token = '{example_secret}'")
            for owner in ("ann", "bob", None)
        ),
        *(
            (2, "ann", repo, f"password: {live_secret}")
            for repo in ("a", "a", "b", "c", None)
        ),
        (3, "ann", "a", f"secret={shared_secret}"),
        (4, "bob", "a", f"db://admin:{shared_secret}@host"),
        (5, "ann", "a", "api_key = your_api_key_goes_here"),
        (6, "ann", "a", "ghp_" + "Zx9Yw8" * 6),
        (7, "ann", "a", "nothing to see"),
    ]
    result = find_secrets(
        with_conflicting_columns(build.frame(FILES_SCHEMA, files))
    ).collect()
    assert len(result) == len(files)
    assert {
        (row.doc_id, secret.kind, *secret[3:])
        for row in result
        for secret in row.secrets
    } == {
        (1, "assign", 3, 3, "example"),
        (2, "assign", 4, 1, "live"),
        (3, "assign", 2, 2, "shared"),
        (4, "url_password", 2, 2, "shared"),
        (5, "assign", 1, 1, "unlikely"),
        (6, "github", 1, 1, "live"),
    }


def test_repository_and_owner_counts_match_brute_force(build):
    rng = random.Random(2)
    secrets = [f"Hy6Tn4Wq8Js1Pz{i}" for i in range(150)]
    file_specs = [
        (
            rng.choice(["ann"] * 5 + ["bob", "cy", None]),
            rng.choice(["a", "b", None]),
            file_secrets,
        )
        for file_secrets in (rng.choices(secrets, k=i % 4) for i in range(300))
    ]
    files = [
        (doc_id, owner, repo, " ".join(f"token={secret}" for secret in file_secrets))
        for doc_id, (owner, repo, file_secrets) in enumerate(file_specs)
    ]

    def get_expected_ownership(secret):
        repositories = {
            (owner, repo)
            for owner, repo, file_secrets in file_specs
            if secret in file_secrets
        }
        num_owners = len({owner for owner, _ in repositories})
        return (
            len(repositories),
            num_owners,
            {1: "live", 2: "shared"}.get(num_owners, "example"),
        )

    result = find_secrets(build.frame(FILES_SCHEMA, files)).orderBy("doc_id").collect()
    actual = [[secret[3:] for secret in row.secrets] for row in result]
    assert actual == [
        [get_expected_ownership(secret) for secret in file_secrets]
        for _, _, file_secrets in file_specs
    ]


def test_secret_repeated_in_one_repository_is_counted_once(build, monkeypatch):
    force_salted_joins(monkeypatch, credentials)
    files = [
        (n, "ann", "a", f"token=Hy6Tn4Wq8Js1Pz{n if n % 3 else ''}") for n in range(300)
    ]
    result = find_secrets(build.frame(FILES_SCHEMA, files)).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert rows(result, "doc_id", "n_repositories", "verdict") == [
        (n, 1, "live") for n in range(300)
    ]


def test_empty_input_returns_no_rows(build):
    assert find_secrets(build.frame(FILES_SCHEMA, [])).isEmpty()
