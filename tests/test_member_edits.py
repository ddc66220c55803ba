import random

import pytest

from offerlake.operators.dimensions import Dimensions
from offerlake.operators.member_edits import get_affected_dates
from offerlake.operators.suggestions import suggest_members
from offerlake.plans.gold import build_gold
from offerlake.plans.restatement import (
    edit_members,
    diff_fact_snapshots,
    snapshot_facts,
)
from offerlake.sources.warehouse import Warehouse
from tests.builders import MEMBERS, day, mention, add_sequential_ids, offer, salary
from tests.support import (
    SimulatedCrash,
    crash_at_commit,
    sort_rows,
    rows,
    get_table_versions,
)

EDITS = {
    "Data": {"priority": 9},
    "Java": {"like_patterns": ["java%"]},
    "Sport": {"like_patterns": None},
    "Łódź": {"like_patterns": ["lodz%", "pabianice"]},
    "DevOps": {"spec_aliases": ["DevOps", "DevOps", "never used"]},
}


@pytest.fixture(scope="module")
def silver(build):
    """Build Silver data where the first four edits each affect one date, one of them blocked."""
    offers = [
        offer(1, 0, specs=["Data", "Backend"]),
        offer(2, 1),
        offer(3, 2, benefits=["Sport"], modes=["?"]),
        offer(4, 3, locations=[{"city": "Pabianice"}]),
        offer(5, 31, specs=["Data"], locations=[{"city": "Łódź"}]),
        offer(6, 32, specs=["DevOps"]),
    ]
    return build.silver(
        offers, [mention(2, "JavaFX"), mention(5, "Java")], [salary(1, 100)]
    )


def build_edited_members(build, *names):
    edits = {name: EDITS[name] for name in names}
    return build.table(
        "dim_members", (row | edits.get(row["member_name"], {}) for row in MEMBERS)
    )


@pytest.mark.parametrize(("name", "dates"), list(zip(EDITS, [[0], [1], [2], [3], []])))
def test_edit_affects_only_dates_with_reclassified_offers(
    build, silver, dimensions, name, dates
):
    edited_dims = Dimensions(build_edited_members(build, name))
    assert get_affected_dates(silver, dimensions, edited_dims) == [
        day(offset) for offset in dates
    ]


def test_restatement_matches_full_rebuild_after_crash(
    build, silver, dimensions, warehouse
):
    warehouse.members.append(dimensions.members)
    build_gold(warehouse, silver, dimensions)
    before = snapshot_facts(warehouse)
    members_df = build_edited_members(build, *EDITS)
    with pytest.raises(SimulatedCrash), crash_at_commit("dim_members", after=True):
        edit_members(warehouse, members_df, silver)
    assert edit_members(warehouse, members_df, silver) == {
        day(i): i != 2 for i in range(4)
    }

    rebuilt = Warehouse(warehouse.spark, f"{warehouse.root}-afresh")
    build_gold(rebuilt, silver, Dimensions(members_df))
    for name, table in warehouse.facts.items():
        assert rows(table.read()) == rows(rebuilt.facts[name].read())
        assert not any(folder.endswith("2026-02") for folder in table.unused_folders())
    diff_df = diff_fact_snapshots(before, snapshot_facts(warehouse)).where(
        "fact_name = 'month_offers'"
    )
    assert rows(diff_df.drop("fact_name")) == [
        (202601, 0, 1, 1, 3, 3),
        (202602, 0, 0, 0, 2, 2),
    ]

    versions = get_table_versions(warehouse)
    assert (
        edit_members(warehouse, members_df, silver) == {}
        and get_table_versions(warehouse) == versions
    )


def test_suggestions_match_brute_force_levenshtein_search(build):
    def levenshtein(a, b):
        prev_row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b):
                row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
            prev_row = row
        return prev_row[-1]

    def normalise(text):
        return text.strip(" ").lower().replace("ą", "a")

    rng = random.Random(1)
    texts = ["".join(rng.choices("aĄb😀 ", k=rng.randrange(14))) for _ in range(700)]
    member_names = sorted(set(texts[:60]))
    members = add_sequential_ids(
        "member_id",
        ({"dim_name": "technology", "member_name": n} for n in member_names),
    )

    def get_expected_suggestion(name):
        scored = (
            (levenshtein(normalise(name), normalise(m)), i, m)
            for i, m in enumerate(member_names, 1)
        )
        candidates = [
            entry for entry in scored if 4 * entry[0] <= len(normalise(entry[2]))
        ]
        distance, *member = min(candidates, default=[None] * 3)
        return "technology", name, texts.count(name), *member, distance

    silver = build.silver([], [mention(1, name) for name in [*texts, None]])
    suggestions_df = suggest_members(
        silver, Dimensions(build.table("dim_members", members))
    )
    assert rows(suggestions_df) == sort_rows(map(get_expected_suggestion, set(texts)))
