import random
import re

import pytest

from offerlake.operators.dimensions import Dimensions
from offerlake.operators.specialisation import compare_spec_strategies
from offerlake.sources.dataset import Dataset
from tests.awkward import write_edge_case_tables
from tests.builders import ID, add_sequential_ids, offer
from tests.support import rows


def like(text, pattern):
    tokens = re.findall(r"\\.|.", pattern, re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return "\\" not in tokens and re.fullmatch(regex, text, re.DOTALL) is not None


def test_like_pattern_matching_agrees_with_brute_force(build):
    rng = random.Random(2)

    def generate_strings(alphabet, count):
        return sorted(
            {"".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(count)}
        )

    names = generate_strings("aaabb%_\\\n.😀", 400)
    patterns = generate_strings("aab%%%_\\.😀A", 150)
    members = add_sequential_ids(
        "member_id",
        (
            {"dim_name": "location", "member_name": p, "like_patterns": [p, None]}
            for p in patterns
        ),
    )
    expected = [
        (n, m["member_id"]) for n in names for m in members if like(n, m["member_name"])
    ]
    dimensions = Dimensions(build.table("dim_members", members))

    mentions = build.frame("name string", [(name,) for name in [*names, None]])
    assert rows(dimensions.spellings(mentions, "name", "location")) == expected
    offers = mentions.selectExpr("name", "array(struct(name AS city)) AS locations")
    inline_matches = dimensions.with_members(offers, "location")
    assert rows(inline_matches.selectExpr("name", "explode(location_ids)")) == expected


@pytest.mark.parametrize("dimension", ["spec", "level", "mode", "location"])
def test_join_fallback_for_large_dimensions_matches_inline_lookup(
    spark, tmp_path, dimension
):
    dataset = Dataset(spark, write_edge_case_tables(tmp_path))

    def collect_matches(dimensions):
        matched_df = dimensions.with_matches(dataset.table("silver_offers"), dimension)
        return rows(
            matched_df.selectExpr("offer_id", f"sort_array({dimension}_matches)")
        )

    join_dimensions = Dimensions(dataset.table("dim_members"), max_inline_terms=3)
    assert collect_matches(join_dimensions) == collect_matches(dataset.dimensions())


def test_compares_priority_and_voting_specialisation_strategies(build, dimensions):
    spec_lists = [
        ["Data", "Java", "Python"],
        ["QA", "DevOps"],
        ["Data", "Java"],
        ["Other", "Other", "Data"],
        ["data", None],
        None,
    ]
    offers = [offer(offer_id, specs=specs) for offer_id, specs in enumerate(spec_lists)]
    assert rows(
        compare_spec_strategies(build.table("silver_offers", offers), dimensions)
    ) == [
        (0, ID["Data"], ID["Backend"], 2, False),
        (1, ID["DevOps"], ID["DevOps"], 1, True),
        (2, ID["Data"], ID["Data"], 1, True),
        (3, ID["Data"], ID["Other"], 2, False),
    ]
