import random
from itertools import combinations

from offerlake.analytics.vacancies import vacancy_clusters
from offerlake.operators.components import connected_components
from tests.builders import offer
from tests.support import rows


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_of_chain_star_and_random_graphs(build):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(1001, 1100)]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)] + [
        (5000, 5000)
    ]
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    expected = find_connected_components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )

    labels = dict(rows(connected_components(build.frame("a bigint, b bigint", edges))))
    assert {
        n: {m for m in labels if labels[m] == labels[n]} for n in labels
    } == expected


def test_connected_components_ignores_self_loops(build):
    assert connected_components(build.frame("a bigint, b bigint", [(1, 1)])).isEmpty()


def test_vacancy_clusters_match_brute_force_pairwise_comparison(build):
    rng = random.Random(6)
    offers = [
        offer(
            offer_id,
            rng.choice([None, *range(0, 200, 7), *range(1, 200, 7)]),
            portal=rng.choice(["pracuj", "joinit"]),
            source_offer_id=rng.choice([None, "", str(rng.randrange(40))]),
            company_name=rng.choice(["Acme", " ACME", "Zeta", "N/A", None]),
            title=rng.choice(["Dev", "dev ", "QA", " "]),
        )
        for offer_id in rng.sample(range(1000), 300)
    ]

    def is_match(a, b):
        if a["source_offer_id"] and all(
            a[key] == b[key] for key in ("portal", "source_offer_id")
        ):
            return True
        match_key_a, match_key_b = (
            [(row[key] or "").strip(" ").lower() for key in ("company_name", "title")]
            for row in (a, b)
        )
        dates = a["offer_date"], b["offer_date"]
        within_window = all(dates) and abs((dates[0] - dates[1]).days) <= 7
        return (
            within_window
            and match_key_a == match_key_b
            and not {"", "n/a"} & set(match_key_a)
        )

    portal_by_id = {row["offer_id"]: row["portal"] for row in offers}
    edges = [
        (a["offer_id"], b["offer_id"])
        for a, b in combinations(offers, 2)
        if is_match(a, b)
    ]
    expected = [
        (
            offer_id,
            min(cluster),
            len(cluster),
            len({portal_by_id[member] for member in cluster}),
        )
        for offer_id, cluster in find_connected_components(portal_by_id, edges).items()
    ]
    assert rows(vacancy_clusters(build.table("silver_offers", offers))) == sorted(
        expected
    )
