import pytest

from offerlake.days import DateRanges
from offerlake.plans.gold import build_gold, run_quality_gate
from offerlake.plans.refresh import daily_refresh
from offerlake.plans.release import (
    release_blocked_dates,
    count_releases_per_period,
    restore_offers,
)
from offerlake.plans.silver import build_silver
from offerlake.sources.stored_silver import StoredSilver
from tests.builders import Delivery, day, mention, make_nofluff_record, offer, salary
from tests.support import SimulatedCrash, crash_at_commit, rows, get_table_versions


def test_release_quarantines_each_offer_once_despite_crashes(
    spark, build, dimensions, warehouse
):
    source = build.silver(
        [offer(1), offer(2, 31), offer(3, 31, modes=["?"]), offer(4, 32)],
        [mention(2, "SQL"), mention(3, "SQL"), mention(99, None)],
        [
            salary(3, 100, currency="EUR"),
            salary(4, 100, currency="EUR"),
            salary(4, 100),
        ],
    )
    silver, quarantine = (
        StoredSilver.flat(spark, f"{warehouse.root}/{n}") for n in ("in", "out")
    )
    for name, df in {"offers": source.offers, **source.child_tables}.items():
        silver.tables[name].append(df)
    build_gold(warehouse, silver.read(), dimensions)
    monthly_offers = warehouse.facts["month_offers"]
    january_folders = monthly_offers.folders()

    def release():
        return release_blocked_dates(
            warehouse, dimensions, silver=silver, quarantine=quarantine
        )

    for target in ("out/salaries", "in/technologies", "gate_failures"):
        with pytest.raises(SimulatedCrash), crash_at_commit(
            target, after=target == "gate_failures"
        ):
            release()
    assert release() == {day(31): True}

    assert rows(monthly_offers.read(), "month", "total_offers") == [(1, 1), (2, 1)]
    assert set(january_folders) < set(monthly_offers.folders())
    ids = [
        [offer_id for (offer_id,) in rows(table.read(), "offer_id")]
        for store in (silver, quarantine)
        for table in store.tables.values()
    ]
    assert ids == [[1, 2], [2, 99], [], [3, 4], [3], [3, 4, 4]]
    failures = rows(warehouse.quarantined_failures.read(), "offer_id", "bad_value")
    assert failures == [("3", "?"), ("3", "EUR"), ("4", "EUR")]
    assert rows(count_releases_per_period(warehouse))[:2] == [
        (2026, 2, 2),
        (202602, 2, 2),
    ]

    folders = [table.folders() for table in warehouse.tables.values()]
    assert release() == {} and folders == [
        table.folders() for table in warehouse.tables.values()
    ]


def test_release_does_not_rewrite_other_dates_in_month(
    spark, build, dimensions, warehouse
):
    source = build.silver(
        [offer(1), offer(2, 1), offer(3, 1, modes=["?"]), offer(4, 2)],
        [mention(offer_id, "SQL") for offer_id in (1, 2, 3, 4)],
    )
    silver, quarantine = (
        StoredSilver.flat(spark, f"{warehouse.root}/{n}") for n in ("in", "out")
    )
    silver.child_tables["technologies"].part_rows = 1
    for name, df in {"offers": source.offers, **source.child_tables}.items():
        silver.tables[name].append(df)
    run_quality_gate(warehouse, silver.read())
    before = set(silver.offers.folders())

    gate_results = release_blocked_dates(
        warehouse, dimensions, silver=silver, quarantine=quarantine
    )

    assert gate_results == {day(1): True}
    rewritten_df = silver.offers.read_folders(
        sorted(set(silver.offers.folders()) - before)
    )
    assert rows(rewritten_df, "offer_id") == [(2,)]
    assert rows(
        silver.read(DateRanges.of([day(1)])).child_table("technologies"), "offer_id"
    ) == [(2,)]
    assert rows(silver.read().children("technologies"), "offer_id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_offers_stay_quarantined_until_restored_or_superseded(
    build, dimensions, warehouse
):
    def make_record(currency):
        return make_nofluff_record(
            currency, salary_info=[f"5 000 {currency} (B2B) miesięcznie"]
        )

    def get_state():
        tables = (
            warehouse.offers,
            warehouse.quarantined_offers,
            warehouse.quarantined_failures,
        )
        ids = [
            [key for (key,) in rows(table.read(), "source_offer_id")]
            for table in tables
        ]
        return *ids, rows(warehouse.facts["year_offers"].read(), "total_offers")

    def refresh(*args, **kwargs):
        return daily_refresh(
            warehouse, build.landing(Delivery(*args, **kwargs)), dimensions
        )

    assert refresh("nofluff", 0, [*map(make_record, ("PLN", "EUR", "USD"))]) == {
        day(0): False
    }
    eur_rows = rows(warehouse.offers.read().where("source_offer_id = 'EUR'"))
    release_blocked_dates(warehouse, dimensions)
    build_silver(warehouse)
    assert refresh("protocol", 0, [{"id": "p"}]) == {day(0): True}
    assert get_state() == (["PLN", "p"], ["EUR", "USD"], ["EUR", "USD"], [(1,)])

    bronze_versions = get_table_versions(warehouse, "Bronze")
    allowed_values = [("salaries", "currency", "eur")]
    with pytest.raises(SimulatedCrash), crash_at_commit("quarantined_offers"):
        restore_offers(warehouse, dimensions, allowed_values)
    assert restore_offers(warehouse, dimensions, allowed_values) == {day(0): True}
    assert get_state() == (["EUR", "PLN", "p"], ["USD"], ["USD"], [(2,)])
    assert rows(warehouse.offers.read().where("source_offer_id = 'EUR'")) == eur_rows
    assert get_table_versions(warehouse, "Bronze") == bronze_versions
    with pytest.raises(ValueError, match="no list of values"):
        restore_offers(warehouse, dimensions, [("offers", "title", "x")])

    assert refresh("nofluff", 0, [make_record("EUR")], time="190000") == {day(0): True}
    assert get_state() == (["EUR", "p"], [], [], [(1,)])
