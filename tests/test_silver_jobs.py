import pytest

from offerlake import schemas
from offerlake.days import DateRanges
from offerlake.plans import silver
from offerlake.sources.warehouse import Warehouse
from tests.builders import (
    day,
    make_evening_timestamp,
    mention,
    add_sequential_ids,
    offer,
)
from tests.support import SimulatedCrash, crash_at_commit, rows


def test_incremental_build_matches_full_rebuild(spark, build, tmp_path):
    raw = build.raw("pracuj", {}, {}, {"source_file_id": 2, "benefits": ["Sport"]})
    warehouse = Warehouse(spark, str(tmp_path), raw)
    warehouse.audit.append(
        build.audit({}, {"file_name": "next.json", "file_date": day(1)})
    )

    for offset in (0, 1):
        silver.build_silver(
            warehouse,
            DateRanges.of([day(offset)]),
            ["pracuj"],
            make_evening_timestamp(offset),
        )
    incremental_rows = rows(warehouse.offers.read().drop("created_at"))
    silver.build_silver(warehouse, portals=["pracuj"], now=make_evening_timestamp(9))

    assert (
        len(incremental_rows) == 3
        and rows(warehouse.offers.read().drop("created_at")) == incremental_rows
    )
    assert rows(
        warehouse.audit.read(), "is_processed_to_silver", "processed_to_silver_at"
    ) == [
        (True, make_evening_timestamp(0)),
        (True, make_evening_timestamp(1)),
    ]


def test_rerun_atomically_replaces_only_requested_loads(spark, build, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), build.raw("pracuj", {}))
    warehouse.audit.append(
        build.audit({}, {}, {"portal": "joinit"}, {"status": "ERROR"})
    )
    existing = [offer(f"load {n}", bronze_file_id=n) for n in (1, 2, 3, 4)] + [
        offer("undated", None)
    ]
    warehouse.offers.append(build.frame(schemas.NESTED_OFFERS, existing))

    def rerun():
        silver.rebuild_slices(
            warehouse, DateRanges.of([day(0)]), ["pracuj"], make_evening_timestamp(1)
        )

    with pytest.raises(SimulatedCrash), crash_at_commit("offers"):
        rerun()
    assert rows(warehouse.offers.read(), "offer_id") == [
        (row["offer_id"],) for row in existing
    ]
    rerun()
    expected_ids = ["load 3", "load 4", "pracuj:1:1", "undated"]
    assert rows(warehouse.offers.read(), "offer_id") == [(key,) for key in expected_ids]


def test_export_deletes_stale_rows_when_offer_has_no_salary(build, warehouse):
    audit = build.audit({}, {"portal": "joinit"})
    with_salary = {"salary_info": ["100 zł"]}
    joinit = build.raw("joinit", {"source_file_id": 2, "salary": ["90 PLN"]})
    silver.export_salaries(
        warehouse, build.raw("pracuj", with_salary, with_salary) | joinit, audit
    )
    silver.export_salaries(warehouse, build.raw("pracuj", with_salary, {}), audit)
    assert rows(warehouse.salaries.read(), "portal", "raw_id") == [
        ("joinit", 1),
        ("pracuj", 1),
    ]


def test_replace_technologies_is_idempotent(build, warehouse):
    existing = [
        mention(1, "Old"),
        mention(2, "Old"),
        mention(3, None),
        mention(3, None),
        mention(9, "Gone"),
    ]
    warehouse.technologies.append(
        build.table("silver_technologies", add_sequential_ids("mention_id", existing))
    )
    offers = build.table("silver_offers", [offer(1), offer(2), offer(3)])
    raw = build.raw(
        "pracuj",
        {"offer_id": "id-1", "technology_expected": ["Go", "SQL"]},
        {"offer_id": "id-1", "technology_expected": [" SQL"]},
        {"offer_id": "id-2"},
    )
    silver.replace_technologies(warehouse, offers, raw)
    first_run_df = warehouse.technologies.read()
    silver.replace_technologies(warehouse, offers, raw)

    assert rows(first_run_df, "offer_id", "technology_name") == [
        (1, "Go"),
        (1, "SQL"),
        (3, None),
        (3, None),
    ]
    assert rows(warehouse.technologies.read()) == rows(first_run_df)


def test_replace_technologies_for_one_offer_rewrites_one_partition(
    spark, build, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), part_rows=1_000)
    ids = spark.range(20_000).selectExpr("id AS mention_id", "id AS offer_id")
    warehouse.technologies.append(ids)
    before = warehouse.technologies.folders()
    offers = ids.selectExpr(
        "offer_id",
        "'pracuj' portal",
        "1L bronze_file_id",
        "string(offer_id) source_offer_id",
    )
    raw = build.raw("pracuj", {"offer_id": "19000", "technology_expected": ["Go"]})
    silver.replace_technologies(warehouse, offers, raw)

    table = warehouse.technologies
    assert rows(table.read().where("technology_name = 'Go'"), "offer_id") == [(19_000,)]
    assert len(set(before) - set(table.folders())) == 1
    assert (
        table.read_folders(sorted(set(table.folders()) - set(before))).count()
        < 20_000 / 7
    )
