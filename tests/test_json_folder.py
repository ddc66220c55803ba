import os

import pytest

from offerlake.days import DateRanges
from offerlake.operators.landing import summarise_records
from offerlake.plans.load import load_files, read_loaded_records
from offerlake.plans.receive import receive_deliveries
from offerlake.session import clone_session
from offerlake.sources.json_folder import JsonFolder
from offerlake.sources.warehouse import Warehouse
from tests.builders import Delivery, day
from tests.support import rows

# Synthetic files, several of them deliberately corrupt.
READABLE_FILES = {
    "20260101/pracuj_20260101_180000.json": """[
        {"ID": 1, "title": "Żółw", "salary_info": ["1 zł", "netto"], "unknown": {}},
        {"id": 2, "title": 5, "salary_info": "[\\"no list\\"]", "benefits": ["Sport"]}]""",
    "20260101/joinit_20260101_180000.json": """[{"id": "j", "salary_list": ["a", null],
        "date_posted": "2026-03-08T02:30:00.000Z", "location": {"city": 1, "city": "Łódź"}}]""",
    "20260102/nofluff_20260102_180000.json": "[]",
}
UNREADABLE = {
    "20260102/pracuj_20260102_180000.json": '[{"ID": 3}, {"ID": ',
    "20260102/joinit_20260102_180000.json": '[{"id": "k"}, null]',
    "20260102/protocol_20260102_180000.json": '[{"id": "l"}, [{"id": "m"}]]',
    "20260103/protocol_20260103_180000.json": '{"error": "try again"}',
    "20260103/pracuj_20260103_180000.json": '[{"ID": 4}], {"ID": 5}, {"ID": 6}]',
    "20260103/joinit_20260103_180000.json": '[{"id": "n"}][{"id": "o"}]',
    "20260103/nofluff_20260103_180000.json": "",
}
UNEXPECTED_FILES = {
    "20260101/notes.json": "[{}]",
    "20260102/pracuj_20260101_180000.json": "[{}]",
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = tmp_path_factory.mktemp("deliveries") / "raw files"
    for name, text in {**READABLE_FILES, **UNREADABLE, **UNEXPECTED_FILES}.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")
    return folder


@pytest.fixture(scope="module")
def folder(spark, root):
    return JsonFolder.read(spark, str(root))


def test_type_mismatch_does_not_affect_other_fields(folder):
    readable_df = folder.records.join(folder.quarantined(), "file_name", "left_anti")
    assert rows(
        summarise_records(readable_df), "offer_id", "title", "salary_items"
    ) == [
        ("", "5", 0),
        ("1", "Żółw", 2),
        ("j", None, 2),
    ]


def test_quarantines_files_that_are_not_arrays_of_objects(folder):
    assert rows(folder.quarantined(), "file_name") == sorted(
        (name[9:],) for name in UNREADABLE
    )


def test_archive_copies_files_unchanged_and_keeps_originals(folder, root, tmp_path):
    for _ in range(2):
        folder.archive(str(tmp_path / "the archive"))
    copies = {
        str(p.relative_to(tmp_path)): p.read_text("utf-8")
        for p in tmp_path.rglob("*.json")
    }
    assert copies == {
        **{
            f"the archive/2026/01/{name}": text for name, text in READABLE_FILES.items()
        },
        **{f"the archive/quarantine/{name}": text for name, text in UNREADABLE.items()},
    }
    assert all((root / name).exists() for name in {**READABLE_FILES, **UNREADABLE})


def test_redelivered_file_is_archived_without_overwriting_older_copy(folder, tmp_path):
    old_copy = tmp_path / "2026/01/20260102/nofluff_20260102_180000.json"
    old_copy.parent.mkdir(parents=True)
    old_copy.write_text("[{}]")
    os.utime(old_copy, (0, 0))
    folder.archive(str(tmp_path))
    assert [path.read_text() for path in sorted(old_copy.parent.iterdir())] == [
        "[{}]",
        "[]",
    ]


def test_loader_stores_readable_files_and_audits_unreadable_as_errors(root, warehouse):
    load_files(warehouse, receive_deliveries(warehouse, str(root)))
    assert warehouse.quarantine.read().count() == len(UNREADABLE)
    assert (
        rows(warehouse.audit.read(), "status") == [("ERROR",)] * 7 + [("SUCCESS",)] * 2
    )
    joinit_df = read_loaded_records(warehouse, "joinit")
    assert rows(
        joinit_df.selectExpr("location_city", "string(date_posted)", "salary")
    ) == [("Łódź", "2026-03-08 02:30:00", ["a", None])]


def test_reads_only_folders_for_requested_dates(spark, root):
    assert JsonFolder.read(spark, str(root), DateRanges.of([day(0)])).files.count() == 2
    empty = JsonFolder.read(spark, str(root), DateRanges.of([day(9)]))
    assert (
        empty.files.isEmpty()
        and empty.records.isEmpty()
        and empty.quarantined().isEmpty()
    )


def test_daily_and_backfill_ids_match_and_mtime_change_adds_no_rows(spark, tmp_path):
    root = tmp_path / "deliveries"
    paths = [
        Delivery(
            "nofluff", offset, [{"id": f"{offset}a"}, {"id": f"{offset}b"}]
        ).write_under(root)
        for offset in (0, 1)
    ]

    def load_days(name, *offsets):
        warehouse = Warehouse(spark, str(tmp_path / name))
        days = DateRanges.of(map(day, offsets))
        load_files(warehouse, receive_deliveries(warehouse, str(root), days), days)
        return rows(warehouse.raw()["nofluff"], "offer_id", "source_file_id", "raw_id")

    backfill_rows = load_days("backfill", 0, 1)
    assert len({raw_id for *_, raw_id in backfill_rows}) == 4
    assert load_days("daily", 0) == backfill_rows[:2]
    os.utime(paths[0], (2e9, 2e9))
    assert load_days("daily", 0, 1) == backfill_rows
    assert receive_deliveries(
        Warehouse(spark, str(tmp_path / "daily")), str(root)
    ).files.isEmpty()


def test_load_and_archive_use_session_filesystem_config(spark, tmp_path):
    source_path = Delivery("nofluff", 0, [{"id": "a"}, {"id": "b"}]).write_under(
        tmp_path / "raw"
    )
    session = clone_session(
        spark, {"fs.viewfs.mounttable.made-up.link./data": tmp_path.as_uri()}
    )
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    root = "viewfs://made-up/data"
    load_files(
        warehouse,
        receive_deliveries(warehouse, f"{root}/raw", archive_root=f"{root}/kept"),
    )
    assert rows(read_loaded_records(warehouse, "nofluff"), "offer_id") == [
        ("a",),
        ("b",),
    ]
    archived_path = tmp_path / "kept/2026/01/20260101" / source_path.name
    assert archived_path.read_bytes() == source_path.read_bytes()
