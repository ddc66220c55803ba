import json
import re

import pytest

from offerlake import cli
from offerlake.plans.load import load_files
from tests.builders import MEMBERS, Delivery, day, make_nofluff_record
from tests.support import rows, get_sample_dir


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_end_to_end_from_landing_files_to_facts_and_reports(
    warehouse, tmp_path, capsys
):
    members_path = tmp_path / "members.json"
    landing_dir = tmp_path / "deliveries"
    members_path.write_text(json.dumps(MEMBERS))
    eur_record = make_nofluff_record(
        "b", salary_info=["5 000 EUR"], benefits=["Piłkarzyki"]
    )
    for offset, records in enumerate([[], [eur_record], [make_nofluff_record("c")]]):
        Delivery("nofluff", offset, [make_nofluff_record("a"), *records]).write_under(
            landing_dir
        )

    assert cli.main(["members", warehouse.root, "--file", str(members_path)]) == 0
    options = [
        "--until",
        "2026-01-02",
        "--punctual",
        "--archive",
        str(tmp_path / "archive"),
    ]
    assert cli.main(["refresh", warehouse.root, str(landing_dir), *options]) == 1
    assert capsys.readouterr().out.strip().endswith("scrape_protocol, test_silver")
    assert len(list(tmp_path.glob("archive/2026/01/*/*.json"))) == 2
    assert rows(warehouse.facts["year_offers_loc"].read(), "year", "total_offers") == [
        (2026, 1)
    ]
    assert rows(warehouse.offers.read(), "source_offer_id") == [("a",), ("b",)]
    assert rows(warehouse.runs.read(), "status", "failed_steps") == [("ERROR", 4)]
    assert rows(warehouse.daily_runs.read(), "run_date", "status") == [
        (day(0), "PARTIAL_SUCCESS"),
        (day(1), "ERROR"),
    ]

    for command in ("report", "compact", "sizes", "unused"):
        assert cli.main([command, warehouse.root]) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("SUMA", "QUALITY_GATE", "silver_benefits", "kB")
    )

    statement = "SELECT currency, level_name FROM offer_salaries JOIN offer_levels USING (offer_id)"
    assert cli.main(["sql", warehouse.root, statement]) == 0
    assert re.search(r"EUR *\|Mid", capsys.readouterr().out)
    assert cli.main(["sql", warehouse.root, "SELECT * FROM unmatched_benefits"]) == 0
    assert "Piłkarzyki" in capsys.readouterr().out
    assert cli.main(["analyse", warehouse.root, "top_employers"]) == 0
    assert "made-up labs" in capsys.readouterr().out.lower()
    assert (
        cli.main(["report", warehouse.root, "--output", str(tmp_path / "report")]) == 0
    )
    assert list(tmp_path.glob("report/findings/*.parquet"))

    for command in ("release", "dashboard"):
        assert cli.main([command, warehouse.root]) == 0
    assert rows(warehouse.quarantined_offers.read(), "source_offer_id") == [("b",)]
    assert rows(warehouse.dashboard.read(), "spec_name", "total_offers") == [
        ("Backend", 1)
    ]

    assert (
        cli.main(["restore", warehouse.root, "--accept", "salaries", "currency", "EUR"])
        == 0
    )
    assert warehouse.quarantined_offers.read().isEmpty()
    assert cli.main(["load", warehouse.root, str(landing_dir), "--punctual"]) == 0
    assert cli.main(["build", warehouse.root]) == 1
    assert rows(warehouse.offers.read(), "source_offer_id") == [("a",), ("b",), ("c",)]
    assert cli.main(["suggest", warehouse.root]) == 0


def test_close_leaves_received_record_files_for_retention_cleanup(build, warehouse):
    load_files(
        warehouse, build.landing(Delivery("nofluff", 0, [make_nofluff_record("a")]))
    )
    folders = warehouse.received_records.folders()
    assert cli.main(["close", warehouse.root, "--until", "2026-01-01"]) == 0
    assert warehouse.received_records.folders() == []
    assert warehouse.received_records.unused_folders() == folders != []
    assert rows(warehouse.bronze["nofluff"].read(), "offer_id") == [("a",)]


def test_history_captures_update_that_bronze_would_deduplicate(spark, tmp_path):
    for offset, title in enumerate(["Junior", "Senior"]):
        Delivery(
            "nofluff", offset, [make_nofluff_record("a", job_title=title)]
        ).write_under(tmp_path)
    output_dir = str(tmp_path / "result")
    assert (
        cli.main(
            ["history", str(tmp_path / "table"), str(tmp_path), "--output", output_dir]
        )
        == 0
    )
    assert rows(spark.read.parquet(output_dir), "version", "title") == [
        (1, "Junior"),
        (2, "Senior"),
    ]


def test_query_writes_parquet_output(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    output_dir = str(tmp_path / "result")
    assert (
        cli.main(["query", "landing.load_summary", data_dir, "--output", output_dir])
        == 0
    )
    assert not spark.read.parquet(output_dir).isEmpty()
