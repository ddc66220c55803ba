import json
from collections import Counter

from offerlake.plans.reports import MAX_EXTRACT_ROWS, get_all_findings, report_warnings
from offerlake.queries.expected import load_expected_sql
from offerlake.queries.quality import warning_extracts
from tests.support import connect_duckdb, rows, get_sample_dir


def test_extracts_keep_most_frequent_names_and_overwrite_previous_report(
    build, warehouse
):
    names = build.frame("name string, cnt bigint", [("a", 1), ("b", 7), ("c", 3)])
    ids = build.frame("id int", [(3,), (1,), (2,)])
    report_warnings(warehouse, {"yesterday": ids})
    counts = report_warnings(
        warehouse, {"names": names, "ids": ids, "none": ids.limit(0)}, 2
    )

    assert rows(counts) == [("ids", 3, 2), ("names", 3, 2)]
    assert [
        (name, json.loads(text))
        for name, text in rows(warehouse.warning_extracts.read())
    ] == [
        ("ids", {"id": 1}),
        ("ids", {"id": 2}),
        ("names", {"name": "b", "cnt": 7}),
        ("names", {"name": "c", "cnt": 3}),
    ]


def test_findings_beyond_extract_limit_are_listed_and_flagged(spark, warehouse):
    warnings = {
        "names": spark.range(MAX_EXTRACT_ROWS + 50).selectExpr(
            "id AS name", "id % 7 AS cnt"
        )
    }
    report_warnings(warehouse, warnings)
    findings = get_all_findings(warnings)
    assert rows(findings.groupBy("in_extract", "total_rows").count()) == [
        (False, MAX_EXTRACT_ROWS + 50, 50),
        (True, MAX_EXTRACT_ROWS + 50, MAX_EXTRACT_ROWS),
    ]
    stored_findings = rows(warehouse.warning_extracts.read(), "finding")
    assert rows(findings.where("in_extract"), "finding") == stored_findings


def test_extracts_contain_all_findings_for_latest_date(spark):
    data_dir = get_sample_dir("sf0.01")
    counts = (
        connect_duckdb(data_dir).sql(load_expected_sql("warning_report")).fetchall()
    )
    extracts = rows(
        warning_extracts(spark, data_dir).where("in_extract"), "warning_name", "finding"
    )
    assert Counter(name for name, _ in extracts) == {
        name: count for name, _, count in counts
    }
    silver_findings = [
        json.loads(text) for name, text in extracts if name.startswith("silver")
    ]
    assert len({finding["offer_date"] for finding in silver_findings}) == 1
